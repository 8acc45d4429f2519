"""Structured Streaming jobs over text lines and the message feed.

Every job reads its input with ``readStream``, keeps its state in a checkpoint
folder, and writes results so that a retried or restarted micro-batch leaves
the output unchanged.
"""
