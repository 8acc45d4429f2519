"""Whole jobs: each ``*_job(spark, data_dir, ...)`` reads its tables and returns a DataFrame."""
