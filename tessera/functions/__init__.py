"""Column-to-column building blocks, all native Spark expressions."""
