"""I/O for Parquet tables, CSV logs, raw deliveries, job outputs and scratch space."""
