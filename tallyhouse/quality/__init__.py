"""Data quality checks for uploads, tables and replicas."""
