"""Warehouse storage: atomically published Parquet tables and the run log."""
