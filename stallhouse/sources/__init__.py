"""Readers for marketplace source data: CSV extracts, landing records and Parquet tables."""
