"""A marketplace data warehouse on Spark: from CSV extracts to a star schema, marts and reports."""
