"""Reports, dashboard measures and OLAP views over the marts and the star schema."""
