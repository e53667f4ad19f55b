"""Pre-load data quality checks: validate the source and preview what a load would drop or overwrite."""
