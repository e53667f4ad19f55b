"""Data sources: Parquet extracts, live databases, CSV and JSON files, and snapshots."""
