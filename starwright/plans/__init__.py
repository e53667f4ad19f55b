"""Load plans that define each star schema's tables, sources and load order."""
