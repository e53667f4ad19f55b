"""Build and refresh star-schema warehouses with PySpark."""
