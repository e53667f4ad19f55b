"""Common ETL steps, each implemented as a standalone query over a directory of source tables.

Use them as a reference when writing or debugging a load.
"""
