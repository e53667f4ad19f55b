"""Warehouse tables and their loads, using write-audit-publish with run logging."""
