"""Reusable, warehouse-agnostic DataFrame transformations."""
