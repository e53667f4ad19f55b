"""Streaming updates to warehouse tables. Late data is never dropped, and queries can be stopped at any time."""
