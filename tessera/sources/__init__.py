"""Readers for landed payloads, CSV files and warehouse tables."""
