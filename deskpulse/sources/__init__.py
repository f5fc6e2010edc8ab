"""Readers and writers: warehouse tables, landing CSV files, landing lines."""
