"""Readers and writers for warehouse tables, databases and CSV files, including crash-safe writes."""
