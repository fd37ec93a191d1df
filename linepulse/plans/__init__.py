"""Batch jobs that load and maintain the warehouse tables. Each takes its sources and its target as arguments."""
