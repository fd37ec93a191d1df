"""Structured Streaming jobs. Each starts a streaming query and returns it.

Records can arrive weeks late and must still be processed, so no job sets an event-time watermark. State that would
therefore grow unbounded is kept in partitioned tables instead of the state store, and each micro-batch reads and
rewrites only the affected partitions. Every job can be safely stopped and restarted at any point.
"""
