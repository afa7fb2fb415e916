"""Structured Streaming jobs that incrementally update warehouse tables.

Late rows and duplicates can arrive with unbounded delay. A watermark would drop such rows, and
streaming state would grow indefinitely without one. Most jobs therefore keep their state in the
stored tables themselves and read only the partitions affected by each micro-batch.
"""
