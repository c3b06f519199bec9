"""Structured Streaming jobs that update tables incrementally.

Late rows are never dropped, so no job uses a watermark. Results are independent of arrival order,
batch boundaries and restarts.
"""
