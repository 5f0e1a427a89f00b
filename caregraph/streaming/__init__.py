"""Structured Streaming jobs that incrementally update stored tables.

Health records can arrive months late or more than once, and none may be dropped, so the jobs use no watermarks.
Results are independent of arrival order and micro-batch boundaries.
"""
