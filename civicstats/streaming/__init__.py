"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function returns a running query. Each ``*_stream`` function processes the available input,
stops, and returns the stored result; calling it again on the same store resumes from the checkpoint.
No job uses a watermark, because late rows must never be dropped.
"""
