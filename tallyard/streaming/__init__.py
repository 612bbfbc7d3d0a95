"""Streaming jobs that incrementally update tables as files arrive.

Each ``follow_`` function reads a ``Feed`` and writes its tables and checkpoint under ``output``. It
can be stopped at any point and restarted with the same directories, without data loss or duplicate
rows. Each ``stream_`` function replays a full source table through one of these jobs.
"""
