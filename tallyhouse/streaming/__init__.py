"""Structured Streaming jobs that incrementally update result tables.

Every job takes a source directory, a ``state_dir`` for tables and offsets, and a ``Pace``.
Restarting a job with the same ``state_dir`` resumes where it stopped. No job uses a watermark:
submissions and tags can arrive weeks late and must still be counted.
"""
