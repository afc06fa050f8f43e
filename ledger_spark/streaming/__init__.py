"""Structured Streaming jobs that incrementally maintain persistent tables.

Filings arrive months late and must not be dropped, so no job uses a watermark. Each job takes a
stream and a store directory and returns a ``DataStreamWriter``: start it with any trigger, or use
``catch_up``. When restarted on the same directory, a job resumes without data loss or duplicates.
"""
