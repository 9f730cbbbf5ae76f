"""Structured Streaming queries over landing directories of Parquet files.

Every ``start_*`` function returns a running query that keeps tables under ``books.home`` up to date. On restart, a
query resumes from its checkpoint without losing or duplicating rows. Late data is always accepted: corrections to
years-old transactions are common, so no rows are dropped by a watermark unless explicitly requested.
"""
