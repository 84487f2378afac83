"""Structured Streaming jobs that read from Parquet file sources.

The jobs set no watermarks because late rows must not be dropped. Each can be stopped at any time
and restarted from the same checkpoint without losing or duplicating rows.
"""
