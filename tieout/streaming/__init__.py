"""Streaming jobs that incrementally update a stored result as new input arrives.

Extracts can arrive days late and must not be dropped, so there is no watermark, and without one
Spark's state store would grow without bound. State is therefore kept in Parquet tables, to which
each micro-batch appends its partial result exactly once.
"""
