"""Structured Streaming jobs that incrementally update signatures, matches, pairs and clusters.

These jobs accept arbitrarily late data, so instead of using a watermark they keep their state in
Parquet tables to which each micro-batch appends its changes.
"""
