"""Batch and streaming reports over delimited text records, built on Spark DataFrames.

The library turns raw text lines (movies, ratings, trips, videos) into typed tables,
sets malformed lines aside with their line ids, and computes the reports: counts per
genre, trip totals per base and weekday, top-K rankings by mean rating, data-quality
profiles, approximate statistics and incremental (streaming) versions of the reports.

Every operator is a DataFrame-to-DataFrame function made of Spark built-ins, so the
optimizer sees the whole plan: filters and column pruning reach the scans, and every
aggregation combines partially before its shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "jobs"]
