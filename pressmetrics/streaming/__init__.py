"""Structured Streaming jobs over the sales and ad feeds.

Feeds land as Parquet files in a folder, in load order.  Every job keeps its
progress in a checkpoint folder, so it can be stopped at any time and resumed
without losing or repeating rows.
"""
