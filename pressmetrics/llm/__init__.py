"""Operators for preparing language-model training data: search, filtering, deduplication, mixing, encoding and sharding."""
