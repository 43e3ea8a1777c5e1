"""Operators for preparing text corpora: sharding, filtering, deduplication, mixing, tokenising and formatting."""
