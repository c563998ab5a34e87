"""Operators for preparing text corpora: cleaning, de-duplication, search, scoring, mixing and sharding."""
