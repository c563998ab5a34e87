"""Readers and writers at the edges: tables, CSV files, topics and keyed tables."""
