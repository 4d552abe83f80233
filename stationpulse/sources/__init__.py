"""Readers and writers: input tables, NDJSON landing folders, published results."""
