"""Readers and writers for input tables, CSV files, scratch space and upsert stores."""
