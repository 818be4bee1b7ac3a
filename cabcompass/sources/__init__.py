"""Readers and writers: CSV, GeoJSON, Parquet, managed tables and shared scratch space."""
