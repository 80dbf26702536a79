"""Parquet storage and catalog registration for the warehouse."""
