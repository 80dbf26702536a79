"""Data sources: incoming CSV files, relational databases and snapshots."""
