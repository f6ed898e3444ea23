"""Data preparation jobs that ingest, clean, split and encode raw records."""
