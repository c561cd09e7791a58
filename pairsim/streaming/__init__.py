"""Structured Streaming jobs over Parquet files that arrive in a folder."""
