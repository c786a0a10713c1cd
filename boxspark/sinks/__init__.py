"""Sinks for Parquet tables, CSV reports and incrementally updated tables."""
