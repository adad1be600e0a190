"""Readers for citation data: Parquet tables, CSV export files and the raw
lines of those files, and the agency lookup."""
