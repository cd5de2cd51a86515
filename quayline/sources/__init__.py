"""Data sources: Parquet tables, saved pages, archives, year folders and text files."""
