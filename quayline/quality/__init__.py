"""Data quality checks on source files and rows, to run before relying on the fact tables."""
