"""The ingest, transform and load stages, pipeline orchestration, and table maintenance."""
