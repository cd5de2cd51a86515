"""Structured Streaming jobs.

`calls`, `cargo`, `call_join` and `deliveries` build writers from streaming DataFrames. `jobs` wires
those to an inbox and an output folder and starts them, and `replay` backfills them from tables.

Results are committed by micro-batch ID, so a job that is stopped and restarted neither loses nor
duplicates rows. A checkpoint and its results must therefore be kept together in one folder.
"""
