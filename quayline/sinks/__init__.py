"""Data sinks: curated folders, stored tables, the raw year store and the warehouse."""
