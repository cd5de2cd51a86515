"""Quayline: Spark ETL from yearly port-statistics archives to warehouse tables and reports."""

__version__ = "0.1.0"
