"""Deduplication by key, using aggregation so that hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Nulls sort lowest; other columns break ties."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_columns)).alias("_row"))
    return latest.select(*keys, "_row.*").select(df.columns)
