"""Streaming aggregations of port calls.

Reports can arrive months late and none may be dropped, so these aggregations have no watermark.
Their state is one small row per port and day, or per berth, and each batch writes only changed rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct
from pyspark.sql.streaming import DataStreamWriter

from quayline.functions.values import parse_time
from quayline.operators.cleaning import with_columns_no_pushdown
from quayline.sinks.stored_table import StoredTable
from quayline.streaming.sink import write_stream_to_table

PORT_DAY_KEY = ("cdtup", "arrival_day")


def port_day_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return an output table for `count_arrivals` or `summarise_arrivals`."""
    return StoredTable(spark, folder, keys=PORT_DAY_KEY)


def berth_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return an output table for `track_berths`."""
    return StoredTable(spark, folder, keys=["id_berco"])


def count_arrivals(
    calls: DataFrame, table: StoredTable, late_days: int = 30
) -> DataStreamWriter:
    """Maintain daily arrival counts per port, counting reports over `late_days` late separately."""
    is_late = expr(f"recebido_em - arrived_at > INTERVAL {late_days} DAYS")
    counts = (
        _parse_arrivals(calls)
        .groupBy(*PORT_DAY_KEY)
        .agg(
            count_if(~is_late).alias("timely_rows"),
            count_if(is_late).alias("late_rows"),
        )
    )
    return write_stream_to_table(counts, table, "update")


def summarise_arrivals(calls: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain the first arrival, last arrival and report count per port and day.

    These summaries are the input to `sessionise_arrivals`.
    """
    daily_summaries = (
        _parse_arrivals(calls)
        .groupBy(*PORT_DAY_KEY)
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            count("*").alias("call_rows"),
        )
    )
    return write_stream_to_table(daily_summaries, table, "update")


def sessionise_arrivals(daily_summaries: DataFrame) -> DataFrame:
    """Group each port's daily summaries into sessions, split at arrival gaps of over 24 hours.

    Arrivals on the same day always share a session, so the result is exact. A late report merges
    two sessions just by updating its day, and even the busiest port has only one row per day to sort.
    """
    port_window = Window.partitionBy("cdtup").orderBy("arrival_day")
    gap = col("first_arrival") - lag("last_arrival").over(port_window)
    return (
        daily_summaries.withColumn("after_gap", gap > expr("INTERVAL 24 HOURS"))
        .withColumn("bunch", count_if("after_gap").over(port_window))
        .groupBy("cdtup", "bunch")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("call_rows").alias("call_rows"),
        )
        .drop("bunch")
    )


def track_berths(calls: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain the latest call per berth; a late report of an older call does not overwrite it."""
    left_at = parse_time("data_desatracacao").alias("left_at")
    report = struct("berthed_at", "recebido_em", "id_atracacao", left_at)
    status = (
        with_columns_no_pushdown(calls, berthed_at=parse_time("data_atracacao"))
        .dropna(subset=["id_berco", "id_atracacao", "berthed_at"])
        .groupBy("id_berco")
        .agg(F.max(report).alias("latest"), count("*").alias("rows_seen"))
        .select(
            "id_berco",
            "latest.id_atracacao",
            "latest.berthed_at",
            "latest.left_at",
            "rows_seen",
        )
    )
    return write_stream_to_table(status, table, "update")


def _parse_arrivals(calls: DataFrame) -> DataFrame:
    return (
        with_columns_no_pushdown(calls, arrived_at=parse_time("data_chegada"))
        .dropna(subset=["cdtup", "arrived_at"])
        .withColumn("arrival_day", col("arrived_at").cast("date"))
    )
