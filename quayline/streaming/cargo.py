"""Streaming deduplication and aggregation of cargo movements."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    sha2,
    struct,
    to_json,
    unhex,
    weekday,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quayline.functions.values import parse_number, total
from quayline.plans.dimensions import get_call_ports
from quayline.schemas import CARGO, Layout, names
from quayline.sinks.stored_table import StoredTable
from quayline.storage import materialize
from quayline.streaming.sink import write_stream_to_table

PORT_WINDOW_KEY = ("cdtup", "window_start")


def port_window_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return an output table for `sum_tonnes_by_window`."""
    return StoredTable(spark, folder, keys=PORT_WINDOW_KEY)


def deduplicate_records(cargo: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Append each distinct record once, with its `first_received` timestamp.

    A duplicate may arrive at any time, so the state keeps a running count per record, keyed by a
    32-byte fingerprint. A record is new if all its occurrences so far are in the current batch.
    `dropDuplicates` would keep an arbitrary copy, and shuffle all copies of a hot record to one task.
    """
    fingerprint = unhex(sha2(to_json(array(*_cast_to_strings(CARGO))), 256))
    hashed_df = cargo.select(
        fingerprint.alias("fingerprint"), "recebido_em", *names(CARGO)
    )
    running_counts = hashed_df.groupBy("fingerprint").agg(count("*").alias("so_far"))

    def get_new_records(batch_df: DataFrame) -> DataFrame:
        record = struct(*names(CARGO), col("recebido_em").alias("first_received"))
        is_data_row = col("so_far").isNull()
        records = batch_df.groupBy("fingerprint").agg(
            F.min(when(is_data_row, record)).alias("first"),
            (count_if(is_data_row) == F.max("so_far")).alias("is_new"),
        )
        return records.where("is_new").select("first.*")

    records_and_counts = hashed_df.unionByName(running_counts, allowMissingColumns=True)
    return write_stream_to_table(records_and_counts, table, "update", get_new_records)


def sum_tonnes_by_window(
    cargo: DataFrame,
    read_calls: Callable[[], DataFrame],
    table: StoredTable,
    staging_folder: str,
    weeks: int = 4,
) -> DataStreamWriter:
    """Maintain each port's reported tonnes in sliding windows of `weeks`, starting every Monday.

    Each batch is pre-aggregated per call before it is joined to the ports, which a streaming
    aggregation could not do, and is then added to the stored totals of the affected windows. Sums
    whose call has no port yet stay in `staging_folder`, and count in the first batch after it has one.
    """
    staging = StoredTable(table.spark, staging_folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        if not staging.has_batch(batch_id):
            call_totals = _sum_by_call_week(batch_df)
            if staging.exists():
                call_totals = (
                    staging.read()
                    .where("cdtup IS NULL")
                    .drop("cdtup")
                    .unionByName(call_totals)
                )
            call_totals = materialize(call_totals)
            ports = get_call_ports(
                read_calls().join(call_totals, "id_atracacao", "semi")
            )
            staging.replace(ports.join(call_totals, "id_atracacao", "right"), batch_id)
        window_starts = array(*(date_sub("monday", 7 * week) for week in range(weeks)))
        matched = staging.read().where("cdtup IS NOT NULL")
        increments = _sum_by_port_window(
            matched.withColumn("window_start", explode(window_starts))
        )
        table.create(increments.schema)
        current_totals = table.read().join(
            increments, list(PORT_WINDOW_KEY), "left_semi"
        )
        table.append(
            _sum_by_port_window(current_totals.unionByName(increments)), batch_id
        )

    return cargo.writeStream.foreachBatch(upsert_batch)


def _cast_to_strings(layout: Layout) -> list[Column]:
    return [col(name).cast("string") for name in names(layout)]


def _sum_by_call_week(cargo: DataFrame) -> DataFrame:
    day = col("recebido_em").cast("date")
    valid_df = cargo.where(col("id_atracacao").isNotNull())
    return valid_df.groupBy(
        "id_atracacao", date_sub(day, weekday(day)).alias("monday")
    ).agg(
        count("*").alias("cargo_rows"),
        total(parse_number("peso_bruto")).alias("gross_tonnes"),
    )


def _sum_by_port_window(df: DataFrame) -> DataFrame:
    return df.groupBy(*PORT_WINDOW_KEY).agg(
        F.sum("cargo_rows").alias("cargo_rows"),
        total("gross_tonnes").alias("gross_tonnes"),
    )
