"""Exactly-once streaming sink for stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayline.sinks.stored_table import StoredTable


def write_stream_to_table(
    df: DataFrame,
    table: StoredTable,
    output_mode: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Apply `transform` to each micro-batch and append it exactly once. Keyed tables upsert."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still run, because that is what commits the operators' state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), batch_id)

    return df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
