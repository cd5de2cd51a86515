"""Streaming versions of the ingest and load stages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayline.plans import load
from quayline.plans.ingest import DeliveryStore
from quayline.sinks.stored_table import StoredTable
from quayline.sinks.warehouse import TableDefinition, Warehouse
from quayline.sources.text_files import FileTable

log = logging.getLogger(__name__)


def refresh_years(downloads: DataFrame, store: DeliveryStore) -> DataStreamWriter:
    """Ingest downloads as they arrive. Failed and stale downloads are ignored."""
    return downloads.writeStream.foreachBatch(store.ingest)


def load_parts(
    files: DataFrame,
    dataset: str,
    warehouse: Warehouse,
    table: TableDefinition,
    audit_table: StoredTable,
) -> DataStreamWriter:
    """Append cleaned rows from a dataset's valid part files, recording every validation result."""
    warehouse.create(table)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parts = load.dataset_parts(FileTable(batch_df), dataset)

        def append_accepted(validation_df: DataFrame) -> None:
            if rejected_count := validation_df.where(~load.is_accepted()).count():
                log.warning(
                    "rejected %d files; reasons in %s",
                    rejected_count,
                    audit_table.folder,
                )
            warehouse.append(
                table, load.accepted_rows(parts, validation_df, table.layout), batch_id
            )

        audit_table.append(
            load.judge_parts(parts), batch_id, before_commit=append_accepted
        )

    return files.writeStream.foreachBatch(load_batch)
