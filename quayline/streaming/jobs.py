"""Streaming job definitions. Each reads an inbox and keeps its output and state in one folder."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayline.errors import QuaylineError
from quayline.plans.ingest import RawStore
from quayline.plans.load import PORT_CALL_TABLE
from quayline.schemas import UNDECLARED
from quayline.sinks.stored_table import StoredTable
from quayline.sinks.warehouse import ParquetWarehouse
from quayline.sources.tables import TABLE_SCHEMAS, Tables
from quayline.storage import FileSystem
from quayline.streaming import call_join, calls, cargo, deliveries

HEARTBEATS = "heartbeats"
BATCH_BYTES = 16 * 1024**3

_FEED_SCHEMAS = {**TABLE_SCHEMAS, HEARTBEATS: "recebido_em timestamp_ntz"}
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder where new rows arrive as Parquet files under `<table>.parquet/`.

    A micro-batch reads about `batch_bytes` of a table's files, so a backlog spans several batches.
    `history` holds the lookup tables, which are not streamed. It defaults to the inbox.
    """

    spark: SparkSession
    folder: str
    history: Tables | None = None
    batch_bytes: int = BATCH_BYTES

    def folder_of(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def stream(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(_FEED_SCHEMAS[table])
        rate_limited = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.batch_bytes
        )
        return rate_limited.parquet(self.folder_of(table))

    def look_up(self, table: str) -> DataFrame:
        """Read a table's current contents as a static DataFrame."""
        return (self.history or Tables(self.spark, self.folder)).read(table)

    def with_state_on_disk(self) -> Self:
        """Return a copy of this inbox in a new session that uses the RocksDB state store."""
        session = self.spark.newSession()
        for key, value in (_ROCKSDB_STATE_CONFIG | self.spark.conf.getAll).items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        return replace(self, spark=session)


class Job(NamedTuple):
    """A stream writer that is ready to start, and a function that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]


JobBuilder = Callable[[Inbox, str], Job]


def archive_refresh(inbox: Inbox, folder: str) -> Job:
    """Refresh the raw year folders from `archive_downloads`."""
    store = RawStore(inbox.spark, f"{folder}/raw")
    writer = deliveries.refresh_years(inbox.stream("archive_downloads"), store)
    columns = [
        "site",
        "ano_pasta",
        "download_id",
        "fetched_at",
        "member_count",
        "unpacked_bytes",
    ]
    return Job(writer, lambda: store.years.standing().select(columns))


def warehouse_load(inbox: Inbox, folder: str) -> Job:
    """Append the port calls in `curated_files` to a warehouse table.

    The table has no length limits, since one long value would otherwise block the stream permanently.
    """
    warehouse = ParquetWarehouse(inbox.spark, f"{folder}/warehouse")
    table = replace(PORT_CALL_TABLE, max_lengths={})
    audit_table = StoredTable(inbox.spark, f"{folder}/verdicts")
    files = inbox.stream("curated_files")
    writer = deliveries.load_parts(files, "atracacao", warehouse, table, audit_table)
    return Job(writer, lambda: warehouse.read(table).drop(UNDECLARED.name))


def port_call_join(
    inbox: Inbox, folder: str, disorder: timedelta = call_join.WATERMARK_DELAY
) -> Job:
    """Join `atracacao` with `tempos_atracacao`; optional `heartbeats` advance the watermark."""
    FileSystem(inbox.spark, inbox.folder_of(HEARTBEATS)).make_folder(
        inbox.folder_of(HEARTBEATS)
    )
    feeds = map(inbox.stream, ("atracacao", "tempos_atracacao", HEARTBEATS))
    join = call_join.CallJoin(inbox.spark, folder, disorder=disorder)
    return Job(join.writer(*feeds), join.joined.read)


def cargo_dedup(inbox: Inbox, folder: str) -> Job:
    """Deduplicate `carga`, keeping the first occurrence of each record."""
    table = StoredTable(inbox.spark, f"{folder}/cargo-records")
    return Job(
        cargo.deduplicate_records(inbox.with_state_on_disk().stream("carga"), table),
        table.read,
    )


def port_tonnage(inbox: Inbox, folder: str) -> Job:
    """Maintain sliding-window totals of `carga` per port, looking up ports in `atracacao`."""
    table = cargo.port_window_table(inbox.spark, f"{folder}/tonnage")
    writer = cargo.sum_tonnes_by_window(
        inbox.stream("carga"),
        lambda: inbox.look_up("atracacao"),
        table,
        f"{folder}/placed-cargo",
    )
    return Job(writer, table.read)


def daily_arrivals(inbox: Inbox, folder: str) -> Job:
    """Maintain arrival counts per port and day from `atracacao`."""
    table = calls.port_day_table(inbox.spark, f"{folder}/arrivals")
    return Job(calls.count_arrivals(inbox.stream("atracacao"), table), table.read)


def arrival_bunches(inbox: Inbox, folder: str) -> Job:
    """Maintain each port's arrival sessions from `atracacao`."""
    table = calls.port_day_table(inbox.spark, f"{folder}/arrival-days")
    writer = calls.summarise_arrivals(inbox.stream("atracacao"), table)
    return Job(writer, lambda: calls.sessionise_arrivals(table.read()))


def berth_status(inbox: Inbox, folder: str) -> Job:
    """Maintain the latest call per berth from `atracacao`."""
    table = calls.berth_table(inbox.spark, f"{folder}/berth-status")
    return Job(calls.track_berths(inbox.stream("atracacao"), table), table.read)


JOBS: dict[str, JobBuilder] = {
    "archive_refresh": archive_refresh,
    "warehouse_load": warehouse_load,
    "port_call_join": port_call_join,
    "cargo_dedup": cargo_dedup,
    "port_tonnage": port_tonnage,
    "daily_arrivals": daily_arrivals,
    "arrival_bunches": arrival_bunches,
    "berth_status": berth_status,
}


def start(
    spark: SparkSession, job: Job, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a job from its checkpoint: at an interval such as `1 minute`, or until it catches up.

    State uses the session's shuffle partition count, which the checkpoint then fixes permanently.
    """
    if FileSystem(spark, folder).exists(f"{folder}/closed"):
        raise QuaylineError(
            f"the feeds of {folder} have ended; start the job in a new folder"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return job.writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/checkpoint"
    )


def close(spark: SparkSession, folder: str) -> None:
    """Write a marker file that prevents restarting a job after its end-of-stream signal."""
    FileSystem(spark, folder).publish_text(f"{folder}/closed", "")
