"""A Parquet table with atomic, idempotent writes.

A plain Spark overwrite deletes the old rows before the new ones exist, and a retried append creates
duplicates. Here each write goes to its own folder and is visible once a commit marker lists it:

    <table>/commit=3/part-....parquet
    <table>/_commits/2         commit marker for version 2: the live folders and the last batch ID
    <table>/_batches/<name>    record of a previously committed batch

Only the latest marker is read. Committed files are never modified or deleted, which gives readers
snapshot isolation. Concurrent writers are not supported.
"""

import bisect
import itertools
import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayline.errors import IncompleteOutputError
from quayline.storage import FileSystem, escape_glob_path, write_parquet

# Compact when more than this many folders of similar age accumulate, to limit read amplification.
COMPACT_AFTER = 32

Check = Callable[[DataFrame], None]


class _CommitMarker(NamedTuple):
    """Table snapshot metadata. `live` holds each data folder's commit ID and compaction level."""

    version: int = 0
    live: Sequence[tuple[int, int]] = ()
    last_batch: str | None = None
    schema: dict | None = None
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    @property
    def numbers(self) -> list[int]:
        return [commit_id for commit_id, _ in self.live]


class StoredTable:
    """A table backed by a folder on shared storage.

    With `keys`, appends are upserts: a batch supersedes all earlier rows with a matching key. Rows
    with a null key are never superseded. `partition_by` lists the partition columns.
    Only writers need to specify these options.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._layout = {"keys": list(keys), "partition_by": list(partition_by)}
        self._files = FileSystem(spark, folder)
        self._seen = _CommitMarker()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._newest().version > 0

    def last_batch(self) -> str | None:
        """Return the ID of the most recently committed batch."""
        return self._newest().last_batch

    def has_batch(self, batch: object) -> bool:
        """Return whether a batch with this ID has ever been committed."""
        return str(batch) == self.last_batch() or self._files.exists(
            self._batch_record(batch)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            commit_id = self._next_number()
            self._files.make_folder(self._data_folder(commit_id))
            self._publish(self._drafted(schema, None)._replace(live=[(commit_id, 0)]))

    def replace(
        self, df: DataFrame, batch: object = None, before_commit: Check | None = None
    ) -> bool:
        """Overwrite the table unless `batch` is already committed. Return True if overwritten.

        `before_commit` receives the written rows and can abort the commit by raising.
        """
        if batch is not None and self.has_batch(batch):
            return False
        self._write(
            df, self._drafted(df.schema, batch)._replace(live=()), before_commit
        )
        return True

    def append(
        self, df: DataFrame, batch: object, before_commit: Check | None = None
    ) -> bool:
        """Append a batch unless it is already committed. Return True if appended."""
        if self.has_batch(batch):
            return False
        self._write(df, self._drafted(df.schema, batch), before_commit)
        self._merge_young_folders()
        return True

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not change the returned DataFrame."""
        marker = self._finished()
        df = self._scan(marker.numbers, marker)
        if marker.keys and len(marker.live) > 1:
            df = _drop_superseded_rows(
                df, self._scan(marker.numbers[1:], marker), marker.keys
            )
        return df.drop("commit")

    def read_unmerged(self) -> DataFrame:
        """Read the current snapshot without merge-on-read, so superseded rows may be included."""
        marker = self._finished()
        return self._scan(marker.numbers, marker).drop("commit")

    def read_newest(self, columns: Sequence[str]) -> DataFrame:
        """Read `columns` from the latest commit: the last batch and any compacted with it.

        With a pruned read schema, the planner's size estimate is the full file size. A `select`
        would scale it down, so a large batch whose other columns are null might be broadcast.
        """
        marker = self._finished()
        table_schema = StructType.fromJson(marker.schema)
        read_schema = StructType([table_schema[name] for name in columns]).jsonValue()
        return self._scan(
            marker.numbers[-1:], marker._replace(schema=read_schema)
        ).drop("commit")

    def compact(self) -> list[str]:
        """Compact all batches into a single commit and return the obsolete folders."""
        self._write(self.read(), self._finished()._replace(live=()))
        return self.obsolete_folders()

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted data folders for a retention job to delete."""
        live_ids = self._finished().numbers
        matches = (
            re.fullmatch(r"commit=(\d+)", name)
            for name in self._files.children(self.folder)
        )
        unused_ids = {int(match[1]) for match in matches if match} - set(live_ids)
        return [
            self._data_folder(commit_id)
            for commit_id in sorted(unused_ids)
            if commit_id < live_ids[-1]
        ]

    def _merge_young_folders(self) -> None:
        """Auto-compact. Unkeyed tables merge only same-level folders, rarely rewriting old rows."""
        while len((marker := self._newest()).live) > COMPACT_AFTER:
            older, recent = (
                marker.live[: -COMPACT_AFTER - 1],
                marker.live[-COMPACT_AFTER - 1 :],
            )
            if marker.keys:
                self._write(self.read(), marker._replace(live=()))
            elif recent[0][1] == recent[-1][1]:
                df = self._scan([commit_id for commit_id, _ in recent], marker).drop(
                    "commit"
                )
                self._write(df, marker._replace(live=older), merges=recent[0][1] + 1)
            else:
                return

    def _write(
        self,
        df: DataFrame,
        pending_marker: _CommitMarker,
        before_commit: Check | None = None,
        merges: int = 0,
    ) -> None:
        commit_id = self._next_number()
        write_parquet(df, self._data_folder(commit_id), pending_marker.partition_by)
        if before_commit:
            before_commit(self._scan([commit_id], pending_marker).drop("commit"))
        self._publish(
            pending_marker._replace(live=[*pending_marker.live, (commit_id, merges)])
        )

    def _drafted(self, schema: StructType, batch: object) -> _CommitMarker:
        pending_marker = self._newest()._replace(
            schema=schema.jsonValue(), **self._layout
        )
        return (
            pending_marker
            if batch is None
            else pending_marker._replace(last_batch=str(batch))
        )

    def _publish(self, pending_marker: _CommitMarker) -> None:
        previous_batch = self.last_batch()
        if previous_batch is not None and not self._files.exists(
            self._batch_record(previous_batch)
        ):
            self._files.publish_text(self._batch_record(previous_batch), "")
        marker = pending_marker._replace(version=pending_marker.version + 1)
        self._files.publish_text(
            self._marker_path(marker.version), json.dumps(marker._asdict())
        )

    def _scan(self, commit_ids: Sequence[int], marker: _CommitMarker) -> DataFrame:
        schema = StructType.fromJson(marker.schema).add(
            StructField("commit", LongType())
        )
        folders = [
            escape_glob_path(self._data_folder(commit_id)) for commit_id in commit_ids
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )
        return df.select(schema.names) if marker.partition_by else df

    def _finished(self) -> _CommitMarker:
        if not self.exists():
            raise IncompleteOutputError(f"no finished write in {self.folder}")
        return self._seen

    def _newest(self) -> _CommitMarker:
        """Return the latest commit marker.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """

        def is_missing(offset: int) -> bool:
            return not self._files.exists(
                self._marker_path(self._seen.version + offset)
            )

        upper_bound = next(
            offset for power in itertools.count() if is_missing(offset := 2**power)
        )
        if latest_offset := bisect.bisect_left(
            range(1, upper_bound), True, key=is_missing
        ):
            marker_json = self._files.read_text(
                self._marker_path(self._seen.version + latest_offset)
            )
            self._seen = _CommitMarker(**json.loads(marker_json))
        return self._seen

    def _next_number(self) -> int:
        """Return the next unused commit ID, skipping folders left by uncommitted writes."""
        candidate_ids = itertools.count(max(self._newest().numbers, default=0) + 1)
        return next(
            n for n in candidate_ids if not self._files.exists(self._data_folder(n))
        )

    def _data_folder(self, commit_id: int) -> str:
        return f"{self.folder}/commit={commit_id}"

    def _marker_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version}"

    def _batch_record(self, batch: object) -> str:
        return f"{self.folder}/_batches/batch-{quote(str(batch), safe='')}"


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `folder` with `df` and return the committed snapshot."""
    table = StoredTable(df.sparkSession, folder, partition_by=partition_by)
    table.replace(df)
    return table.read()


def _drop_superseded_rows(
    df: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest_commits = updates.groupBy(*keys).agg(F.max("commit").alias("newest_commit"))
    key_conditions = [df[key] == latest_commits[key] for key in keys]
    return df.join(
        latest_commits,
        [*key_conditions, df["commit"] < latest_commits["newest_commit"]],
        "left_anti",
    )
