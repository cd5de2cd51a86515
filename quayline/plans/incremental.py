"""Incrementally maintained tables.

Each batch writes only its changes in a single write, so it is atomic and idempotent. History is
partitioned by id range, and a batch reads only the partitions that contain its ids. Those ids are
materialized first, which gives Spark accurate size statistics so it can broadcast the ids of a
small batch and avoid shuffling the history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, when

from quayline.functions.times import time_literal
from quayline.operators.joins import left_join, skew_safe_join
from quayline.operators.latest import latest_per_key
from quayline.plans.facts import with_net_weight
from quayline.schemas import CALLS, CARGO, CARGO_FACT, CONTENTS, names
from quayline.sinks.stored_table import StoredTable
from quayline.storage import materialize

IDS_PER_RANGE = 2**22
# Id ranges wrap modulo this value, which caps the partition count regardless of the id values.
_RANGE_FOLDERS = 2**14


class CurrentCallsTable:
    """Table of the most recently received report for each port call, across all batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark,
            folder,
            keys=["id_atracacao"],
            partition_by=["quarantined", "id_range"],
        )

    def merge(self, reports: DataFrame, batch: object) -> None:
        """Upsert port call reports. Ties on receipt time go to the row with the greater values."""
        if self._table.has_batch(batch):
            return
        reports = reports.select(*names(CALLS), "recebido_em")
        has_id = col("id_atracacao").isNotNull()
        candidates = reports.where(has_id).withColumn("stored", lit(False))
        if self._table.exists():
            # Superseded reports can never be the latest, so there is no need to deduplicate first.
            reported_ids = materialize(candidates.select("id_atracacao").distinct())
            stored = _read_rows_for_ids(self._table.read_unmerged(), reported_ids).drop(
                "quarantined"
            )
            candidates = candidates.unionByName(stored.withColumn("stored", lit(True)))
        # As the last column, `stored` is the final tie-breaker, so exact duplicates write nothing.
        latest = latest_per_key(candidates, ["id_atracacao"], ["recebido_em"])
        changes = (
            latest.where(~col("stored")).drop("stored").union(reports.where(~has_id))
        )
        changes = changes.withColumn("quarantined", ~has_id)
        self._table.append(_repartition_by_id_range(changes, "id_atracacao"), batch)

    def read(self) -> DataFrame:
        """Return the current report for each port call."""
        return (
            self._table.read()
            .where(~col("quarantined"))
            .drop("quarantined", "id_range")
        )

    def quarantined(self) -> DataFrame:
        """Return the reports quarantined for having a null id."""
        return (
            self._table.read().where(col("quarantined")).drop("quarantined", "id_range")
        )


class IncrementalCargoFact:
    """Cargo fact table covering all movements and contents received up to a high watermark.

    Either side of the join can arrive first, so all rows with an id are retained for late matches.
    The table is append-only. New movements add `matched` or `unmatched` rows. Late-arriving
    contents add `late` rows, which supersede the unmatched rows of their movements.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, partition_by=["pairing"])
        self._received = StoredTable(
            spark, f"{folder}/received", partition_by=["id_range"]
        )

    def advance(
        self, movements: DataFrame, contents: DataFrame, through: datetime
    ) -> None:
        """Process the rows received after the high watermark, up to and including `through`.

        Both inputs are full tables and must be complete up to that time by `recebido_em`. They are
        scanned once to stage the new rows, and later steps read the staged copy. This is a no-op
        if `through` is at or before the watermark.
        """
        fact_watermark = _get_high_watermark(self._table)
        if fact_watermark and through <= fact_watermark:
            return
        rows = _union_movements_and_contents(movements, contents).where(
            col("recebido_em") <= time_literal(through)
        )
        history = self._received.read_unmerged() if fact_watermark else None
        staged_watermark = _get_high_watermark(self._received)
        if not staged_watermark or staged_watermark < through:
            self._keep(rows.where(_received_after(staged_watermark)), through)
        # After an interrupted advance, the last staged batch may not contain all the new rows.
        if staged_watermark == fact_watermark:
            rows = self._last_kept()

        is_new = _received_after(fact_watermark)
        rows = rows.where(is_new)
        if fact_watermark:
            affected_ids = materialize(rows.select("id_carga").dropna().distinct())
            prior_rows = _read_rows_for_ids(history, affected_ids).where(~is_new)
            rows = rows.unionByName(materialize(prior_rows))
        movements = rows.where("is_movement")
        contents = rows.where("is_movement IS NULL")
        joined = left_join(
            movements.select(*names(CARGO), is_new.alias("new_movement")),
            contents.select(*names(CONTENTS), is_new.alias("new_content")),
            "id_carga",
        )
        match_status = (
            when(col("new_content").isNull(), "unmatched")
            .when(col("new_movement"), "matched")
            .otherwise("late")
        )
        new_facts = with_net_weight(joined.where("new_movement OR new_content"))
        self._table.append(
            new_facts.select(*names(CARGO_FACT), match_status.alias("pairing")), through
        )

    def read(self) -> DataFrame:
        """Return the fact table as of the current watermark."""
        rows = self._table.read()
        is_unmatched = col("pairing") == "unmatched"
        late_ids = rows.where(col("pairing") == "late").select("id_carga").distinct()
        still_unmatched = skew_safe_join(
            rows.where(is_unmatched), late_ids, "id_carga", how="anti"
        )
        return rows.where(~is_unmatched).unionByName(still_unmatched).drop("pairing")

    def _keep(self, rows: DataFrame, through: datetime) -> None:
        """Stage the rows eligible for the fact table, sorted so scans can skip either row type."""
        eligible = _repartition_by_id_range(
            rows.where("is_movement OR id_carga IS NOT NULL"), "id_carga"
        )
        self._received.append(
            eligible.sortWithinPartitions("id_range", "is_movement"), through
        )

    def _last_kept(self) -> DataFrame:
        """Read the last staged batch, including any earlier batches compacted into it."""
        movements, contents = (
            self._received.read_newest([*names(layout), "recebido_em", "is_movement"])
            for layout in (CARGO, CONTENTS)
        )
        return _union_movements_and_contents(
            movements.where("is_movement"), contents.where("is_movement IS NULL")
        )


def _union_movements_and_contents(
    movements: DataFrame, contents: DataFrame
) -> DataFrame:
    """Union both inputs, with `is_movement` true for movements and null for contents."""
    rows = movements.select(
        *names(CARGO), "recebido_em", lit(True).alias("is_movement")
    )
    return rows.unionByName(contents.select(*names(CONTENTS), "recebido_em"), True)


def _get_high_watermark(table: StoredTable) -> datetime | None:
    batch = table.last_batch()
    return datetime.fromisoformat(batch) if batch else None


def _received_after(watermark: datetime | None) -> Column:
    return col("recebido_em") > time_literal(watermark) if watermark else lit(True)


def _id_range(key: str) -> Column:
    return expr(f"int(pmod({key} div {IDS_PER_RANGE}, {_RANGE_FOLDERS}))")


def _repartition_by_id_range(df: DataFrame, key: str) -> DataFrame:
    """Add `id_range` and rebalance on it to limit the number of files per partition."""
    return df.withColumn("id_range", _id_range(key)).hint("rebalance", "id_range")


def _read_rows_for_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all stored rows whose id appears in the single-column DataFrame `ids`."""
    (key,) = ids.columns
    ranges = ids.agg(collect_set(_id_range(key))).first()[0]
    pruned = stored.where(f"id_range IN ({', '.join(map(str, [-1, *ranges]))})")
    return pruned.join(ids, key, "semi").drop("id_range")
