"""Stream-stream left join of port calls with their durations.

Spark's built-in stream join silently drops rows behind its watermark, and always sends all rows of
a join key to one task. Here pending rows are buffered in a state table and each micro-batch runs a
batch join, so late rows are still used and a key is spread across tasks as soon as it becomes hot.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from quayline.functions.times import DAY_SECONDS, to_seconds
from quayline.functions.values import parse_time
from quayline.operators.joins import left_join
from quayline.schemas import CALL_HOURS, DURATIONS, names
from quayline.sinks.stored_table import StoredTable

MATCH_DAYS = 30
WATERMARK_DELAY = timedelta(days=1)

_CALL_COLUMNS = ("id_atracacao", "cdtup", "data_inicio_operacao")
_NOT_STARTED = -(2**60)


@dataclass(frozen=True)
class CallJoin:
    """Left-joins each call with its duration rows received within `match_days` of it.

    The *watermark* is the event time that both feeds have reached, minus `disorder`. A call is
    emitted unmatched once the watermark passes its match window, and rows that can no longer match
    are evicted from state. A row that arrives behind the watermark is joined with those still in
    state. As it may have missed matches, it is also written to `late`. No call is ever dropped.
    """

    spark: SparkSession
    folder: str
    match_days: int = MATCH_DAYS
    disorder: timedelta = WATERMARK_DELAY

    @property
    def joined(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/joined-calls")

    @property
    def late(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/late-rows")

    @property
    def waiting(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/waiting-rows")

    def writer(
        self, calls: DataFrame, durations: DataFrame, heartbeats: DataFrame
    ) -> DataStreamWriter:
        """Build the stream writer for the join.

        `heartbeats`, a stream with only `recebido_em`, advances the watermark while feeds are idle.
        """

        def tag_feed(df: DataFrame, feed: str, *columns: str) -> DataFrame:
            event_time = to_seconds("recebido_em").alias("second")
            return df.select(
                lit(feed).alias("feed"), "recebido_em", event_time, *columns
            )

        return (
            tag_feed(calls, "calls", *_CALL_COLUMNS)
            .unionByName(tag_feed(durations, "durations", *names(DURATIONS)), True)
            .unionByName(tag_feed(heartbeats, "heartbeats"), True)
            .writeStream.foreachBatch(self._take_in)
        )

    @property
    def _reach(self) -> int:
        return self.match_days * DAY_SECONDS

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results before committing it to state, so it is safe to retry."""
        state_table = self.waiting
        state_table.create(batch_df.schema)
        state_df, watermark, min_event_time = state_table.read(), _NOT_STARTED, 0

        def write_results(new_df: DataFrame) -> None:
            nonlocal watermark, min_event_time
            df = state_df.withColumn("new", lit(False))
            df = df.union(new_df.withColumn("new", lit(True)))
            bounds = (
                df.groupBy("feed", "new")
                .agg(F.min("second"), F.max("second"))
                .collect()
            )
            prev_watermark = self._watermark(
                [(feed, end) for feed, is_new, _, end in bounds if not is_new]
            )
            watermark = self._watermark([(feed, end) for feed, _, _, end in bounds])
            min_event_time = min((start for _, _, start, _ in bounds), default=0)
            if any(is_new and start < prev_watermark for _, is_new, start, _ in bounds):
                is_late = (col("second") < prev_watermark) & (
                    col("feed") != "heartbeats"
                )
                self.late.append(new_df.where(is_late).drop("second"), batch_id)
            self.joined.append(self._results(df, prev_watermark, watermark), batch_id)

        state_table.append(batch_df, batch_id, before_commit=write_results)
        # Compact the state only when about half of it has expired, so a row is copied about once.
        if min_event_time < watermark - 4 * self._reach:
            state_table.replace(
                state_table.read().where(col("second") >= watermark - 2 * self._reach)
            )

    def _watermark(self, max_times: list[tuple[str, int]]) -> int:
        """Compute the watermark in seconds from (feed, maximum event time) pairs."""
        feed_progress = (
            max(
                [
                    _NOT_STARTED,
                    *(end for feed, end in max_times if feed in (side, "heartbeats")),
                ]
            )
            for side in ("calls", "durations")
        )
        return min(feed_progress) - math.ceil(self.disorder.total_seconds())

    def _results(self, df: DataFrame, prev_watermark: int, watermark: int) -> DataFrame:
        """Return matches that involve a new row, and unmatched calls that expire in this batch."""
        feed = col("feed")
        event_time = col("second")
        is_new = col("new")
        calls = df.where(
            (feed == "calls") & (is_new | (event_time >= prev_watermark - self._reach))
        )
        calls = calls.select(
            *_CALL_COLUMNS, "second", "new", col("recebido_em").alias("call_received")
        )
        durations = (
            df.where(
                (feed == "durations")
                & (is_new | (event_time >= prev_watermark - 2 * self._reach))
            )
            .where(col("id_atracacao").isNotNull())
            .withColumnRenamed("recebido_em", "durations_received")
        )
        unmatched = self._unmatched(
            calls.where(event_time < watermark - self._reach), durations
        )
        return (
            self._new_pairs(calls, durations)
            .unionByName(unmatched, allowMissingColumns=True)
            .withColumn("data_inicio_operacao", parse_time("data_inicio_operacao"))
            .select(
                *_CALL_COLUMNS,
                "call_received",
                "durations_received",
                *names(CALL_HOURS),
            )
        )

    def _new_pairs(self, calls: DataFrame, durations: DataFrame) -> DataFrame:
        """Range-join on call ID and time bucket. Buffered calls match only new durations."""

        def time_bucket(offset: int) -> Column:
            return floor((col("second") + offset) / (2 * self._reach + 1))

        join_key = struct("id_atracacao", "period", "new").alias("key")
        buckets = explode(sequence(time_bucket(-self._reach), time_bucket(self._reach)))
        left = calls.where(col("id_atracacao").isNotNull()).withColumn(
            "period", buckets
        )
        call_is_new = explode(array_distinct(array(lit(True), ~col("new"))))
        right = durations.withColumn("period", time_bucket(0)).withColumn(
            "new", call_is_new
        )
        right = right.select(join_key, "durations_received", *names(CALL_HOURS))
        pairs = left_join(left.select("*", join_key), right, "key")
        return pairs.where(self._near("durations_received"))

    def _unmatched(self, calls: DataFrame, durations: DataFrame) -> DataFrame:
        """Return the calls with no duration row in their match window.

        Daily bounds are enough: if any report is in the window, so is that day's first or last.
        """
        day = col("durations_received").cast("date")
        daily_bounds = durations.groupBy(
            col("id_atracacao").alias("reported_id"), day
        ).agg(
            F.min("durations_received").alias("first"),
            F.max("durations_received").alias("last"),
        )
        same_id = col("id_atracacao") == col("reported_id")
        return calls.join(
            daily_bounds, same_id & (self._near("first") | self._near("last")), "anti"
        )

    def _near(self, received_col: str) -> Column:
        return expr(
            f"abs({received_col} - call_received) <= INTERVAL {self.match_days} DAYS"
        )
