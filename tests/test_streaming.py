"""Tests for streaming jobs across restarts, replayed batches and late-arriving data."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import datediff, input_file_name, lit

from quayline.catalog import get_expected_sql
from quayline.cli import main
from quayline.errors import QuaylineError
from quayline.functions.times import to_seconds
from quayline.sinks.stored_table import StoredTable
from quayline.sources.tables import TABLE_SCHEMAS, Tables
from quayline.streaming import call_join, calls, cargo, jobs, queries
from quayline.streaming.replay import replay
from tests.support import assert_same_rows, create_df, run_sql

MONDAY = datetime(2024, 1, 1)


class TableStream:
    """A Parquet streaming source for one table that tests append batches to."""

    def __init__(self, spark, table, folder):
        folder.mkdir()
        self._spark = spark
        self._table = table
        self._folder = str(folder)
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            self._folder
        )

    def add(self, *rows, day=0):
        timestamped_rows = (
            {"recebido_em": MONDAY + timedelta(days=day)} | row for row in rows
        )
        create_df(self._spark, self._table, timestamped_rows).coalesce(1).write.parquet(
            self._folder, "append"
        )


@pytest.fixture
def run(tmp_path, set_conf):
    """Return a function that runs a job from its checkpoint until all available data is processed."""
    set_conf({"spark.sql.shuffle.partitions": 2})

    def run_available_now(writer):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        return query

    return run_available_now


@pytest.fixture(params=["before storing", "after storing"])
def crash_and_restart(request, run, monkeypatch):
    """Like `run`, but inject a failure during the next micro-batch and then restart the job."""
    original_append = StoredTable.append

    def failing_append(table, df, batch, before_commit=None):
        if request.param == "after storing" or before_commit:
            original_append(table, df, batch, before_commit)
        raise InterruptedError("crash made up for the test")

    def run_with_crash(writer):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "append", failing_append)
            run(writer)
        run(writer)

    return run_with_crash


def test_deduplication_emits_records_exactly_once_after_crash(
    spark, tmp_path, run, crash_and_restart
):
    source = TableStream(spark, "carga", tmp_path / "feed")
    table = StoredTable(spark, f"{tmp_path}/out")
    job = cargo.deduplicate_records(source.stream, table)
    source.add({"id_carga": 1}, day=1)
    source.add({"id_carga": 1}, {}, day=0)
    run(job)
    source.add({"id_carga": 2}, {}, day=400)
    crash_and_restart(job)
    source.add({"id_carga": 2}, {"id_carga": 1, "teu": "2"}, day=900)
    run(job)
    assert_same_rows(
        table.read().select("id_carga", datediff("first_received", lit(MONDAY.date()))),
        [(None, 0), (1, 0), (2, 400), (1, 900)],
    )


def test_window_totals_are_not_double_counted_after_crash(
    spark, tmp_path, run, crash_and_restart
):
    source = TableStream(spark, "carga", tmp_path / "feed")
    table = cargo.port_window_table(spark, f"{tmp_path}/out")
    known_calls = [{"id_atracacao": 1, "cdtup": "P"}]
    job = cargo.sum_tonnes_by_window(
        source.stream,
        lambda: create_df(spark, "atracacao", known_calls),
        table,
        f"{tmp_path}/placed",
        weeks=2,
    )
    source.add(
        {"id_atracacao": 1, "peso_bruto": "1"},
        {"id_atracacao": 2, "peso_bruto": "5"},
        day=6,
    )
    run(job)
    source.add({"id_atracacao": 1, "peso_bruto": "10"}, day=7)
    known_calls.append({"id_atracacao": 2, "cdtup": "reported after its cargo"})
    crash_and_restart(job)
    week_starts = [(MONDAY + timedelta(weeks=offset)).date() for offset in (-1, 0, 1)]
    late_call_totals = [
        ("reported after its cargo", start, 1, 5) for start in week_starts[:2]
    ]
    assert_same_rows(
        table.read(),
        [
            ("P", week_starts[0], 1, 1),
            ("P", week_starts[1], 2, 11),
            ("P", week_starts[2], 1, 10),
            *late_call_totals,
        ],
    )


def test_late_report_merges_two_sessions(spark, tmp_path, run):
    source = TableStream(spark, "atracacao", tmp_path / "feed")
    table = calls.port_day_table(spark, f"{tmp_path}/out")
    job = calls.summarise_arrivals(source.stream, table)
    arrival_times = [
        "01/01/2024 12:00:00",
        "03/01/2024 12:00:00",
        "04/01/2024 12:00:01",
    ]
    source.add(*({"cdtup": "P", "data_chegada": time} for time in arrival_times))
    run(job)
    assert_same_rows(
        calls.sessionise_arrivals(table.read()).select("call_rows"), [(1,), (1,), (1,)]
    )
    source.add({"cdtup": "P", "data_chegada": "02/01/2024 12:00:00"}, day=300)
    run(job)
    assert_same_rows(
        calls.sessionise_arrivals(table.read()).select("call_rows"), [(3,), (1,)]
    )


@pytest.fixture
def joining(spark, tmp_path):
    """Return a `CallJoin`, its stream writer, and its call, duration and heartbeat sources."""
    tables = "atracacao", "tempos_atracacao", "paralisacao"
    sources = [TableStream(spark, table, tmp_path / table) for table in tables]
    join = call_join.CallJoin(spark, f"{tmp_path}/out")
    return join, join.writer(*(source.stream for source in sources)), *sources


def read_stay_durations(join):
    return join.joined.read().select("id_atracacao", "t_estadia")


def test_heartbeats_flush_unmatched_calls_and_evict_state(
    joining, run, crash_and_restart
):
    join, job, call_reports, durations, heartbeats = joining
    call_reports.add({"id_atracacao": 1}, {"id_atracacao": 2})
    run(job)
    durations.add({"id_atracacao": 1, "t_estadia": "in time"}, day=30)
    durations.add({"id_atracacao": 2, "t_estadia": "too late"}, day=30.001)
    crash_and_restart(job)
    assert_same_rows(read_stay_durations(join), [(1, "in time")])
    heartbeats.add({}, day=130)
    run(job)
    assert_same_rows(join.waiting.read().select("feed"), [("heartbeats",)])
    assert_same_rows(read_stay_durations(join), [(1, "in time"), (2, None)])


def test_out_of_order_rows_are_joined_and_recorded_as_late(joining, run):
    join, job, call_reports, durations, heartbeats = joining
    heartbeats.add({}, day=100)
    run(job)
    call_reports.add({"id_atracacao": 1}, day=97)
    durations.add({"id_atracacao": 1, "t_estadia": "three days late"}, day=97)
    call_reports.add({"id_atracacao": 2}, day=0)
    run(job)
    assert_same_rows(read_stay_durations(join), [(1, "three days late"), (2, None)])
    late_df = join.late.read().select("feed", "id_atracacao")
    assert_same_rows(late_df, [("calls", 1), ("durations", 1), ("calls", 2)])


def test_key_that_becomes_hot_mid_stream_is_spread_across_tasks(joining, run, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    join, job, call_reports, durations, _ = joining
    call_reports.add({"id_atracacao": 1})
    run(job)
    call_reports.add(*({"id_atracacao": 7, "cdtup": str(i)} for i in range(300)))
    durations.add(*({"id_atracacao": 7, "t_estadia": str(i)} for i in range(15_000)))
    run(job)
    counts_by_file = join.joined.read().groupBy(input_file_name()).count()
    rows_per_task = [count for _, count in counts_by_file.collect()]
    assert sum(rows_per_task) == 300 * 15_000
    assert max(rows_per_task) < 0.9 * sum(rows_per_task)


@pytest.mark.parametrize("batches", [1, 5])
def test_join_result_is_independent_of_batch_count(
    spark, odd_dir, tmp_path, set_conf, batches
):
    set_conf({"spark.sql.shuffle.partitions": 2})
    tables = Tables(spark, odd_dir)
    sources = {
        "atracacao": tables.calls,
        "tempos_atracacao": tables.durations,
        jobs.HEARTBEATS: spark.sql("SELECT TIMESTAMP_NTZ '2030-01-01' AS recebido_em"),
    }
    order = to_seconds("recebido_em")
    joined = replay(
        jobs.port_call_join, sources, str(tmp_path), order=order, batches=batches
    )
    assert_same_rows(
        joined, run_sql(odd_dir, get_expected_sql(queries.stream_port_call_join))[1]
    )


def test_completed_backfill_cannot_be_resumed(spark, empty_dir, tmp_path):
    queries.stream_port_call_join(spark, empty_dir, output_dir=str(tmp_path))
    folder = f"{tmp_path}/port_call_join"
    job = jobs.port_call_join(jobs.Inbox(spark, f"{folder}/inbox"), folder)
    with pytest.raises(QuaylineError, match="have ended"):
        jobs.start(spark, job, folder)


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": 2})
    source = TableStream(spark, "carga", tmp_path / "carga.parquet")
    for key in range(3):
        source.add({"id_carga": key})
    job = jobs.cargo_dedup(
        jobs.Inbox(spark, str(tmp_path), batch_bytes=1), f"{tmp_path}/out"
    )
    query = jobs.start(spark, job, f"{tmp_path}/out")
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert job.result().count() == 3


def test_job_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": 2})
    original_conf = spark.conf.getAll
    TableStream(spark, "carga", tmp_path / "carga.parquet").add({"id_carga": 1})
    job = jobs.cargo_dedup(jobs.Inbox(spark, str(tmp_path)), f"{tmp_path}/out")
    query = jobs.start(spark, job, f"{tmp_path}/out")
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_stream_command_ingests_only_new_records(spark, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": 2})
    source = TableStream(spark, "carga", tmp_path / "carga.parquet")
    command = [
        "stream",
        "cargo_dedup",
        "--inbox",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    for ids in ([1, 2], [2, 3]):
        source.add(*({"id_carga": key} for key in ids))
        assert main(command) == 0
    stored_df = StoredTable(spark, f"{tmp_path}/out/cargo-records").read()
    assert_same_rows(stored_df.select("id_carga"), [(1,), (2,), (3,)])
