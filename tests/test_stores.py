"""Tests for stored tables, the raw store and incremental tables under failures and retries."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayline.errors import IncompleteOutputError
from quayline.plans import facts
from quayline.plans.incremental import (
    IDS_PER_RANGE,
    CurrentCallsTable,
    IncrementalCargoFact,
)
from quayline.plans.ingest import RawStore, SubjectStore
from quayline.sinks import stored_table
from quayline.sinks.stored_table import StoredTable
from quayline.sources.tables import Tables
from quayline.storage import FileSystem, materialize
from tests.support import (
    assert_same_rows,
    inject_executor_failure,
    create_df,
    zip_bytes,
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    first_file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in first_file


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t [1]"), partition_by=["key"])
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.replace(pairs(spark, (1, "old"), (None, "old")))
    old_snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace(inject_executor_failure(pairs(spark, (2, "lost"))))
    assert_same_rows(table.read(), [(1, "old"), (None, "old")])

    table.replace(pairs(spark, (3, "new")))
    assert_same_rows(table.read(), [(3, "new")])
    assert old_snapshot.count() == 2
    assert Path(table.obsolete_folders()[0]).name == "commit=1"


def test_append_is_idempotent_after_failed_attempt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = pairs(spark, (1, "a"), (1, "a"))
    with pytest.raises(ZeroDivisionError):
        table.append(
            df, "2024/1", before_commit=lambda staged_df: staged_df.count() / 0
        )
    assert table.append(df, "2024/1")
    assert not StoredTable(spark, str(tmp_path)).append(df, "2024/1")
    assert table.read().count() == 2


@pytest.mark.parametrize("compact_after", [1, 32])
def test_append_upserts_by_key(spark, tmp_path, monkeypatch, compact_after):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", compact_after)
    table = StoredTable(spark, str(tmp_path), keys=["key"])
    table.append(pairs(spark, (1, "a"), (1, "b"), (2, "a"), (None, "a")), 0)
    table.append(pairs(spark, (1, "c"), (3, "c"), (None, "c")), 1)
    table.append(pairs(spark, (3, "d"), (3, "d")), 2)
    table.append(pairs(spark, (2, "replayed")), 0)
    assert_same_rows(
        table.read(), [(1, "c"), (2, "a"), (3, "d"), (3, "d"), (None, "a"), (None, "c")]
    )


def test_read_and_compact_require_only_table_path(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path), keys=["key"], partition_by=["key"])
    writer.append(pairs(spark, (1, "old"), (2, "old")), "first")
    writer.append(pairs(spark, (1, "new")), "second")
    reader = StoredTable(spark, str(tmp_path))
    assert_same_rows(reader.read(), [(1, "new"), (2, "old")])
    assert [Path(folder).name for folder in reader.compact()] == [
        "commit=1",
        "commit=2",
    ]
    assert_same_rows(reader.read(), [(1, "new"), (2, "old")])
    assert all("/commit=3/key=" in path for path in reader.read().inputFiles())
    assert reader.has_batch("first")
    assert reader.last_batch() == "second"


def test_append_avoids_directory_listing_and_compacts_only_recent_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    monkeypatch.delattr(FileSystem, "children")
    for batch_id in range(7):
        assert StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
    table = StoredTable(spark, str(tmp_path))
    assert not table.append(spark.range(1), 2)
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(7)])
    active_commits = {Path(path).parent.name for path in table.read().inputFiles()}
    assert active_commits == {"commit=4", "commit=8", "commit=9"}


def create_download_df(spark, download_id, year, ids, site="a", **overrides):
    content = "\n".join(["IDCarga", *map(str, ids)]).encode()
    row = {
        "download_id": download_id,
        "site": site,
        "ano_pasta": year,
        "fetched_at": datetime(2025, 1, download_id),
        "file_bytes": zip_bytes([(f"{year}Carga.txt", content)] if ids else []),
    }
    return create_df(spark, "archive_downloads", [row | overrides])


def read_stored_ids(store):
    return sorted(row.id_carga for row in store.years.read().collect())


def test_ingest_overwrites_only_matching_site_and_year(spark, tmp_path):
    store = SubjectStore(spark, str(tmp_path), "Carga")
    initial = create_download_df(spark, 1, 2023, [1]).union(
        create_download_df(spark, 2, 2024, [2, 3])
    )
    store.ingest(initial.union(create_download_df(spark, 3, 2024, [9], site="b")))
    store.ingest(create_download_df(spark, 5, 2024, [4]))
    assert read_stored_ids(store) == [1, 4, 9]

    outdated = create_download_df(spark, 4, 2024, [5])
    rejected = create_download_df(spark, 6, 2024, [6], http_status=503)
    store.ingest(initial.union(outdated).union(rejected))
    assert read_stored_ids(store) == [1, 4, 9]
    assert_same_rows(
        store.refused().select("download_id", "reason"), [(6, "HTTP status 503")]
    )

    store.ingest(create_download_df(spark, 7, 2023, []))
    assert read_stored_ids(store) == [4, 9]
    obsolete_folders = store.years.compact()
    assert read_stored_ids(store) == [4, 9]
    assert obsolete_folders
    assert not any(
        f"{folder}/" in path
        for folder in obsolete_folders
        for path in store.years.read().inputFiles()
    )


def test_ingest_skips_already_ingested_downloads(spark, tmp_path):
    store = SubjectStore(spark, str(tmp_path), "Carga")
    store.ingest(create_download_df(spark, 1, 2024, [1]))
    store.ingest(
        create_download_df(spark, 1, 2024, [], file_bytes=None).union(
            create_download_df(spark, 2, 2023, [2])
        )
    )
    assert read_stored_ids(store) == [1, 2]
    assert store.refused().count() == 0


def test_ingest_overwrites_year_atomically(spark, tmp_path, monkeypatch):
    store = RawStore(spark, str(tmp_path))
    store.ingest(create_download_df(spark, 1, 2024, [1]))
    original_publish_text = FileSystem.publish_text

    def fail_on_ledger_write(fs, path, text):
        if "/ledger/" in path:
            raise InterruptedError
        original_publish_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "publish_text", fail_on_ledger_write)
        store.ingest(create_download_df(spark, 2, 2024, [2]), batch="second")
    assert_same_rows(store.members().select("download_id"), [(1,)])
    store.ingest(create_download_df(spark, 2, 2024, [2]), batch="second")
    assert_same_rows(store.members().select("download_id"), [(2,)])


def test_calls_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    calls = Tables(spark, odd_dir).calls
    full_load, incremental = (
        CurrentCallsTable(spark, str(tmp_path / name)) for name in "ab"
    )
    full_load.merge(calls, batch="all")
    for year in [2025, 2024, 2022, 2024, 2023]:
        incremental.merge(calls.where(col("ano_pasta") == year), batch=year)
    assert_same_rows(incremental.read(), full_load.read().collect())
    assert (
        incremental.quarantined().count()
        == calls.where("id_atracacao IS NULL").count()
        > 0
    )

    full_load.merge(calls, batch="again")
    assert (
        spark.read.parquet(f"{tmp_path}/a/commit=2")
        .dropna(subset="id_atracacao")
        .count()
        == 0
    )


def test_cargo_fact_matches_full_recompute_after_each_batch(spark, tmp_path):
    batches = {
        2021: ([1, 2, None], [3]),
        2022: ([3, None], [1, 1, None]),
        2023: ([3], []),
    }

    def create_input_df(table_name, side_index, **values):
        rows = (
            {"id_carga": key, "recebido_em": datetime(year, 1, 1), **values}
            for year, keys in batches.items()
            for key in keys[side_index]
        )
        return create_df(spark, table_name, rows)

    movements = create_input_df("carga", 0, acondicionamento="Conteinerizada")
    contents = create_input_df("carga_conteinerizada", 1, peso_conteinerizado="5")
    for year in batches:
        for cutoff_year in (year, year, year - 1):
            fact = IncrementalCargoFact(spark, str(tmp_path))
            fact.advance(movements, contents, through=datetime(cutoff_year, 1, 1))
        is_received = F.year("recebido_em") <= year
        expected = facts.cargo(
            movements.where(is_received), contents.where(is_received)
        )
        assert_same_rows(fact.read(), expected.collect())
    last_commit = spark.read.parquet(f"{tmp_path}/commit=3")
    assert_same_rows(last_commit.select("pairing", "id_carga"), [("matched", 3)])


@pytest.fixture
def halves(spark):
    """Movements and contents for 2021-2024 (none in 2023): duplicate, null-ID, early and late rows."""

    def create_input_df(table_name, keys_by_year, **values):
        rows = (
            {"id_carga": key, "recebido_em": datetime(year, 1, 1), **values}
            for year, keys in keys_by_year.items()
            for key in keys
        )
        return create_df(spark, table_name, rows)

    movement_keys = {
        2021: [1, 1, None, None],
        2022: [-2, None, 4],
        2024: [1, None, IDS_PER_RANGE],
    }
    content_keys = {2021: [-2, None, IDS_PER_RANGE], 2022: [1, 1, 5], 2024: [-2, None]}
    return (
        create_input_df("carga", movement_keys, acondicionamento="Conteinerizada"),
        create_input_df("carga_conteinerizada", content_keys, peso_conteinerizado="5"),
    )


def assert_incremental_matches_batch(fact, inputs, year):
    fact.advance(*inputs, through=datetime(year, 1, 1))
    received_inputs = (df.where(F.year("recebido_em") <= year) for df in inputs)
    assert_same_rows(fact.read(), facts.cargo(*received_inputs).collect())


def test_advance_reads_each_input_row_once(spark, tmp_path, halves):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    inputs = [df.coalesce(1).rdd.map(count_row).toDF(df.schema) for df in halves]
    fact = IncrementalCargoFact(spark, str(tmp_path))
    for year in (2021, 2022):
        rows_read.value = 0
        fact.advance(*inputs, through=datetime(year, 1, 1))
        assert rows_read.value == sum(df.count() for df in halves)


def test_cargo_fact_matches_full_recompute_after_compaction_and_empty_batches(
    spark, tmp_path, halves, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    fact = IncrementalCargoFact(spark, str(tmp_path))
    for year in range(2020, 2025):
        assert_incremental_matches_batch(fact, halves, year)


@pytest.mark.parametrize(("stopped", "resumed"), [(2022, [2024]), (2024, [2022, 2024])])
def test_cargo_fact_recovers_from_failure_between_writes(
    spark, tmp_path, halves, monkeypatch, stopped, resumed
):
    def failing_join(*_):
        raise InterruptedError

    fact = IncrementalCargoFact(spark, str(tmp_path))
    fact.advance(*halves, through=datetime(2021, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("quayline.plans.incremental.left_join", failing_join)
        fact.advance(*halves, through=datetime(stopped, 1, 1))
    for year in resumed:
        assert_incremental_matches_batch(fact, halves, year)


def test_incremental_load_prunes_history_partitions_by_id_range(spark, tmp_path):
    def create_input_df(table_name, key_column):
        arrivals = [(1, 2021), (IDS_PER_RANGE, 2021), (1, 2022)]
        rows = (
            {key_column: key, "recebido_em": datetime(year, 1, 1)}
            for key, year in arrivals
        )
        return create_df(spark, table_name, rows)

    current_calls = CurrentCallsTable(spark, f"{tmp_path}/calls")
    fact = IncrementalCargoFact(spark, f"{tmp_path}/cargo")

    def load_year(year):
        current_calls.merge(
            create_input_df("atracacao", "id_atracacao").where(
                F.year("recebido_em") == year
            ),
            year,
        )
        inputs = create_input_df("carga", "id_carga"), create_input_df(
            "carga_conteinerizada", "id_carga"
        )
        fact.advance(*inputs, through=datetime(year, 1, 1))

    load_year(2021)
    unaffected_files = list(tmp_path.rglob("id_range=1/*.parquet"))
    assert len(unaffected_files) == 2
    for path in unaffected_files:
        path.write_bytes(b"damage made up for the test")
    load_year(2022)
    assert fact.read().where("id_carga = 1").count() == 4
