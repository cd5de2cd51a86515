"""Scalability tests: skew handling, avoiding join explosion, and column and partition pruning."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_format,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from quayline.errors import QuaylineError
from quayline.operators import running
from quayline.operators.graphs import RangePartitionedEdges
from quayline.operators.joins import left_join, skew_safe_join, deterministic_salt
from quayline.plans import queries as plans
from quayline.plans.ingest import RawStore
from quayline.quality import durations
from quayline.reports import berths, commodities
from quayline.reports.queries import calls_year_over_year
from quayline.schemas import CARGO
from quayline.storage import scratch_folder
from tests.support import assert_same_rows, create_df, get_physical_plan, zip_bytes

LARGE_ROW_COUNT = 200_000


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def count_listing_jobs(spark):
    """Count the file listing jobs run so far. Spark runs one for over 32 subdirectories."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_PARALLEL_LISTING_JOB_COUNT().getCount()


def test_left_join_spreads_hot_key_with_duplicate_rows_across_partitions(
    spark, set_conf
):
    # Duplicates compress so well that AQE would otherwise coalesce this shuffle into one partition.
    set_conf({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    movements = spark.range(10).selectExpr("id AS key")
    contents = spark.range(0, LARGE_ROW_COUNT, numPartitions=64).selectExpr(
        "7L AS key", "'same' AS value"
    )
    counts = count_rows_per_partition(left_join(movements, contents, "key"))
    assert sum(counts) == LARGE_ROW_COUNT + 9
    assert max(counts) < LARGE_ROW_COUNT / 3


def test_left_join_detects_hot_key_by_output_size_when_inputs_are_small(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    left = spark.range(500).selectExpr("7L AS key", "id AS a")
    right = spark.range(40_000).selectExpr("7L AS key", "id AS b")
    counts = count_rows_per_partition(left_join(left, right, "key"))
    assert sum(counts) == 500 * 40_000
    assert max(counts) < sum(counts) / 3


def test_left_join_spreads_many_hot_keys_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    left, right = (
        spark.range(45_000).selectExpr("id % 1500 AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined = left_join(left, right, "key", pairs_per_tile=49)
    joined = joined.withColumn("task", spark_partition_id())
    key_stats = joined.groupBy("key").agg(
        F.count("*").alias("pairs"), count_distinct("task") > 2
    )
    assert_same_rows(
        key_stats.groupBy(key_stats.columns[1:]).count(), [(900, True, 1500)]
    )


def test_running_aggregates_spread_tied_values_of_one_group_across_partitions(
    spark, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "'hot' AS key", "60 AS value", "id AS name"
    )
    ranked = running.with_running_aggregates_by_range(
        df, ["key"], [-col("value"), "name"], before=running.sum_before("value")
    )
    counts = count_rows_per_partition(ranked.where("before = 60 * name"))
    assert sum(counts) == LARGE_ROW_COUNT
    assert max(counts) < LARGE_ROW_COUNT / 2


def test_double_bookings_do_not_self_join_revisions_of_same_call(spark):
    def format_timestamp(day):
        timestamp = expr(f"TIMESTAMP '2024-01-{day}' + make_dt_interval(0, 0, 0, id)")
        return date_format(timestamp, "dd/MM/yyyy HH:mm:ss")

    stays = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id", "'B' AS id_berco", "least(id, 1) AS id_atracacao"
    )
    calls = stays.withColumns(
        {
            "data_atracacao": format_timestamp("01"),
            "data_desatracacao": format_timestamp("11"),
        }
    )
    assert_same_rows(berths.find_double_bookings(calls), [("B", 0, 1, 10 * 86_400 - 1)])


def spy_on_first_arg(monkeypatch, module, name):
    """Patch a module's function and return a list that records the first argument of each call."""
    captured_args = []
    original = getattr(module, name)

    def spy(df, *args, **kwargs):
        captured_args.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return captured_args


@pytest.fixture
def berth_calls(spark):
    """Calls at a quiet and a busy berth, some duplicated, revised, incomplete or open-ended."""
    stays = [
        ("quiet", 1, "01/01/2024", "03/01/2024"),
        ("quiet", 2, "02/01/2024", "04/01/2024"),
        ("quiet", 3, "04/01/2024", "06/01/2024"),
        ("quiet", 3, "05/01/2024", "07/01/2024"),
        ("quiet", None, "05/01/2024", "06/01/2024"),
        ("quiet", 4, "05/01/2024", "05/01/2024"),
        ("quiet", 5, "05/01/2024", None),
        *[("busy", 6, "01/01/2024", "02/01/2024")] * 10,
        *[("busy", 7, "01/02/2024", "31/12/9999")] * 2,
        ("busy", 8, "01/06/2030", "02/06/2030"),
        ("busy", 8, "01/06/2030", "03/06/2030"),
        *[(None, call_id, "01/01/2024", "03/01/2024") for call_id in range(20)],
    ]
    rows = (
        {
            "id_berco": berth_id,
            "id_atracacao": call_id,
            "data_atracacao": f"{start} 00:00:00",
            "data_desatracacao": end and f"{end} 00:00:00",
        }
        for berth_id, call_id, start, end in stays
    )
    return create_df(spark, "atracacao", rows)


DOUBLE_BOOKINGS = [("quiet", 1, 2, 86_400), ("busy", 7, 8, 2 * 86_400)]


def test_double_bookings_filter_non_overlapping_calls_before_join(
    berth_calls, monkeypatch
):
    join_inputs = spy_on_first_arg(monkeypatch, berths, "with_spells")
    assert_same_rows(berths.find_double_bookings(berth_calls), DOUBLE_BOOKINGS)
    assert {stay.id_atracacao for stay in join_inputs[0].collect()} == {1, 2, 7, 8}


def test_double_bookings_avoid_single_task_sort_for_skewed_berth(
    berth_calls, monkeypatch
):
    monkeypatch.setattr(berths, "MAX_ROWS_PER_BERTH", 10)
    sort_inputs = spy_on_first_arg(monkeypatch, berths, "contested")
    assert_same_rows(berths.find_double_bookings(berth_calls), DOUBLE_BOOKINGS)
    assert {stay.id_berco for stay in sort_inputs[0].collect()} == {"quiet"}


def test_double_bookings_do_not_use_broadcast_join(berth_calls):
    double_bookings = berths.find_double_bookings(berth_calls)
    assert_same_rows(double_bookings, DOUBLE_BOOKINGS)
    assert "Broadcast" not in get_physical_plan(double_bookings)


def test_graph_traversal_reads_only_frontier_ranges(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges = RangePartitionedEdges(
        spark.range(1_000, 9_000).selectExpr("string(id) source", "'end' target")
    )
    frontier = spark.sql("SELECT '5500' AS node, 0 AS hops")
    scanned_edges = edges.with_starts(frontier, edges.ranges_of(frontier))
    assert scanned_edges.count() < 2_000
    assert_same_rows(scanned_edges.where("hops = 0").select("source"), [("5500",)])


@pytest.fixture
def content_shuffles(spark, set_conf):
    """Disable auto-broadcast and return a function counting file content shuffles since setup."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )

    spark.range(1).collect()
    baseline_id = list_executions()[-1].executionId()

    def count_shuffles():
        physical_plans = (
            run.physicalPlanDescription()
            for run in list_executions()
            if run.executionId() > baseline_id
        )
        stage_pattern = (
            r"ShuffleQueryStage\nOutput [^\n]*\b(?:file_bytes|content|body|line)#"
        )
        return sum(len(re.findall(stage_pattern, plan)) for plan in physical_plans)

    return count_shuffles


def test_aqe_splits_skewed_join_against_aggregate(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id < 100, id, 7) AS key"
    )
    joined = skew_safe_join(
        df, spark.range(100).groupBy(col("id").alias("key")).count(), "key"
    )
    assert len(joined.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined)


def test_deterministic_salt_is_independent_of_row_order(spark):
    df = spark.range(0, 1_000, numPartitions=4)
    first_attempt, retry = (
        input_df.withColumn("salt", deterministic_salt(input_df, lit(16)))
        for input_df in (df, df.sortWithinPartitions(desc("id")))
    )
    assert_same_rows(retry, first_attempt.collect())


def test_reconcile_durations_avoids_join_explosion_on_hot_call_id(spark):
    base_df = spark.range(LARGE_ROW_COUNT).withColumn("id_atracacao", lit(7))
    berthed_at = expr("TIMESTAMP '2024-01-01' + make_dt_interval(0, 0, 0, id)")
    calls = base_df.withColumns(
        {
            "cdtup": lit("P"),
            "data_chegada": lit("01/01/2024 00:00:00"),
            "data_atracacao": date_format(berthed_at, "dd/MM/yyyy HH:mm:ss"),
        }
    )
    # Computed waits increase in steps of one second, reported waits in steps of 0.01 hours (36 s).
    reports = base_df.withColumn(
        "t_espera_atracacao", expr("printf('%d,%02d', id div 100, id % 100)")
    )
    result = durations.reconcile_durations(
        calls.unionByName(create_df(spark, "atracacao", []), allowMissingColumns=True),
        reports.unionByName(
            create_df(spark, "tempos_atracacao", []), allowMissingColumns=True
        ),
    )
    match_count = sum(
        len(range(max(36 * n - 60, 0), min(36 * n + 61, LARGE_ROW_COUNT)))
        for n in range(LARGE_ROW_COUNT)
    )
    assert_same_rows(
        result.where("comparable > 0"),
        [
            (
                "P",
                "t_espera_atracacao",
                LARGE_ROW_COUNT**2,
                LARGE_ROW_COUNT**2,
                LARGE_ROW_COUNT**2 - match_count,
                0,
            )
        ],
    )


def test_net_tonnes_avoids_join_explosion_on_hot_cargo_id(spark):
    cargo = spark.range(2 * LARGE_ROW_COUNT).selectExpr(
        "7 AS id_carga",
        "if(id % 2 = 0, 'Conteinerizada', NULL) AS acondicionamento",
        "'own' AS cd_mercadoria",
        "'3' AS peso_bruto",
    )
    contents = spark.range(LARGE_ROW_COUNT).selectExpr(
        "7 AS id_carga",
        "string(id) AS cd_mercadoria_conteinerizada",
        "'2' AS peso_conteinerizado",
    )
    totals = commodities.net_tonnes(cargo, contents).groupBy("net_tonnes").count()
    assert_same_rows(
        totals, [(2 * LARGE_ROW_COUNT, LARGE_ROW_COUNT), (3 * LARGE_ROW_COUNT**2, 1)]
    )


def test_report_prunes_columns_and_parses_each_timestamp_once(spark, sample_dir):
    plan = get_physical_plan(calls_year_over_year(spark, sample_dir))
    assert (
        "struct<id_atracacao:bigint,cdtup:string,data_inicio_operacao:string>" in plan
    )
    assert plan.count("RLIKE") == 1


def test_raw_store_prunes_partitions_by_subject(spark, tmp_path):
    members = [
        ("2024Carga.txt", b"IDCarga\n1\n"),
        ("2024Atracacao.txt", b"IDAtracacao\n2\n"),
    ]
    store = RawStore(spark, str(tmp_path))
    store.ingest(
        create_df(
            spark,
            "archive_downloads",
            [{"download_id": 1, "file_bytes": zip_bytes(members)}],
        )
    )
    (calls_file,) = tmp_path.rglob("subject_name=Atracacao/*.parquet")
    calls_file.write_bytes(b"damage made up for the test")
    assert (
        store.files().of_subjects(["Carga"]).by_name(CARGO).collect()[0].id_carga == 1
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuaylineError, match=re.escape("spark.checkpoint.dir")):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
