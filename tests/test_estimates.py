"""Accuracy tests for sketches and models, using exact results and holdout years."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from quayline.models import (
    long_waits,
    net_weights,
    queries,
    segments,
    unusual_calls,
    work_hours,
)
from quayline.models.port_model import PortModel
from quayline.plans.queries import other_subject_facts
from quayline.reports import estimates
from quayline.reports import queries as reports
from quayline.sinks.stored_table import StoredTable
from quayline.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    read_table_rows,
    write_data_folder,
)

CARGO_WEIGHTS_SQL = """
    SELECT *, replace(peso_bruto, ',', '.')::DOUBLE AS tonnes FROM carga
    WHERE regexp_full_match(peso_bruto, '[0-9]{1,12}(,[0-9]{1,6})?') AND peso_bruto ~ '.*[1-9].*'
"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_call_counts_are_exact_at_low_cardinality(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT cd_mercadoria, ano_pasta, count(*), count(DISTINCT id_atracacao) FROM carga
        WHERE cd_mercadoria IS NOT NULL AND id_atracacao IS NOT NULL
        GROUP BY cd_mercadoria, ROLLUP (ano_pasta)""",
    )
    assert_same_rows(reports.approx_calls_per_commodity(spark, data_dir), expected)


def test_high_cardinality_call_counts_are_estimated_from_bounded_sketches(spark):
    cargo = spark.range(400_000).selectExpr(
        "'0201' AS cd_mercadoria",
        "int(2023 + id div 200000) AS ano_pasta",
        "id % 300000 AS id_atracacao",
    )

    def estimate_by_year(df):
        result = estimates.estimate_distinct_calls(estimates.build_call_sketches(df))
        return dict(result.select("ano_pasta", "approx_calls").collect())

    assert estimate_by_year(cargo) == pytest.approx(
        {2023: 200_000, 2024: 200_000, None: 300_000}, rel=0.05
    )
    assert estimate_by_year(cargo.union(cargo).repartition(5)) == estimate_by_year(
        cargo
    )
    assert (
        estimates.build_call_sketches(cargo).agg(F.max(length("sketch"))).first()[0]
        < 70_000
    )


def test_weight_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"SELECT ano_pasta, natureza_carga, list(tonnes) FROM ({CARGO_WEIGHTS_SQL}) GROUP BY ALL",
    )
    weights = {
        (year, cargo_type): sorted(values) for year, cargo_type, values in groups
    }
    result = reports.approx_weight_quantiles(spark, data_dir).collect()
    assert len(result) == len(weights)
    for year, cargo_type, count, *quantiles in result:
        values = weights[year, cargo_type]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= value <= values[max_rank - 1]


def assert_frequent_routes(result, routes):
    counts = Counter(route for route in routes if None not in route)
    total = counts.total()
    actual = {(row.origem, row.destino): row for row in result.collect()}
    assert {
        route for route, count in counts.items() if count >= total / 1000
    } <= actual.keys()
    for route, row in actual.items():
        assert row.total_rows == total
        assert counts[route] >= total / 2000 >= abs(row.approx_rows - counts[route])


def test_frequent_routes(spark, data_dir):
    routes = [
        (row["origem"], row["destino"]) for row in read_table_rows(data_dir, "carga")
    ]
    assert_frequent_routes(reports.frequent_routes(spark, data_dir), routes)


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    cargo = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "string(if(id % 2 = 0, id, -floor(pow(rand(1), 2) * 600))) AS origem",
        "'X' AS destino",
    )
    assert_frequent_routes(
        estimates.find_frequent_routes(cargo), map(tuple, cargo.collect())
    )


def test_work_hours_model_beats_median_baseline_on_holdout_year(spark, sample_dir):
    result = queries.operation_time_model(spark, sample_dir).toPandas()
    train, test = (result[result.split_name == name] for name in ("train", "test"))
    assert min(len(train), len(test)) >= 200
    error = np.abs(np.log(test.predicted_hours / test.actual_hours)).mean()
    assert (
        error
        <= 0.5 * np.abs(np.log(train.actual_hours.median() / test.actual_hours)).mean()
    )


def test_work_hours_are_predicted_for_every_call_with_cargo_weight(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""SELECT id_atracacao, min(ano_pasta) = (SELECT max(ano_pasta) FROM atracacao)
        FROM atracacao SEMI JOIN ({CARGO_WEIGHTS_SQL}) USING (id_atracacao) GROUP BY id_atracacao""",
    )
    is_holdout = dict(expected)
    result = queries.operation_time_model(spark, data_dir).collect()
    assert sorted(row.id_atracacao for row in result) == sorted(is_holdout)
    for call_id, split, actual, predicted in result:
        assert split == (
            "unlabelled"
            if actual is None
            else "test" if is_holdout[call_id] else "train"
        )
        assert 0 < predicted < math.inf


def test_saved_model_reproduces_predictions_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    examples = work_hours.examples(tables.calls, tables.durations, tables.cargo)
    holdout_outliers = examples.where("split_name = 'test'").selectExpr(
        "id_atracacao", "'9999' AS t_operacao"
    )
    corrupted_durations = tables.durations.unionByName(
        holdout_outliers, allowMissingColumns=True
    )
    work_hours.estimate(tables.calls, corrupted_durations, tables.cargo, str(tmp_path))
    predictions = work_hours.predict(PortModel.load(spark, str(tmp_path)), examples)
    columns = ["id_atracacao", "predicted_hours"]
    assert_same_rows(
        predictions.select(columns),
        queries.operation_time_model(spark, sample_dir).select(columns).collect(),
    )


def test_long_wait_classifier_meets_auc_threshold_on_holdout_year(spark, sample_dir):
    result = queries.long_wait_classifier(spark, sample_dir).toPandas()
    test = result[result.split_name == "test"]
    pos_scores, neg_scores = (
        test.probability[test.long_wait == label].to_numpy() for label in (True, False)
    )
    assert len(test) >= 300
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.7


def test_every_wait_gets_a_probability(spark, data_dir):
    result = queries.long_wait_classifier(spark, data_dir)
    waits = reports.queue_at_arrival(spark, data_dir)
    assert_same_rows(
        result.where("probability BETWEEN 0 AND 1").select(
            "cdtup", "id_atracacao", "long_wait"
        ),
        waits.selectExpr("cdtup", "id_atracacao", "wait_seconds > 86400").collect(),
    )


def create_waiting_calls_df(spark, *berthing_times, first_year=2023):
    rows = (
        {
            "id_atracacao": call_id,
            "ano_pasta": first_year + (call_id > 0),
            "data_atracacao": berthed,
        }
        for call_id, berthed in enumerate(berthing_times)
    )
    return create_df(
        spark,
        "atracacao",
        ({"cdtup": "P", "data_chegada": "01/01/2023 00:00:00"} | row for row in rows),
    )


@pytest.mark.parametrize("berthed", ["01/01/2023 00:00:00", "09/01/2023 00:00:00"])
def test_own_berthing_time_does_not_leak_into_call_features(spark, berthed):
    examples = long_waits.build_examples(
        create_waiting_calls_df(spark, "02/01/2023 00:00:00", berthed)
    )
    assert examples.where("id_atracacao = 1").first().ships_waiting == 1


@pytest.mark.parametrize("calls", [1, 2])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, calls):
    calls_df = create_waiting_calls_df(spark, *["09/01/2023 00:00:00"] * calls)
    scored = long_waits.train_and_predict(calls_df, f"{tmp_path}/waits")
    assert [row.probability for row in scored.collect()] == [
        0.5 if calls == 1 else 1.0
    ] * calls

    durations = create_df(
        spark, "tempos_atracacao", [{"id_atracacao": 0, "t_operacao": "5"}]
    )
    cargo = create_df(spark, "carga", [{"id_atracacao": 0, "peso_bruto": "5"}])
    hours = work_hours.estimate(calls_df, durations, cargo, f"{tmp_path}/hours")
    assert hours.first().predicted_hours == (None if calls == 1 else pytest.approx(5))


def create_weights_df(spark, rows):
    columns = ("gross_tonnes", "teu_units", "net_tonnes")
    schema = ", ".join(f"{name} decimal(28,6)" for name in columns)
    return spark.createDataFrame([tuple(map(Decimal, row)) for row in rows], schema)


def test_net_weight_fit_is_exact_for_maximum_weights(spark):
    features = [(999_999_999_999 - i, i % 7 + 1) for i in range(300)]
    rows = [
        (gross, units, Decimal(gross) / 2 - 2 * units + 3) for gross, units in features
    ]
    assert net_weights.fit(create_weights_df(spark, [*rows, (1, 1, 2)])) == (3, 0.5, -2)


def test_rank_deficient_net_weight_fit_returns_no_estimate(spark, tmp_path):
    collinear_rows = [
        ("0.3", "0.1", "0.1"),
        ("0.6", "0.2", "0.5"),
        ("2.1", "0.7", "0.2"),
    ]
    assert net_weights.fit(create_weights_df(spark, collinear_rows)) == (
        None,
        None,
        None,
    )
    movement = {
        "id_carga": 1,
        "acondicionamento": "Conteinerizada",
        "peso_bruto": "9",
        "teu": "1",
    }
    cargo = create_df(spark, "carga", [movement])
    contents = create_df(spark, "carga_conteinerizada", [])
    assert_same_rows(
        net_weights.impute(cargo, contents, str(tmp_path)), [(1, 9, 1, None)]
    )
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(None, None, None)])


def test_segments_explain_most_cargo_mix_variance(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""SELECT port, natureza_carga, sum(tonnes) FROM ({CARGO_WEIGHTS_SQL})
        JOIN (SELECT id_atracacao, min(cdtup) AS port FROM atracacao GROUP BY ALL)
        USING (id_atracacao)
        WHERE port IS NOT NULL AND natureza_carga IS NOT NULL GROUP BY ALL""",
    )
    tonnes = pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0)
    shares = tonnes.div(tonnes.sum(axis=1), axis=0)
    result = queries.port_segments(spark, data_dir).toPandas().set_index("cdtup")
    assert result.tonnes.astype(float).to_dict() == pytest.approx(
        tonnes.sum(axis=1).to_dict()
    )
    assert set(result.segment_no) == {0, 1, 2, 3}
    residuals = shares - shares.groupby(result.segment_no).transform("mean")
    assert (
        np.square(residuals.values).sum()
        <= 0.45 * np.square((shares - shares.mean()).values).sum()
    )


@pytest.mark.parametrize("ports", [1, 3])
def test_ports_with_the_same_cargo_mix_share_a_segment(spark, tmp_path, ports):
    calls = [
        {"id_atracacao": size, "cdtup": f"P{size}"} for size in range(1, ports + 1)
    ]
    cargo = [
        {
            "id_atracacao": size,
            "natureza_carga": cargo_type,
            "peso_bruto": f"0,{size * weight}",
        }
        for size in range(1, ports + 1)
        for cargo_type, weight in [("a", 1), ("b", 2)]
    ]
    result = queries.port_segments(
        spark, write_data_folder(tmp_path, atracacao=calls, carga=cargo)
    )
    assert [row["count"] for row in result.groupBy("segment_no").count().collect()] == [
        ports
    ]


def test_clustering_handles_high_cardinality_cargo_types(spark):
    ports = spark.range(12).selectExpr("id AS id_atracacao", "string(id) AS cdtup")
    cargo = spark.range(1_200).selectExpr(
        "id % 12 AS id_atracacao",
        "string(if(id < 12, id % 4, id)) AS natureza_carga",
        "if(id < 12, '5000', '1') AS peso_bruto",
    )
    clusters = segments.cluster_by_cargo_mix(cargo, ports).groupBy(
        "segment_no", expr("int(cdtup) % 4")
    )
    assert [row["count"] for row in clusters.count().collect()] == [3, 3, 3, 3]


def test_multivariate_outliers_are_flagged_even_at_small_ports(spark):
    rng = np.random.default_rng(0)
    samples = rng.normal(6, 1, (600, 1)) + rng.normal(
        0, 0.2, (600, len(unusual_calls.MEASURES))
    )
    # Each individual measure is within three standard deviations of the mean.
    outlier = 6 + 2.5 * (-1.0) ** np.arange(samples.shape[1])
    log_rows = [
        (n, "small" if n < 2 else f"P{n % 3}", sample)
        for n, sample in enumerate(samples)
    ]
    log_rows += [(-1, "P0", outlier), (-2, "small", outlier)]
    rows = [
        (call_id, port, False, *np.exp(sample).tolist())
        for call_id, port, sample in log_rows
    ]
    columns = ["id_atracacao", "cdtup", "already_marked", *unusual_calls.MEASURES]
    scored = unusual_calls.score(spark.createDataFrame(rows, columns))
    assert_same_rows(scored.where("is_unusual").select("id_atracacao"), [(-1,), (-2,)])


def test_outliers_are_flagged_against_per_port_baselines(spark):
    def create_call_row(call_id, port, wait, work, tonnes):
        return (
            call_id,
            port,
            False,
            wait,
            1.0,
            work,
            1.0,
            200.0,
            500.0,
            0.0,
            tonnes,
            tonnes / work,
        )

    sizes = [float(2 ** (i % 7 + 1)) for i in range(70)]
    rows = [
        create_call_row(n, "quick", 2.0, size, size * 100)
        for n, size in enumerate(sizes)
    ]
    rows += [
        create_call_row(100 + n, "slow", 300.0, size, size * 100)
        for n, size in enumerate(sizes)
    ]
    rows += [
        create_call_row(-1, "quick", 300.0, 8.0, 800.0),
        create_call_row(-2, "slow", 300.0, 128.0, 200.0),
        create_call_row(-3, "tiny", 9e9, 1.0, 1.0),
    ]
    columns = ["id_atracacao", "cdtup", "already_marked", *unusual_calls.MEASURES]
    scored = unusual_calls.score(spark.createDataFrame(rows, columns))
    assert scored.count() == len(rows)
    assert_same_rows(
        scored.where("is_unusual").select(
            "id_atracacao", "main_measure", "observed", "port_median"
        ),
        [
            (-1, "wait_hours", 300.0, 2.0),
            (-2, "tonnes_per_hour", 1.5625, 100.0),
            (-3, "wait_hours", 9e9, 9e9),
        ],
    )


def test_every_call_with_a_port_is_scored_and_outlier_rate_is_low(spark, data_dir):
    _, calls = run_sql(
        data_dir,
        """SELECT id_atracacao, min(cdtup) FROM atracacao
        WHERE id_atracacao IS NOT NULL AND cdtup IS NOT NULL GROUP BY ALL""",
    )
    result = queries.unusual_port_calls(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in result), calls)
    assert sum(row.is_unusual for row in result) < 0.1 * len(result)


def test_schema_of_undeclared_subjects_is_inferred_from_all_values(spark, tmp_path):
    files = {
        "a/2023/2023TaxaOcupacao.txt": (
            "Posto;Período;Minutos;Taxa;Conferido\n24;2023-01;10;1;FALSE\n"
        ),
        "b/2024/2024TaxaOcupacao.txt": "TAXA;Posto;Minutos;Nota\n0.5;007;Valor Discrepante;\n",
        "a/2023/2023Carga_Rio.txt": "Taxa;Quando\nalta;01/02/2023 03:04:05\n",
        "a/2023/2023CargaAreas.txt": "",
    }
    rows = [
        {"file_path": path, "file_bytes": text.encode()} for path, text in files.items()
    ]
    result = other_subject_facts(
        spark, write_data_folder(tmp_path, landing_files=rows)
    ).collect()
    non_null_fields = [
        {key: value for key, value in row.asDict().items() if value is not None}
        for row in result
    ]
    lineage_columns = ["subject_name", "root_name", "ano_pasta"]
    assert {
        tuple(row.pop(key) for key in lineage_columns): row for row in non_null_fields
    } == {
        ("Carga_Rio", "a", 2023): {
            "taxa": "alta",
            "quando": datetime(2023, 2, 1, 3, 4, 5),
        },
        ("TaxaOcupacao", "a", 2023): {
            "posto": "24",
            "periodo": date(2023, 1, 1),
            "minutos": 10,
            "taxa_taxaocupacao": 1,
            "conferido": False,
        },
        ("TaxaOcupacao", "b", 2024): {
            "posto": "007",
            "taxa_taxaocupacao": Decimal("0.5"),
        },
    }


def test_decimal_separator_is_inferred_per_column(spark, tmp_path):
    text = "Unclear;Grouped;Dotted;Mixed\n1.234;1.234;1.234;0.5\n12;2,5;0.5;2,5\n"
    file = {"file_path": "a/2024/2024Carga_Rio.txt", "file_bytes": text.encode()}
    result = other_subject_facts(
        spark, write_data_folder(tmp_path, other_subject_files=[file])
    )
    assert_same_rows(
        result.select("unclear", "grouped", "dotted", "mixed"),
        [
            ("1.234", 1234, Decimal("1.234"), "0.5"),
            ("12", Decimal("2.5"), Decimal("0.5"), "2,5"),
        ],
    )
