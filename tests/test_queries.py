"""Compare every exact query with its SQL or pure Python reference implementation."""

import re
from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest

from quayline.catalog import all_queries, get_expected_sql
from tests import plain
from tests.support import assert_same_rows, get_physical_plan, run_sql

QUERIES = all_queries()
SHAPES = ConfigParser()
SHAPES.read(Path(__file__).with_name("result_shapes.ini"))
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if get_expected_sql(query) or hasattr(plain, name)
]

# Other test modules cover the accuracy or behaviour of these queries.
APPROXIMATE_QUERIES = [
    "approx_calls_per_commodity",
    "approx_weight_quantiles",
    "frequent_routes",
    "long_wait_classifier",
    "operation_time_model",
    "other_subject_facts",
    "port_segments",
    "unusual_port_calls",
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield (DataFrame, rows) futures for the selected tests, keyed by query name and data fixture.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        return result, result.collect()

    selected = (
        test for test in request.session.items if "outcomes" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    cases, pool = dict.fromkeys(cases), ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(outcomes, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result, rows = outcomes[name, tables].result()
    if sql := get_expected_sql(QUERIES[name]):
        columns, expected = run_sql(data_dir, sql)
        assert result.columns == columns
    else:
        expected = list(getattr(plain, name)(data_dir))
    assert expected, "the input does not exercise this query"
    assert_same_rows(rows, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("tables", ["odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_declared_schema_and_unique_key(outcomes, name, tables):
    result, rows = outcomes[name, tables].result()
    expected_schema, allows_extra_columns, _ = " ".join(
        SHAPES[name]["columns"].split()
    ).partition(", ...")
    actual_schema = ", ".join(map(" ".join, result.dtypes))
    assert (
        actual_schema[: len(expected_schema)] if allows_extra_columns else actual_schema
    ) == expected_schema
    if key := SHAPES[name].get("key"):
        assert len(
            {tuple(row[column] for column in key.split(", ")) for row in rows}
        ) == len(rows)
