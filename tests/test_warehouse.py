"""Parity tests for the two warehouse backends. JDBC tests use Spark's bundled embedded Derby."""

import uuid
from datetime import datetime

import pytest

from quayline.catalog import all_queries, get_expected_sql
from quayline.schemas import UNDECLARED, Field
from quayline.sinks.jdbc import JdbcWarehouse
from tests import plain
from tests.support import assert_same_rows, run_sql

ROWS = [(1, " é ", datetime(2023, 9, 3, 0, 30), True)] * 2 + [(None, None, None, None)]
OVERSIZED_ROWS = [(2, "abc ", None, False)]


@pytest.fixture
def derby_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, derby_url):
    return JdbcWarehouse(spark, derby_url, connections=2)


def create_sample_df(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, code string, at timestamp_ntz, boxed boolean"
    )


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("warehouse_")]
)
def test_warehouse_queries_return_expected_rows_over_jdbc(
    spark, database, sample_dir, name
):
    query = all_queries()[name]
    sql = get_expected_sql(query)
    expected = run_sql(sample_dir, sql)[1] if sql else getattr(plain, name)(sample_dir)
    assert_same_rows(query(spark, sample_dir, database), expected)
