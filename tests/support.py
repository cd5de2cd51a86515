"""Helpers for building small inputs and comparing results."""

import io
import math
import tarfile
import warnings
import zipfile
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from quayline.sources.tables import TABLE_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_REQUIRED_COLUMN_DEFAULTS = {
    "ano_pasta": 2024,
    "site": "a.example",
    "url": "https://a.example/txt/2024.zip",
    "http_status": 200,
    **dict.fromkeys(
        ["recebido_em", "saved_at", "fetched_at", "modified_at"], DEFAULT_TIMESTAMP
    ),
}


def create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows. Omitted columns are null, or defaulted if required."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [_REQUIRED_COLUMN_DEFAULTS | row for row in rows], schema
    )


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_data_folder(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def inject_executor_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails on the executors when evaluated."""
    return df.where(assert_true(rand(0) > 2, "failure made up for the test").isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def zip_bytes(
    members: Iterable[tuple[str, bytes]], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def tar_bytes(members: Iterable[tuple[str, bytes]], mode: str = "w") -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode=mode) as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            entry.type = tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, value if value is not None else 0) for value in row
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
