"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from importlib import resources

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for their internal columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    address all bits component component_id count end family fingerprint first found group hash id
    key label length n_shingles partition rank row_key rule score second spans start verdict word
    a.b
""".split()
SYLLABLES = "ka lo mi nu pe ra si tu vo ze"


def generate_words(
    rng: random.Random, count: int, syllables: str = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int = 60, **options: str) -> str:
    return " ".join(generate_words(random.Random(str(seed)), count, **options))


def table(
    spark: SparkSession, rows: list[tuple], **types: pa.DataType | str
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in types
    )
    return spark.createDataFrame(arrow_table).coalesce(3).select("*", *extra_cols)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), doc_id="int64", text="string")


def run_reference_sql(query, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    sql = (
        resources.files("quayline.llm") / "sql" / f"{query.__name__}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
