"""Read corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quayline.storage import escape_glob_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{table}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
