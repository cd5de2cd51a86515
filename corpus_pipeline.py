"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the input columns.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from quayline.llm import decontamination, packing, quality, queries
from quayline.llm.jaccard import join
from quayline.llm.pii import detector, examples
from quayline.llm.tables import in_fold, read
from quayline.storage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Set a small Arrow batch size on the session, unless one is already configured.

    An executor and its Python workers each hold several copies of a batch and retain that memory
    across stages. The batch size does not affect results.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
            spark.conf.set(_ARROW_BATCH_BYTES, "3m")
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    labels = read(spark, sf_dir, "labels").where(~in_fold(0, 5))
    return quality.fit(docs, labels).keep_good(docs)


@_with_small_arrow_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Texts with no words are kept."""
    return join.drop_near_duplicates(docs)


@_with_small_arrow_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` where text changed. Drops no rows."""
    redacted = detector.fit(examples.generate_examples(docs)).redact("text")
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    updates = {"text": redacted, "n_chars": n_chars}
    return docs.withColumns(
        {name: updates[name] for name in docs.columns if name in updates}
    )


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence segments, with token IDs and their checksum."""
    segments = packing.pack_documents(
        docs, queries.load_encoder(), queries.END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage.

    The session configuration is restored afterwards, even if a stage fails.
    """
    docs = read(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES, None)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(_ARROW_BATCH_BYTES)
