"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quayline.llm import (
    decontamination,
    language,
    packing,
    quality,
    secret_scan,
    spans,
    top_k,
    toxicity,
    url_filter,
)
from quayline.llm.jaccard import join
from quayline.llm.pii import detector, examples, patterns
from quayline.llm.tables import in_fold, read
from quayline.llm.tokens import WordEncoder
from quayline.llm.url_filter import Rule

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents `held_out` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = language.fit(docs.where(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th vector, quantized to 1/1024."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), load_encoder(), END_OF_DOCUMENT
    )
    with_checksums = chunks.withColumn("token_ids", crc32("token_ids"))
    return with_checksums.withColumnRenamed("token_ids", "ids_crc32")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by applying `URL_RULES` to its URL and aliases."""
    return url_filter.evaluate_rules(
        read(spark, data_dir, "pages"), url_filter.create_rule_table(spark, URL_RULES)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.8."""
    return join.find_duplicate_components(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the pattern-matched kinds."""
    docs = read(spark, data_dir, "documents")
    pii_spans = detector.fit(examples.generate_examples(docs)).spans("text")
    return docs.select("doc_id", pii_spans.alias("spans")).select(
        "doc_id", *spans.summary("spans", patterns.BASE_KINDS)
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts for the base pattern kinds."""
    secret_spans = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    return secret_spans.select(
        "doc_id", *spans.summary("spans", secret_scan.BASE_KINDS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different parameters."""
    docs, items = (read(spark, data_dir, table) for table in ("documents", "benchmark"))
    return decontamination.detect_contamination(docs, items)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `toxic` flag, overall `score` and per-category scores.

    20% of the labels are `held_out` from training.
    """
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read(spark, data_dir, "labels").where(~held_out)
    probabilities = toxicity.fit(
        docs, labels, seeds=toxicity.CATEGORY_SEEDS
    ).probabilities("text")
    return docs.select("doc_id", probabilities.alias("chances")).select(
        "doc_id",
        (col("chances.toxic") > 0.5).alias("toxic"),
        col("chances.toxic").alias("score"),
        *(
            col("chances")[name].alias(f"{name}_score")
            for name in toxicity.CATEGORY_SEEDS
        ),
        held_out.alias("held_out"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score` and `predicted` label (1 if it meets the threshold).

    20% of the labels are `held_out` from training.
    """
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = quality.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def load_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Load the production tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
