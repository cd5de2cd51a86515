"""Filter documents by id and draw bounded samples without shuffling the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Caps the Bloom filter at this many rows (two longs each), regardless of the number of ids.
FILTER_WORDS = 2**20


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite key from the document id and a hash of the text.

    The key distinguishes documents with null or duplicate ids. Exact duplicates share a key.
    """
    fields = col(id_col).cast("long").alias("doc_id"), xxhash64(text_col).alias(
        "text_hash"
    )
    return struct(*fields).alias("row_key")


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` may be in `ids` and rows where it definitely is not.

    A bounded-size Bloom filter is broadcast and applied during the scan, so only the first result
    needs to be shuffled for an exact join. The false positive rate grows with the number of ids.
    Null is treated as a regular id.
    """

    def get_word_index(column: str) -> Column:
        return pmod(xxhash64(col(column).cast("long")), lit(FILTER_WORDS))

    def get_bitmask(column: str) -> Column:
        return expr(f"shiftleft(1L, pmod(hash(bigint({column})), 64))")

    bitmap = ids.groupBy(get_word_index(key).alias("word")).agg(
        bit_or(get_bitmask(key)).alias("bits")
    )
    same_word = get_word_index(f"scanned.{key}") == col("wanted.word")
    is_set = same_word & (
        col("wanted.bits").bitwiseAND(get_bitmask(f"scanned.{key}")) != 0
    )
    df = df.alias("scanned")
    bitmap = broadcast(bitmap.alias("wanted"))
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows deterministically, regardless of partitioning.

    `doc_id` must be unique. Rows are prefiltered by id hash, so only about twice `max_rows` rows
    reach the final sort and limit.
    """
    sample_key = pmod(xxhash64("doc_id", lit("sample")), lit(2**52)) / 2**52
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key, "doc_id").limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` documents with a non-null label.

    Rows are deduplicated by id, keeping the minimum text and the maximum label.
    """
    docs = select_text_columns(docs)
    valid_labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    doc_labels = (
        valid_labels.join(docs, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = docs.join(broadcast(bounded_sample(doc_labels, max_rows)), "doc_id")
    return sample.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label")
    )
