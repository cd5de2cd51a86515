"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Words are case-insensitive runs of letters and digits. A text's *template* replaces each number,
unit and name with a typed placeholder, or *slot*, whose value is the original word. Windows of
consecutive words are hashed twice, literally and as templates, and joined with the items' windows.
Windows that match at the same offset form an *alignment*. A template alignment only counts if the
document substitutes the item's names and units one-to-one.

Tasks prefilter windows with a fixed-size bit filter, so few windows are shuffled and the benchmark
can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayline.llm import arrays, texts
from quayline.llm.selection import row_key, split_by_ids, select_text_columns
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

WORD, NUMBER, UNIT, NAME = range(4)

# English numbers and units, and common words that are not names even when they start a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNIT_WORDS = """
    second seconds minute minutes hour hours day days week weeks month months year years
    mm cm km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet yard yards mile miles mph kph
    mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons cup cups
    cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit
"""
COMMON_WORDS = """
    a an the this that these those each every all some any no i you he she it we they his her its
    their there how what when where which who why if then and but or so as at by for from in of on
    to with after before is are was were do does did can will find calculate compute solve given let
    suppose
"""

_FILTER_BITS = 2**26
_WINDOW_FIELDS = "words long, hash long, position long, width long, templated boolean, slots array<long>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    An item matches if one alignment covers at least `run` words, or all alignments together cover
    at least the fraction `share` of it. Windows are `window` words long. Shorter items are matched
    in full, provided they have at least `shortest_item` words.
    """

    window: int = 8
    run: int = 13
    share: float = 0.7
    shortest_item: int = 5


def detect_contamination(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and match details for each row.

    `item_ids` lists the matched items, `coverage` is the highest fraction covered of any of them,
    and `reparameterised` is true if templates cover more of an item than literal matches do.

    `items` has the columns `item_id` and `text`. Null or empty texts and an empty benchmark produce
    no matches. Every row is returned, including rows with null or duplicate ids.
    """
    docs = select_text_columns(docs)
    matches_by_row = _find_matches(docs, items, criteria).groupBy("row_key")
    summary = matches_by_row.agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return skew_safe_join(
        docs.select("doc_id", row_key()), summary, "row_key", how="left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Only candidate rows are shuffled."""
    contaminated_keys = materialize(
        _find_matches(select_text_columns(docs), items, criteria)
        .select("row_key")
        .distinct()
    )
    candidate_docs, clean_docs = split_by_ids(
        docs, contaminated_keys.select("row_key.doc_id")
    )
    join_condition = row_key("docs.doc_id", "docs.text") == col("found.row_key")
    return clean_docs.union(
        candidate_docs.alias("docs").join(
            contaminated_keys.alias("found"), join_condition, "anti"
        )
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return one row per pair of `row_key` and distinct item text that meets the criteria."""
    distinct_items = items.groupBy(col("text").cast("string").alias("text")).agg(
        sort_array(collect_set("item_id")).alias("ids")
    )
    keyed_items = distinct_items.select(
        struct(xxhash64("text").alias("hash"), "ids").alias("key"), "text"
    )
    item_windows = materialize(_item_windows(keyed_items, criteria))
    doc_windows = _document_windows(
        docs.select(row_key().alias("key"), "text"), item_windows
    ).select(
        "hash",
        col("key").alias("row_key"),
        col("position").alias("found_at"),
        col("slots").alias("new"),
    )
    covered_positions = sequence("position", col("position") + col("width") - 1)
    replacements = arrays_zip(col("slots").alias("old"), "new")
    alignments = (
        doc_windows.distinct()
        .join(item_windows, "hash")
        .groupBy(
            "row_key", "key", "words", "templated", col("found_at") - col("position")
        )
        .agg(
            _collect_union(covered_positions).alias("covered"),
            _collect_union(replacements).alias("pairs"),
        )
        .where("size(array_distinct(pairs.old)) = size(pairs)")
        .where("size(array_distinct(pairs.new)) = size(pairs)")
    )
    literal_positions = when(~col("templated"), col("covered"))
    return (
        alignments.groupBy("row_key", "key", "words")
        .agg(
            F.max(size("covered")).alias("run"),
            size(_collect_union(col("covered"))).alias("covered"),
            size(_collect_union(literal_positions)).alias("literal"),
        )
        .withColumn("coverage", col("covered") / col("words"))
        .where((col("run") >= criteria.run) | (col("coverage") >= criteria.share))
        .select(
            "row_key",
            col("key.ids").alias("item_ids"),
            "coverage",
            (col("covered") > col("literal")).alias("reparameterised"),
        )
    )


def _collect_union(array_column: Column) -> Column:
    return array_distinct(flatten(collect_set(array_column)))


def _item_windows(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return all item windows, each with its item's word count in `words`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, template in _iter_templates(batches):
            widths = np.minimum(template.counts, criteria.window)
            for width in np.unique(
                widths[template.counts >= criteria.shortest_item]
            ).tolist():
                for templated in (False, True):
                    hashes = template.hashes(width, templated)
                    starts = np.flatnonzero(
                        widths[template.rows[: len(hashes)]] == width
                    )
                    yield template.windows(keys, hashes, starts, width, templated)

    return items.mapInArrow(extract_windows, _window_schema(items))


def _document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the bit filter and so may match an item window."""
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    bit_index = pmod("hash", lit(_FILTER_BITS))
    nonzero_words = (
        item_windows.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(hash & 63))")).alias("bits"))
        .toArrow()
    )
    bit_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bit_filter)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, template in _iter_templates(batches):
            for width in widths:
                for templated in (False, True):
                    hashes = template.hashes(width, templated)
                    filter_words = broadcast_filter.value.take(
                        (hashes & _FILTER_BITS - 1) >> 6
                    )
                    starts = np.flatnonzero(filter_words >> (hashes & 63) & 1)
                    if len(starts):
                        yield template.windows(keys, hashes, starts, width, templated)

    return docs.mapInArrow(extract_windows, _window_schema(docs))


def _window_schema(keyed_df: DataFrame) -> str:
    return f"key {keyed_df.schema['key'].dataType.simpleString()}, {_WINDOW_FIELDS}"


def _iter_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, "_Template"]]:
    words_by_kind = {NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS, WORD: COMMON_WORDS}
    lexicon = pd.concat(
        pd.Series(kind, texts.word_hashes(words))
        for kind, words in words_by_kind.items()
    )
    for batch in batches:
        for rows, chunk in texts.iter_chunks(batch["text"], 2 * texts.CHUNK_BYTES):
            yield batch["key"][rows], _Template(chunk, lexicon)


class _Template:
    """A chunk's words, classified by kind. A multi-part number such as `1,250.5` is one word.

    A name is a word that starts with an uppercase letter followed by a lowercase one, unless it is
    a common word. Position is ignored, so an item has the same template wherever it is quoted.
    """

    def __init__(self, chunk: texts.Chunk, lexicon: pd.Series):
        words = texts.Words(chunk, texts.alphanumeric)
        word_hashes = words.hashes()
        digit, uppercase, lowercase = 1, 2, 3
        char_classes = chunk.translate(
            lambda c: (
                digit
                if c.isdigit()
                else uppercase if c.isupper() else lowercase * c.islower()
            ),
            np.int8,
        )
        first_class = char_classes[words.starts]
        second_class = char_classes[words.starts + 1]
        lexicon_indices = lexicon.index.get_indexer(word_hashes)
        kinds = np.select(
            [
                first_class == digit,
                lexicon_indices >= 0,
                (first_class == uppercase) & (second_class == lowercase),
            ],
            [NUMBER, lexicon.to_numpy()[lexicon_indices], NAME],
            WORD,
        )
        is_word_start = np.ones(len(kinds), bool)
        is_word_start[1:] = (
            (kinds[1:] != NUMBER)
            | (kinds[:-1] != NUMBER)
            | (words.starts[1:] - words.ends[:-1] > 1)
            | ~np.isin(chunk.codes[words.ends[:-1]], list(b".,-/:"))
        )
        boundaries = np.append(np.flatnonzero(is_word_start), len(is_word_start))
        self._values = np.diff(arrays.prefix_sums(word_hashes)[boundaries])
        self._kinds = kinds[is_word_start]
        self.rows = words.rows[is_word_start]
        self.counts = np.bincount(self.rows, minlength=len(chunk))

    def hashes(self, width: int, templated: bool) -> np.ndarray:
        """Hash the window starting at each word. Some windows cross text boundaries."""
        values = self._values
        if templated:
            values = ~np.where(
                self._kinds == WORD, values, self._kinds.astype(np.uint64)
            )
        return arrays.rolling_hashes(values, width).view(np.int64)

    def windows(
        self,
        keys: pa.Array,
        hashes: np.ndarray,
        starts: np.ndarray,
        width: int,
        templated: bool,
    ) -> pa.RecordBatch:
        """Return the windows at `starts` as rows.

        Skips windows that cross text boundaries and templates with too few plain words to be
        distinctive.
        """
        starts = starts[self.rows[starts] == self.rows[starts + width - 1]]
        if templated:
            plain_word_counts = (
                self._kinds[starts[:, None] + np.arange(width)] == WORD
            ).sum(axis=1)
            starts = starts[8 * plain_word_counts >= 3 * width]
        positions = starts[:, None] + np.arange(width)
        is_slot = (self._kinds[positions] >= UNIT) & templated
        slot_values = self._values[positions[is_slot]].view(np.int64)
        rows = self.rows[starts]
        return pa.record_batch(
            {
                "key": keys.take(rows),
                "words": self.counts[rows],
                "hash": hashes[starts],
                "position": starts - arrays.bounds(self.counts)[rows],
                "width": np.full(len(starts), width),
                "templated": np.full(len(starts), templated),
                "slots": pa.ListArray.from_arrays(
                    arrays.bounds(is_slot.sum(axis=1)), slot_values
                ),
            }
        )
