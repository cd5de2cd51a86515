"""Column expressions for cleaning and normalizing strings."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, btrim, lit, split, transform

# All Unicode whitespace characters; `trim` alone would leave tabs and non-breaking spaces.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def split_list(text: Column | str) -> Column:
    """Split on commas or line breaks into trimmed, non-empty items, preserving order."""
    return array_remove(transform(split(text, r"[,\r\n]"), strip), "")


def compose(text: Column | str) -> Column:
    """Normalize text to Unicode NFC so that composed and decomposed accents compare equal.

    Spark has no built-in for this. Each distinct value is normalized once per Arrow batch.
    """

    @arrow_udf("string")
    def to_nfc(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, values.type).take(encoded.indices)

    return to_nfc(text)
