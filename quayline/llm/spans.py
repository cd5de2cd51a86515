"""Helpers for span columns: arrays of structs with `kind`, `start`, `end` and `base` fields.

Offsets are in code points, and `end` is exclusive. A `base` span matches a fixed pattern; other
spans are detected by a model or from context.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def summary(spans: Column | str, base_kinds: Iterable[str]) -> list[Column]:
    """Return base span counts per kind, a SHA-256 of the base spans, and all spans as a string."""
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
