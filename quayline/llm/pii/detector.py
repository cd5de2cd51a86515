"""Detect and redact PII in full documents.

Regex matches are always reported. The model adds entities that do not overlap a regex match:
names, addresses, birth dates, ID and account numbers, passwords, and alternative formats of the
entity types that the regexes cover.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quayline.llm import texts
from quayline.llm.pii import semi_crf
from quayline.llm.pii.features import ANCHOR, MAX_TOKENS, HASH_BUCKETS, Passages
from quayline.llm.pii.patterns import BASE_KINDS, find_base_spans
from quayline.llm.selection import bounded_sample
from quayline.llm.spans import SPANS_TYPE
from quayline.storage import materialize

MAX_EXAMPLES = 10_000

_SEGMENTS_PER_STEP = 2**16
_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
}

DetectedSpan = tuple[str, int, int, bool]


@dataclass(frozen=True)
class Detector:
    """A PII detector. Model label 0 means outside any entity; the other labels map to `kinds`."""

    kinds: tuple[str, ...]
    model: semi_crf.SemiCrf

    def spans(self, text: Column | str) -> Column:
        """Return PII spans sorted by start offset, then pattern order. Null text has no spans."""

        @arrow_udf(SPANS_TYPE)
        def detect_pii_spans(batch: pa.Array) -> pa.Array:
            empty_spans = pa.scalar([], pa.list_(pa.struct(_FIELDS)))
            return self._replace(
                batch, pa.repeat(empty_spans, len(batch)), lambda _, detected: detected
            )

        return detect_pii_spans(text)

    def redact(self, text: Column | str) -> Column:
        """Replace each span, or group of overlapping spans, with a placeholder such as `[EMAIL]`.

        Nulls and texts with no spans are returned unchanged.
        """

        @arrow_udf("string")
        def redact_text(batch: pa.Array) -> pa.Array:
            return self._replace(batch, batch, _redact_spans)

        return redact_text(text)

    def find(self, strings: Sequence[str]) -> list[list[DetectedSpan]]:
        """Return (kind, start, end, base) spans for each text, where `base` flags regex matches."""
        base_spans = [list(find_base_spans(text)) for text in strings]
        detected = [[(*span, True) for span in spans] for spans in base_spans]
        base_masks = [bytearray(len(text)) for text in strings]
        for mask, spans in zip(base_masks, base_spans):
            for _, start, end in spans:
                mask[start:end] = b"\1" * (end - start)

        passages = Passages(strings, base_spans)
        for start_token, end_token, label in self.model.decode(
            list(self._viable(passages))
        ):
            row = passages.rows[start_token]
            start = passages.starts[start_token]
            end = passages.ends[end_token - 1]
            if 1 not in base_masks[row][start:end]:
                detected[row].append(
                    (self.kinds[label - 1], int(start), int(end), False)
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in detected]

    def _viable(self, passages: Passages) -> Iterator[tuple]:
        for length in range(1, MAX_TOKENS + 1):
            starts = passages.segments(length)
            for offset in range(0, len(starts), _SEGMENTS_PER_STEP):
                batch_starts = starts[offset : offset + _SEGMENTS_PER_STEP]
                yield from self.model.viable(
                    batch_starts, length, passages.features(batch_starts, length)
                )

    def _replace(
        self,
        batch: pa.Array,
        defaults: pa.Array,
        transform: Callable[[str, list[DetectedSpan]], object],
    ) -> pa.Array:
        """Apply `transform(text, spans)` to texts with an anchor. Other rows keep `defaults`."""
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(batch, ANCHOR).fill_null(False)
        )
        candidates = batch.take(candidate_rows)
        parts = [defaults]
        for rows in texts.slice_by_bytes(candidates):
            strings = texts.to_strings(candidates[rows])
            parts.append(
                pa.array(
                    list(map(transform, strings, self.find(strings))), defaults.type
                )
            )
        indices = np.arange(len(batch))
        indices[candidate_rows] = len(batch) + np.arange(len(candidate_rows))
        return pa.concat_arrays(parts).take(indices)


def fit(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Detector:
    """Train a detector on at most `max_examples` short passages, collected to the driver.

    Each example needs a unique `doc_id`, a `text`, and non-overlapping `spans` with `kind`, `start`
    and `end`. Spans that do not align with a candidate segment are not learned. With no examples,
    the detector reports only regex matches.
    """
    examples = materialize(examples.select("doc_id", "text", "spans").dropna())
    sample = bounded_sample(examples, max_examples).collect()
    kinds = tuple(
        sorted({span.kind for row in sample for span in row.spans} | {*BASE_KINDS})
    )
    gold_labels = {
        (row, span.start, span.end): 1 + kinds.index(span.kind)
        for row, example in enumerate(sample)
        for span in example.spans
    }
    strings = [example.text for example in sample]
    passages = Passages(strings, [list(find_base_spans(text)) for text in strings])

    def build_segments(length: int) -> semi_crf.Segments:
        first = passages.segments(length)
        last = first + length - 1
        span_keys = zip(
            passages.rows[first], passages.starts[first], passages.ends[last]
        )
        labels = np.array(
            [gold_labels.get(key, semi_crf.OUTSIDE) for key in span_keys], np.int64
        )
        lengths = np.full(len(first), length)
        return semi_crf.Segments(
            first, lengths, passages.features(first, length), labels
        )

    segments_by_length = map(build_segments, range(1, MAX_TOKENS + 1))
    segments = semi_crf.Segments(*map(np.concatenate, zip(*segments_by_length)))
    bounds = np.flatnonzero(passages.rows < 0)[1:] + 1
    return Detector(kinds, semi_crf.fit(segments, bounds, HASH_BUCKETS, 1 + len(kinds)))


def _redact_spans(text: str, spans: list[DetectedSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
