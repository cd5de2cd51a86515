"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each task keeps a bounded buffer of pending pieces. A sequence starts with the longest piece, and a
subset-sum search over the remaining lengths finds the multiset that comes closest to filling it
(Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). Neither texts nor
token ids are shuffled.
"""

import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from quayline.llm.selection import select_text_columns
from quayline.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, share

MAX_SEQUENCE_LENGTH = 4096
MAX_SLACK = 8
BUFFER_TOKENS = 2**21

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_slack: int = MAX_SLACK,
    buffer_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenised and terminated with `end_id`, for a total of `doc_tokens` tokens. A
    piece holds `length` tokens from position `start`, stored as little-endian 32-bit `token_ids`,
    and is placed at `offset` within `sequence_id`.

    A document is split only if it exceeds `capacity`, if whole pieces would leave more than
    `max_slack` positions unused, or at the end of a partition, where the remaining tokens form
    sequences with power-of-two lengths to avoid padding.

    Null text is treated as empty and produces only `end_id`. Rows with null or duplicate ids are
    packed too. Rows are sorted within partitions so that task retries are deterministic.
    """
    get_encoder = share(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = 0

        def tokenize_documents() -> Iterator[Piece]:
            nonlocal base_sequence_id
            for batch in batches:
                base_sequence_id = batch["partition"][0].as_py() << 32
                encoded = get_encoder().encode(batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                    yield Piece(
                        doc_id,
                        len(ids) + 1,
                        0,
                        np.append(ids, TOKEN_ID_DTYPE.type(end_id)),
                    )

        rows = []
        for index, pieces in enumerate(
            pack_sequences(tokenize_documents(), capacity, max_slack, buffer_tokens)
        ):
            rows += _piece_rows(pieces, base_sequence_id + index)
            if len(rows) >= _PIECES_PER_BATCH:
                yield _to_record_batch(rows)
                rows = []
        if rows:
            yield _to_record_batch(rows)

    sorted_docs = select_text_columns(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, buffer_tokens: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, selecting from a buffer bounded by `buffer_tokens`."""
    buffer = _PieceBuffer()
    for piece in documents:
        while len(piece.ids) >= capacity:
            full_piece, piece = piece.cut(capacity)
            yield [full_piece]
        # Copy the tail so that a view does not keep a long document's entire array in memory.
        buffer.add(piece._replace(ids=piece.ids.copy()))
        while buffer.tokens >= max(buffer_tokens, capacity):
            yield buffer.fill(capacity, max_slack)
    while buffer.tokens >= capacity:
        yield buffer.fill(capacity, max_slack)
    while buffer.tokens:
        yield buffer.fill(1 << buffer.tokens.bit_length() - 1, max_slack=0)


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each length to select to maximise the total within `capacity`.

    Bit s of `reachable` is set if a multiset of the lengths seen so far sums to s. Copies of a
    length are added in doubling batches (binary splitting). Ties favour earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            reachable |= reachable << length * batch_size & capacity_mask
            remaining -= batch_size
            batch_size = min(2 * batch_size, remaining)
        if reachable >> capacity:
            break
    target, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target & 1:
            target -= length
            selected[length] = selected.get(length, 0) + 1
    return selected


class _PieceBuffer:
    """A buffer of pending pieces, indexed by length."""

    def __init__(self):
        self.tokens = 0
        self._pieces: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if length := len(piece.ids):
            if length not in self._pieces:
                bisect.insort(self._lengths, length)
            self._pieces.setdefault(length, deque()).append(piece)
            self.tokens += length

    def fill(self, token_budget: int, max_slack: int) -> list[Piece]:
        """Pop the pieces for one sequence. The buffer must hold at least `token_budget` tokens."""
        pieces = []
        if self._lengths[-1] <= token_budget:
            pieces.append(self._take(self._lengths[-1]))
            token_budget -= len(pieces[0].ids)
        # Try the longest pieces first, saving short ones to fill gaps in later sequences.
        candidate_lengths = reversed(
            self._lengths[: bisect.bisect_right(self._lengths, token_budget)]
        )
        length_counts = (
            (length, len(self._pieces[length])) for length in candidate_lengths
        )
        for length, count in solve_subset_sum(length_counts, token_budget).items():
            pieces += [self._take(length) for _ in range(count)]
            token_budget -= length * count
        if token_budget > max_slack or not pieces:
            head, tail = self._take(self._lengths[-1]).cut(token_budget)
            pieces.append(head)
            self.add(tail)
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect.bisect_left(self._lengths, length)],
            )
        self.tokens -= length
        return piece


def _piece_rows(pieces: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in pieces:
        yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, sequence_id, offset
        offset += len(ids)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = (field.split() for field in _PIECE_SCHEMA.split(", "))
    schema = pa.schema(
        (name, pa.int64() if dtype == "long" else dtype) for name, dtype in fields
    )
    return pa.record_batch(list(zip(*rows)), schema)
