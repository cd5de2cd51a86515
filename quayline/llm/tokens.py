"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayline.llm import texts

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 800_000

_CHUNK_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 1024
_ID_LIST_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encodes each text without pre-splitting it. Works with any tokenizer."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, batch: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids without adding special tokens. Null yields an empty array."""
        for rows in texts.slice_by_bytes(batch):
            yield from (
                np.array(ids, TOKEN_ID_DTYPE) for ids in self._encode_each(batch[rows])
            )

    def _encode_each(self, batch: pa.Array) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(
            texts.to_strings(batch), add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]


class WordEncoder(TextEncoder):
    """Caches token ids per word, producing the same output as `TextEncoder` several times faster.

    Requires a tokenizer that splits on and discards whitespace, and also splits between a letter
    and a following period or comma. The cache keeps the first `cached_words` distinct words seen,
    which include nearly all frequent words.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = WORD_CACHE_SIZE):
        super().__init__(tokenizer_file)
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, batch: pa.Array) -> Iterator[np.ndarray]:
        for rows in texts.slice_by_bytes(batch, _CHUNK_BYTES):
            chunk = batch[rows].cast(pa.string()).fill_null("")
            normalized = pc.replace_substring_regex(chunk, "([A-Za-z])([.,])", r"\1 \2")
            words = pc.ascii_split_whitespace(normalized)
            ids_by_word = self._look_up(words.flatten())
            # Otherwise Arrow retains the lookup hash table's memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()
            ids = ids_by_word.flatten().to_numpy()
            for start, end in pairwise(
                ids_by_word.offsets.take(words.offsets).to_pylist()
            ):
                yield ids[start:end].astype(TOKEN_ID_DTYPE)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        id_batches = [self._ids]
        for start in range(n_cached, len(distinct_words), _WORDS_PER_CALL):
            uncached_words = distinct_words.slice(start, _WORDS_PER_CALL)
            id_batches.append(
                pa.array(self._encode_each(uncached_words), _ID_LIST_TYPE)
            )
        ids = pa.concat_arrays(id_batches)
        self._words, self._ids = (
            distinct_words[: self._cached_words],
            ids[: self._cached_words],
        )
        return ids.take(dict_encoded.indices[n_cached:])


def share(spark: SparkSession, encoder: TextEncoder) -> Callable[[], TextEncoder]:
    """Broadcast `encoder` and return a getter, so tasks do not need the tokenizer file.

    The broadcast is about the size of the vocabulary. Each worker reuses it across tasks, along
    with the deserialized encoder and its cache.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(encoder)})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["encoder"]

    return get_encoder
