"""Shuffle small fixed-size records as one binary blob per address instead of one row per record."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm import arrays

SCHEMA = "address long, records binary"


def count_partitions(sets: DataFrame, shingles_per_partition: int) -> int:
    """Return the number of partitions needed for the total `n_shingles` in `sets`."""
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    return max(math.ceil(total_shingles / shingles_per_partition), 1)


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array per field. Any field but the first may be scalar."""
    record_array = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        record_array[name] = fields[name]
    return record_array


def pack_by_address(record_array: np.ndarray, addresses: np.ndarray) -> pa.Table:
    """Serialize records into one row per distinct address."""
    addresses = addresses.astype(np.int64)
    order = np.argsort(addresses, kind="stable")
    is_run_start = arrays.changes(addresses[order])
    offsets = arrays.bounds(arrays.run_lengths(is_run_start)) * record_array.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(record_array.take(order).tobytes()),
    ]
    blobs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pa.table(
        {"address": addresses[order[is_run_start]], "records": blobs.cast(pa.binary())}
    )


def unpack_records(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
