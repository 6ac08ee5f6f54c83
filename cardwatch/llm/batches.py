"""Helpers for vectorised text processing inside Spark tasks, in chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def broadcast_model(model: T) -> Callable[[], T]:
    """Broadcast a bounded-size model and return a getter that unpickles it once per Python worker."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"packed": cloudpickle.dumps(model)}
    )

    def get_model() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]

    return get_model


def chunked_column(
    func: Callable[[pa.Array], pa.Array],
    input_col: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of a string, binary or array column."""
    use_small_batches(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for row_slice in chunk_slices(values, chunk_bytes):
                yield func(values[row_slice])

    return apply_in_chunks(input_col)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of `column`."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], chunk_bytes):
            yield batch[row_slice]


def chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most `chunk_bytes` each. An oversized row gets its own slice."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    row_bytes = (lengths.fill_null(0).to_numpy().astype(np.int64) + 4) * (
        4 if is_list else 1
    )
    offsets = lengths_to_offsets(row_bytes)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield slice(start, int(stop))
        start = int(stop)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into flat arrays of (range indices, values)."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets[:-1])[range_indices],
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`. `offsets` count elements, not bytes."""
    byte_offsets = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def flatten_string_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, dropping empty strings, and return the values and list offsets."""
    values = lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[list_offsets(lists)],
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the words and per-text offsets."""
    return flatten_string_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
