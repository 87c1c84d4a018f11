"""Vectorized helpers for processing texts within a task, in slices of bounded size.

A list of sequences is stored as one flat ``values`` array plus ``offsets``: sequence i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession

from firmtree.functions.columns import ColumnOrName, in_batches, limit_arrow_batch_size

# Intermediate arrays use roughly 30 times as much memory as the slice itself.
SLICE_BYTES = 512 << 10


class WorkerCachedBroadcast:
    """A value that is broadcast once and cached by each Python worker across tasks."""

    def __init__(self, spark: SparkSession, value):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self):
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to one slice of texts at a time, returning a column of ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_slices(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return in_batches(process_batch, return_type, text)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row range and texts of each slice of about ``slice_bytes``.

    Texts are never split, and nulls become empty strings. After the last slice, unused Arrow memory
    is released. Workers are reused, and would otherwise retain one job's peak memory into the next.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(byte_lengths)[:-1] // slice_bytes))
        + 1
    )
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)]):
        # Copy the slice so it starts at byte 0, which Arrow's ascii_lower assumes after a cast.
        chunk = pa.concat_arrays([texts[start:stop]])
        yield slice(start, stop), chunk.fill_null("").cast(pa.large_string())
    pa.default_memory_pool().release_unused()


def flatten_values(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array that has no nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per sequence. Inverse of ``flatten_values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, with per-text offsets."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return values, lengths_to_offsets([len(text) for text in texts])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, returning dictionary-encoded words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return words, lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_sequences(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each integer sequence with ``ufunc`` (e.g. add or maximum). Empty sequences give 0."""
    is_non_empty = np.diff(offsets) > 0
    results = np.zeros(len(is_non_empty), np.int64)
    results[is_non_empty] = ufunc.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return results


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
