"""Character bigram similarity functions. Every input string must have at least two characters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from firmtree.functions.columns import ColumnOrName, in_batches

_CODE_POINT_BITS = 21


def bigrams(text: ColumnOrName) -> Column:
    """Return the distinct character bigrams of ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(..))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two strings' bigram sets."""

    def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        def count_distinct(keys: np.ndarray) -> np.ndarray:
            keys = np.sort(keys)
            return np.bincount(
                keys[np.diff(keys, prepend=-1) != 0] >> 2 * _CODE_POINT_BITS
            )

        left_keys, right_keys = (
            rows << 2 * _CODE_POINT_BITS | codes
            for rows, codes in map(_encode, (left_texts, right_texts))
        )
        union_sizes = count_distinct(np.concatenate([left_keys, right_keys]))
        return pa.array(
            (count_distinct(left_keys) + count_distinct(right_keys) - union_sizes)
            / union_sizes
        )

    return in_batches(compute_similarity, DoubleType(), left, right)


def minhash_bands(text: ColumnOrName, num_bands: int, hashes_per_band: int) -> Column:
    """Return one MinHash LSH key per band; collision probability is ``jaccard ** hashes_per_band``."""
    shape = num_bands, hashes_per_band
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, shape, np.uint64
    ) | np.uint64(1)

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        rows, codes = _encode(texts)
        hashes = _splitmix64_finalize(codes.astype(np.uint64))
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        keys = np.zeros((num_bands, len(texts)), np.uint64)
        for band, factors in enumerate(multipliers):
            for factor in factors:
                keys[band] = _splitmix64_finalize(
                    keys[band] ^ np.minimum.reduceat(hashes * factor, row_starts)
                )
        offsets = np.arange(0, keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return in_batches(compute_band_keys, ArrayType(LongType()), text)


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's row index in the batch and its code points packed into one integer."""
    values = texts.to_pylist()
    code_points = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    rows = np.repeat(np.arange(len(values)), [len(value) for value in values])
    same_row = rows[:-1] == rows[1:]
    return (
        rows[1:][same_row],
        (code_points[:-1] << _CODE_POINT_BITS | code_points[1:])[same_row],
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
