"""Compute a text's word shingle set as sorted 64-bit hashes from a single hash function.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces a single shingle containing all its words. A text with no words produces an empty set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.llm import batches

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARITY_BITS = 1024


def shingle_set(text: ColumnOrName, width: int) -> Column:
    """Return a struct of the sorted shingle hashes (``values``) and their ``parity`` bitmap.

    The bitmap is the input to ``symmetric_difference_lower_bound``.
    """

    def compute_parity(values: np.ndarray) -> np.ndarray:
        counts = np.bincount(values % _PARITY_BITS, minlength=_PARITY_BITS)
        return np.packbits(counts % 2).view(np.int64)

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(texts, width))
        return batches.to_struct_array(
            values=_sets_to_list_array(sets),
            parity=_sets_to_list_array(list(map(compute_parity, sets))),
        )

    return batches.map_text_slices(
        compute_shingles, "STRUCT<values ARRAY<BIGINT>, parity ARRAY<BIGINT>>", text
    )


def symmetric_difference_lower_bound(
    left_parity: Column, right_parity: Column
) -> Column:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    The bound is close when the difference is small. Each shingle flips one bit of its set's parity
    bitmap, so shared shingles cancel out (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    xor_words = F.zip_with(
        left_parity, right_parity, lambda left, right: left.bitwiseXOR(right)
    )
    return F.aggregate(xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def shingle_signature(text: ColumnOrName, width: int, sketch_size: int) -> Column:
    """Return a struct of the set's ``size``, 128-bit ``set_digest`` and bottom-k ``sketch``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(texts, width))
        return batches.to_struct_array(
            size=pa.array(map(len, sets), pa.int64()),
            set_digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            sketch=_sets_to_list_array([values[:sketch_size] for values in sets]),
        )

    return_type = "STRUCT<size BIGINT, set_digest BINARY, sketch ARRAY<BIGINT>>"
    return batches.map_text_slices(compute_signatures, return_type, text)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for i in range(width):
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    starts = offsets[:-1] + width * np.arange(len(texts))
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
        n_shingles = max(n_words - width + 1, min(n_words, 1))
        values = np.sort(hashes[start : start + n_shingles].view(np.int64))
        yield values[batches.run_start_mask(values)]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.int64), *sets])
    return batches.to_list_array(
        flat, batches.lengths_to_offsets([len(values) for values in sets])
    )
