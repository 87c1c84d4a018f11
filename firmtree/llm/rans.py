"""Static, interleaved entropy coding with range asymmetric numeral systems (rANS).

Token i of a block belongs to lane i mod the number of lanes. Each lane has its own 63-bit state,
and all lanes share one stream of 32-bit words (Duda, "Asymmetric numeral systems", 2013; Giesen,
"Interleaved entropy coders", 2014). Each vectorised step processes one token per lane.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from firmtree.errors import InputError
from firmtree.llm.tokens import TOKEN_DTYPE

MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

_STATE_DTYPE = np.dtype("<i8")
_WORD_DTYPE = np.dtype("<u4")
_STATE_BITS = 63
_WORD_BITS = 32
_MIN_STATE = 1 << (_STATE_BITS - _WORD_BITS)


class CorruptBlockError(InputError):
    """Raised when a block cannot be decoded to its original tokens."""


@dataclass(frozen=True)
class FrequencyTable:
    """Sorted token ``ids`` and their positive ``frequencies``, which sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(cls, blocks: list[np.ndarray]) -> "FrequencyTable":
        """Normalise the blocks' token counts to a total of at least 8x the distinct id count."""
        vocab_size = 1 + max(int(block.max()) for block in blocks)
        counts = sum(np.bincount(block, minlength=vocab_size) for block in blocks)
        ids = np.flatnonzero(counts)
        n_slots = 1 << max(16, len(ids).bit_length() + 3)
        frequencies = 1 + counts[ids] * (n_slots - len(ids)) // counts.sum()
        frequencies[frequencies.argmax()] += n_slots - frequencies.sum()
        return cls(ids, frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialise a table written by ``to_bytes``."""
        try:
            deltas, frequencies = np.frombuffer(
                zlib.decompress(data), TOKEN_DTYPE
            ).reshape(2, -1)
        except zlib.error as error:
            raise CorruptBlockError("A frequency table is damaged.") from error
        return cls(np.cumsum(deltas, dtype=np.int64), frequencies.astype(np.int64))

    def to_bytes(self) -> bytes:
        """Serialise the delta-encoded ids, then the frequencies, as a checksummed zlib stream."""
        rows = np.array([np.diff(self.ids, prepend=0), self.frequencies], TOKEN_DTYPE)
        return zlib.compress(rows.tobytes())

    @cached_property
    def bits(self) -> int:
        """The base-2 logarithm of the number of slots."""
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot of each entry (its exclusive cumulative frequency)."""
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def entry_of_slot(self) -> np.ndarray:
        """Lookup table from slot to entry index."""
        return np.repeat(np.arange(len(self.ids)), self.frequencies)

    @cached_property
    def entry_of_id(self) -> np.ndarray:
        """Lookup table from token id to entry index, valid only for tokens in ``ids``."""
        return np.searchsorted(self.ids, np.arange(self.ids[-1] + 1))


class Checkpoint(NamedTuple):
    """A decoder seek point: the next word's index, the lane states and the section's CRC-32."""

    word_no: int
    states: bytes
    checksum: int


class Block(NamedTuple):
    """A block of ``n_tokens`` encoded tokens, decodable with only its frequency table."""

    n_tokens: int
    checkpoints: list[Checkpoint]
    words: bytes


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Encode a non-empty array of token ids in reverse so they decode in their original order."""
    n_lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_CHECKPOINT))
    section_size = n_lanes * STEPS_PER_CHECKPOINT
    states = np.full(n_lanes, _MIN_STATE, _STATE_DTYPE)
    emitted, word_count, snapshots = [], 0, []
    for start in reversed(range(0, len(ids), n_lanes)):
        entries = table.entry_of_id.take(ids[start : start + n_lanes])
        state = states[: len(entries)]
        frequency = table.frequencies[entries]
        renorm_lanes = np.flatnonzero(state >> (_STATE_BITS - table.bits) >= frequency)
        emitted.append(state[renorm_lanes].astype(_WORD_DTYPE))
        word_count += len(renorm_lanes)
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << table.bits) + remainder + table.first_slots[entries]
        if start % section_size == 0:
            snapshots.append(
                (
                    word_count,
                    states.tobytes(),
                    _checksum(ids[start : start + section_size]),
                )
            )
    checkpoints = [
        Checkpoint(word_count - words_after, *rest)
        for words_after, *rest in reversed(snapshots)
    ]
    return Block(len(ids), checkpoints, b"".join(reversed(emitted)))


def decode(
    block: Block, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the token ids at positions ``[start, stop)``, decoding only the sections needed."""
    stop = block.n_tokens if stop is None else stop
    section_size = (
        len(block.checkpoints[0].states) // _STATE_DTYPE.itemsize * STEPS_PER_CHECKPOINT
    )
    words = np.frombuffer(
        block.words, _WORD_DTYPE, len(block.words) // _WORD_DTYPE.itemsize
    )
    aligned_start = start - start % section_size
    sections = [
        _decode_section(
            words, block.checkpoints[pos // section_size], table, block.n_tokens - pos
        )
        for pos in range(aligned_start, stop, section_size)
    ]
    return np.concatenate(sections)[start - aligned_start : stop - aligned_start]


def _decode_section(
    words: np.ndarray,
    checkpoint: Checkpoint,
    table: FrequencyTable,
    remaining_tokens: int,
) -> np.ndarray:
    state = np.frombuffer(checkpoint.states, _STATE_DTYPE)
    word_idx = checkpoint.word_no
    n_lanes = len(state)
    ids = np.empty(min(remaining_tokens, n_lanes * STEPS_PER_CHECKPOINT), TOKEN_DTYPE)
    for start in range(0, len(ids), n_lanes):
        state = state[: len(ids) - start]
        slot = state & ((1 << table.bits) - 1)
        entry = table.entry_of_slot[slot]
        ids[start : start + n_lanes] = table.ids[entry]
        state = (
            table.frequencies[entry] * (state >> table.bits)
            + slot
            - table.first_slots[entry]
        )
        renorm_lanes = np.flatnonzero(state < _MIN_STATE)
        if word_idx + len(renorm_lanes) > len(words):
            raise CorruptBlockError("A block of tokens ends too early.")
        state[renorm_lanes] = (
            state[renorm_lanes] << _WORD_BITS
            | words[word_idx : word_idx + len(renorm_lanes)]
        )
        word_idx += len(renorm_lanes)
    if _checksum(ids) != checkpoint.checksum:
        raise CorruptBlockError("A block of tokens fails its checksum.")
    return ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, TOKEN_DTYPE))
