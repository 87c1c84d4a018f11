"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmtree.errors import ConfigurationError
from firmtree.llm.batches import (
    to_binary_array,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

# Token ids are passed between operators as binary values with this dtype.
TOKEN_DTYPE = np.dtype("<u4")

CACHE_BYTES = 160 << 20
_ENTRY_BYTES = 130
_WORDS_PER_CALL = 4096

# A UTF-8 character that starts with one of these bytes may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

_PROBE_TEXT = "It's one of the  best,\n\n in New York: yes, no. Why? So; 1 000 € \t ( été ) 台 北 . "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


class TextEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    Most tokenizers start a new token at the space before a word and at a punctuation mark after
    it. Splitting texts at those boundaries and tokenizing only uncached words gives the same ids
    several times faster. If splitting changes the encoding of a probe text, the encoder falls back
    to tokenizing whole texts. The cache is cleared whenever it exceeds ``cache_bytes``.
    """

    def __init__(self, path: str, end_id: int, cache_bytes: int = CACHE_BYTES):
        self._vocabulary = Path(path).read_bytes()
        self._end_id = end_id
        self._cache_bytes = cache_bytes
        self._forget()

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``."""
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = self.encode(texts)
                yield from zip(
                    batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets."""
        return self._encode(texts, by_word=self._survives_cuts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the tokenizer lazily, so it only uses memory in processes that encode."""
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _survives_cuts(self) -> bool:
        ids, _ = self._encode(pa.array([_PROBE_TEXT]), by_word=True)
        return [ids[:-1].tolist()] == self._ask([_PROBE_TEXT])

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_values(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
            ends = spaces[spaces > 1] - 1
            is_boundary[
                ends[_IS_PUNCTUATION[data[ends]] & _IS_LETTER[data[ends - 1]]]
            ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        entries = self._look_up(words.dictionary)[words.indices.to_numpy()]
        cache_offsets = np.frombuffer(self._bounds, np.int64)
        starts = cache_offsets[entries]
        lengths = cache_offsets[entries + 1] - starts
        ids = np.frombuffer(self._ids, np.uint32)[
            concat_ranges(starts, lengths)
        ].astype(TOKEN_DTYPE, copy=False)
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses."""
        if self._used_bytes > self._cache_bytes:
            self._forget()
        words = unique_words.to_numpy(zero_copy_only=False)
        entries = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.int64, len(words)
        )
        missing = np.flatnonzero(entries < 0)
        entries[missing] = len(self._entries) + np.arange(len(missing))
        for start in range(0, len(missing), _WORDS_PER_CALL):
            self._remember(words[missing[start : start + _WORDS_PER_CALL]].tolist())
        return entries

    def _remember(self, words: list[bytes]) -> None:
        encoded = self._ask([word.decode() for word in words])
        ends = lengths_to_offsets([len(ids) for ids in encoded])[1:]
        self._entries.update(
            zip(words, range(len(self._entries), len(self._entries) + len(words)))
        )
        self._bounds.frombytes((len(self._ids) + ends).tobytes())
        self._ids.extend(chain.from_iterable(encoded))
        self._used_bytes += (
            _ENTRY_BYTES * len(words) + sum(map(len, words)) + 4 * int(ends[-1])
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._bounds = array("q", [0])
        self._ids = array("I")
        self._used_bytes = 0

    def __setstate__(self, state: dict) -> None:
        # Spark already runs one task per core, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.__dict__.update(state)
