"""Split texts into single-script words using Unicode script ranges."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import regex

from firmtree.llm import batches

# Unicode scripts used for language identification. All other letters share one fallback script.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic "
    "Khmer Mongolian Hiragana Katakana Han"
).split()
_NO_SCRIPT, _OTHER_SCRIPT = 0, len(SCRIPTS) + 1
SCRIPT_COUNT = len(SCRIPTS) + 2

# Scripts written without spaces form long runs, which are scored in chunks of this many letters.
MAX_WORD_LENGTH = 24

# Unicode has no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x40000


class Words(NamedTuple):
    """The words in a batch of texts, dictionary-encoded as unique lowercase ``spellings``."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spelling_no: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray
    spelling_scripts: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from each code point to its script and lowercase form."""

    script: np.ndarray
    lower: np.ndarray

    @classmethod
    def build(cls) -> "Alphabet":
        """Build the tables from Unicode data. Script-specific vowel signs count as letters."""
        characters = "".join(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
        script = np.fromiter(map(str.isalpha, characters), np.uint8) * np.uint8(
            _OTHER_SCRIPT
        )
        for script_id, name in enumerate(SCRIPTS, start=1):
            pattern = rf"(?V1)[\p{{Script={name}}}&&[\p{{L}}\p{{M}}]]+"
            for match in regex.finditer(pattern, characters):
                script[match.start() : match.end()] = script_id
        lower = np.arange(_LETTER_CODE_POINT_LIMIT, dtype=np.uint32)
        for char in filter(str.isupper, characters):
            lower[ord(char)] = ord(char.lower()[0])
        return cls(script, lower)

    def words(self, texts: list[str]) -> Words:
        """Split texts into same-script letter runs. ``starts`` are per-text code point offsets."""
        code_points, text_offsets = batches.code_points(texts)
        scripts = self.script.take(code_points, mode="clip")
        is_boundary = np.append(batches.run_start_mask(scripts), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for run_idx in np.flatnonzero(np.diff(boundaries) > MAX_WORD_LENGTH):
            is_boundary[
                boundaries[run_idx] : boundaries[run_idx + 1] : MAX_WORD_LENGTH
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = scripts[boundaries[:-1]] != _NO_SCRIPT
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]

        letters = self.lower.take(code_points[scripts != _NO_SCRIPT])
        encoded = batches.to_binary_array(
            letters, batches.lengths_to_offsets(lengths)
        ).dictionary_encode()
        spellings, spelling_offsets = batches.flatten_values(
            encoded.dictionary, np.uint32
        )
        offsets = np.searchsorted(starts, text_offsets)
        return Words(
            offsets=offsets,
            starts=starts - text_offsets[batches.sequence_indices(offsets)],
            lengths=lengths,
            spelling_no=encoded.indices.to_numpy(),
            spellings=spellings,
            spelling_offsets=spelling_offsets,
            spelling_scripts=self.script[spellings[spelling_offsets[:-1]]],
        )
