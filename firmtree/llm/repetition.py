"""Quality filters that detect repetitive documents with a word-level suffix array.

N-gram counts only detect repeats of a few fixed lengths. The suffix array finds every maximal
repeat, regardless of length or line breaks. Each text is evaluated on its own, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from firmtree.functions.columns import ColumnOrName
from firmtree.llm import batches
from firmtree.llm.suffix_array import maximal_repeats

# Characters used for markup or decoration rather than content.
SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = """STRUCT<
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, covered_fraction DOUBLE, longest_repeat BIGINT,
    repeated_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the filter. All lengths are in words.

    The base rules require at least ``min_words``, with at most ``max_phrase_percent`` of the words
    in repeats of ``phrase_words`` or more. In addition, repeats of ``passage_words`` or more may
    cover at most ``max_covered_fraction`` of the word characters, and none may exceed
    ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 300


def repetition_report(
    text: ColumnOrName, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct column of repetition metrics and filter results for the full text.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that
    occurs at least twice in the text; all occurrences count, including overlapping ones.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``SYMBOLS``
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: number of words in repeated phrases
    * ``repeated_spans``: the union of the repeated passages, as word positions, end exclusive
    * ``covered_fraction``: fraction of ``word_chars`` covered by repeated passages
    * ``longest_repeat``: length in words of the longest repeated passage
    * ``base_failed``: whether any base rule fails; ``kept``: whether all rules pass

    Null text is treated as empty, so every numeric metric is 0.
    """
    return batches.map_text_slices(
        partial(_compute_repetition_metrics, rules=rules), _REPORT_SCHEMA, text
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``repetition_report`` fields per row, based only on its text."""
    report = repetition_report("text", rules).alias("report")
    return docs.select("doc_id", report).select("doc_id", "report.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass the rules, unchanged and without deduplication."""
    return docs.filter(repetition_report("text", rules)["kept"])


def _compute_repetition_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    symbols, char_offsets, offsets = _word_symbols(texts)
    starts, ends = maximal_repeats(
        symbols, min(rules.phrase_words, rules.passage_words)
    )

    def reduce_by_text(
        ufunc: np.ufunc, values: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return batches.reduce_sequences(
            ufunc, values, np.searchsorted(positions, offsets)
        )

    lengths = ends - starts
    is_phrase = lengths >= rules.phrase_words
    is_passage = lengths >= rules.passage_words
    span_starts, span_ends = _merge_spans(starts[is_phrase], ends[is_phrase])
    n_repeat_words = reduce_by_text(np.add, span_ends - span_starts, span_starts)
    longest_repeat = reduce_by_text(np.maximum, lengths * is_passage, starts)
    span_starts, span_ends = _merge_spans(starts[is_passage], ends[is_passage])
    n_words = np.diff(offsets) - 1
    word_chars = np.diff(char_offsets[offsets])
    coverage = reduce_by_text(
        np.add, char_offsets[span_ends] - char_offsets[span_starts], span_starts
    ) / word_chars.clip(1)

    is_repetitive = 100 * n_repeat_words > rules.max_phrase_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )
    span_offsets = np.searchsorted(span_starts, offsets)
    text_starts = offsets[batches.sequence_indices(span_offsets)]
    spans = batches.to_struct_array(
        start=span_starts - text_starts, end=span_ends - text_starts
    )
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return batches.to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=np.fromiter(map(_count_symbols, text_bytes), np.int64),
        n_dup_lines=np.fromiter(map(_count_repeated_lines, text_bytes), np.int64),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & within_limits,
        covered_fraction=coverage,
        longest_repeat=longest_repeat,
        repeated_spans=batches.to_list_array(spans, span_offsets),
    )


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return integer word symbols, cumulative code point counts and each text's offset into both.

    Each text uses a disjoint symbol range and ends with a unique sentinel, so no repeat spans two
    texts.
    """
    words, word_offsets = batches.split_words(texts)
    word_ids = np.insert(words.indices.to_numpy() + 1, word_offsets[1:], 0)
    offsets = word_offsets + np.arange(len(word_offsets))
    lengths = np.append(0, pc.utf8_length(words.dictionary).to_numpy())
    symbols = batches.sequence_indices(offsets) * len(lengths) + word_ids
    return symbols, batches.lengths_to_offsets(lengths[word_ids]), offsets


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Both ``starts`` and ``ends`` must be sorted."""
    group_starts = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return np.append(starts[:1], starts[group_starts]), np.append(
        ends[group_starts - 1], ends[-1:]
    )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
