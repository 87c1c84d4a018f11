"""Span-level language identification.

A word's script limits its candidates to the languages written in that script. Naive Bayes over
character n-grams scores the word for each candidate. Viterbi decoding then labels the words with a
penalty for each language switch, so an isolated word takes its neighbours' label while a sentence
in another language gets its own span.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.llm import batches
from firmtree.llm.scripts import SCRIPT_COUNT, Alphabet, Words
from firmtree.llm.viterbi import best_paths_with_penalty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_UNUSED_BUCKET = 1 << _BUCKET_BITS
_SCRIPT_FEATURE_OFFSET = _UNUSED_BUCKET + 1
_NUM_FEATURES = _SCRIPT_FEATURE_OFFSET + SCRIPT_COUNT
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_UNSEEN_NGRAM_PROBABILITY = 1e-7
_MIN_SCRIPT_SHARE = 0.02
# Lower bound on one word's score for a language, unless the word's script excludes that language.
_MIN_SCORE = -6.0
_EXCLUDED_SCORE = -100.0
_SCORES_PER_SLICE = 16 << 20

_PREDICTION_SCHEMA = """STRUCT<
    lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start BIGINT, end BIGINT, lang STRING>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with each language's log prior, n-gram log-probabilities and scripts."""

    alphabet: Alphabet
    languages: list[str]
    prior: np.ndarray
    gram_scores: np.ndarray
    is_written_in: np.ndarray

    def predict(self, texts: list[str], switch_penalty: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text."""
        texts = [text if any(map(str.isalpha, text)) else "" for text in texts]
        words = self.alphabet.words(texts)
        text_idx = batches.sequence_indices(words.offsets)
        has_words = np.diff(words.offsets) > 0
        spelling_scores, probabilities = self._score_spellings(words)
        scores = spelling_scores.take(words.spelling_no, axis=0)
        scores[words.offsets[:-1][has_words]] += self.prior
        labels = best_paths_with_penalty(scores, words.offsets, switch_penalty)

        text_lang_idx = text_idx * len(self.languages) + labels
        letter_counts = np.bincount(
            text_lang_idx, words.lengths, len(texts) * len(self.languages)
        )
        letter_counts = letter_counts.reshape(len(texts), len(self.languages))
        dominant_lang = letter_counts.argmax(axis=1)
        weighted_probs = (
            probabilities[words.spelling_no, dominant_lang[text_idx]] * words.lengths
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        first_word_idx = np.flatnonzero(batches.run_start_mask(text_lang_idx))
        last_word_idx = np.append(first_word_idx, len(text_lang_idx))[1:] - 1
        spans = batches.to_struct_array(
            start=words.starts[first_word_idx],
            end=words.starts[last_word_idx] + words.lengths[last_word_idx],
            lang=lang_codes.take(labels[first_word_idx]),
        )
        return batches.to_struct_array(
            lang_pred=lang_codes.take(
                np.where(has_words, dominant_lang, len(self.languages))
            ),
            score=np.bincount(text_idx, weighted_probs, len(texts))
            / letter_counts.sum(axis=1).clip(1),
            spans=batches.to_list_array(
                spans, np.searchsorted(first_word_idx, words.offsets)
            ),
        )

    def _score_spellings(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language scores (0 for the best) and probabilities for each distinct word."""
        buckets, offsets = _ngram_buckets(words)
        position_scores = sum(self.gram_scores.take(row, axis=0) for row in buckets)
        # Every letter is counted once per n-gram length.
        scores = np.add.reduceat(position_scores, offsets[:-1]) / _MAX_NGRAM_LENGTH
        is_candidate = self.is_written_in[words.spelling_scripts]
        max_scores = scores.max(
            axis=1, where=is_candidate, initial=-np.inf, keepdims=True
        )
        scores = np.where(
            is_candidate, (scores - max_scores).clip(_MIN_SCORE), _EXCLUDED_SCORE
        )
        likelihoods = np.exp(scores, where=is_candidate, out=np.zeros_like(scores))
        return scores, likelihoods / likelihoods.sum(axis=1, keepdims=True).clip(1)


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from the full ``text`` of every row that has a ``lang``.

    Counts are pre-aggregated per task, so the shuffle and the model have a fixed size per language.
    Raises ``InputError`` for more than ``MAX_LANGUAGES`` labels. Rows are not deduplicated, and other
    columns are ignored. If no labelled text contains a letter, the model always predicts ``und``.
    """
    training_df = labelled_docs.select("lang", "text").dropna()
    if labelled_docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise InputError(f"A model holds at most {MAX_LANGUAGES} languages.")
    alphabet = Alphabet.build()
    broadcast_alphabet = batches.WorkerCachedBroadcast(
        labelled_docs.sparkSession, alphabet
    )

    def count_partition_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(_NUM_FEATURES))
        for batch in record_batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, texts in batches.iter_text_slices(lang_texts):
                    counts_by_lang[lang] += _count_features(
                        broadcast_alphabet.get().words(texts.to_pylist())
                    )
        for lang, lang_counts in counts_by_lang.items():
            nonzero_idx = np.flatnonzero(lang_counts)
            columns = {
                "lang": pa.repeat(lang, len(nonzero_idx)),
                "feature": nonzero_idx,
                "n": lang_counts[nonzero_idx],
            }
            yield pa.record_batch(columns)

    partial_counts = training_df.mapInArrow(
        count_partition_features, "lang STRING, feature BIGINT, n DOUBLE"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    lang_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[totals["feature"].to_numpy(), lang_idx] = totals["n"].to_numpy()
    return _estimate_model(alphabet, languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Identify the languages in each document's full text, without a shuffle.

    Returns one row per input row, regardless of its id or other columns: ``doc_id``; ``spans`` of
    one ``lang`` each, as end-exclusive code point offsets; ``lang_pred``, the language covering the
    most letters; and ``score``, that language's mean probability over all letters. Ties are broken
    alphabetically. A text that is null or has no letters is ``und`` with score 0, and a text in a
    script that no language uses gets the most common language with score 0.
    """
    broadcast_model = batches.WorkerCachedBroadcast(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.get().predict(texts.to_pylist(), switch_penalty)

    slice_bytes = _SCORES_PER_SLICE // max(len(model.languages), 4)
    prediction = batches.map_text_slices(
        predict, _PREDICTION_SCHEMA, "text", slice_bytes
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets by length and start position, and the distinct words' offsets.

    Each word is prefixed with a separator, which may start or end an n-gram but not fall inside one.
    """
    offsets = words.spelling_offsets + np.arange(len(words.spelling_offsets))
    delimited = np.insert(words.spellings, words.spelling_offsets[:-1], 0)
    padded = np.pad(delimited, (0, _MAX_NGRAM_LENGTH))
    size = len(delimited)
    buckets = np.empty((_MAX_NGRAM_LENGTH, size), np.int32)
    hashes = np.ones(size, np.uint32)
    is_within_word = np.ones(size, bool)
    for i in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + padded[i : i + size]) * _HASH_MULTIPLIER
        buckets[i] = np.where(
            is_within_word, hashes >> (32 - _BUCKET_BITS), _UNUSED_BUCKET
        )
        if i > 0:
            is_within_word &= padded[i : i + size] != 0
    return buckets, offsets


def _count_features(words: Words) -> np.ndarray:
    """Return the count per n-gram bucket, followed by the letter count per script."""
    buckets, offsets = _ngram_buckets(words)
    word_counts = np.bincount(words.spelling_no).astype(np.float64)
    weights = np.repeat(word_counts, np.diff(offsets))
    ngram_counts = sum(
        np.bincount(row, weights, _SCRIPT_FEATURE_OFFSET) for row in buckets
    )
    letter_counts = word_counts * np.diff(words.spelling_offsets)
    return np.append(
        ngram_counts, np.bincount(words.spelling_scripts, letter_counts, SCRIPT_COUNT)
    )


def _estimate_model(
    alphabet: Alphabet, languages: list[str], counts: np.ndarray
) -> LanguageModel:
    ngram_counts = counts[:_UNUSED_BUCKET]
    letter_counts = counts[_SCRIPT_FEATURE_OFFSET:]
    ngram_scores = np.zeros((_SCRIPT_FEATURE_OFFSET, len(languages)), np.float32)
    ngram_scores[:_UNUSED_BUCKET] = np.log(
        ngram_counts / ngram_counts.sum(axis=0).clip(1) + _UNSEEN_NGRAM_PROBABILITY
    )
    letters_per_lang = letter_counts.sum(axis=0).clip(1)
    prior = np.log(letters_per_lang / letters_per_lang.sum()).astype(np.float32)
    is_written_in = letter_counts / letters_per_lang >= _MIN_SCRIPT_SHARE
    return LanguageModel(alphabet, languages, prior, ngram_scores, is_written_in)
