"""Detect or redact PII in a corpus. Every text is scanned in full, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.llm.batches import map_text_slices
from firmtree.llm.pii.examples import make_examples
from firmtree.llm.pii.patterns import KINDS, Span, is_plausible, pattern_spans
from firmtree.llm.pii.tagger import Tagger
from firmtree.llm.pii.training import TrainingConfig, train_tagger

# The model batches inference over the windows of a slice, so use larger slices than usual.
_SLICE_BYTES = 2 << 20
_SPANS_SCHEMA = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, by_model BOOLEAN>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_model": pa.bool_(),
        }
    )
)
_EXCERPT_CHARS = 400


def bootstrap_tagger(
    docs: DataFrame,
    *,
    sample_docs: int = 1000,
    examples: int = 12_000,
    schedule: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on ``examples`` synthetic texts built from excerpts of ``sample_docs`` texts.

    These two limits bound the training cost regardless of corpus size, and an empty corpus is
    allowed. For manually labelled spans, call ``train_tagger`` instead.
    """
    sample_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(
            F.xxhash64(sample_hash),
            F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)),
        )
        + 1
    )
    excerpt = F.col("text").substr(start.cast("int"), F.lit(_EXCERPT_CHARS))
    is_sampled = F.pmod(sample_hash, F.lit(max(docs.count() // sample_docs, 1))) == 0
    sampled = (
        docs.filter(is_sampled & F.isnotnull("text"))
        .select(sample_hash, excerpt)
        .toDF("draw", "text")
    )
    excerpts = [
        row.text for row in sampled.orderBy("draw", "text").limit(sample_docs).collect()
    ]
    return train_tagger(make_examples(excerpts, examples, schedule.seed), schedule)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``KINDS`` order and then by start.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_model``. All pattern
    matches are included. Tagger predictions are added if they overlap no pattern match and are
    plausible for their kind. A null or empty text has no spans. Every row is scanned, including
    rows with null or duplicate ids. Other columns are ignored, and empty input produces empty
    output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(texts.to_pylist(), tagger), _SPANS_ARROW_TYPE)

    return docs.select(
        "doc_id",
        map_text_slices(scan, _SPANS_SCHEMA, "text", _SLICE_BYTES).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as [EMAIL].

    All rows and columns are preserved. Overlapping spans are merged into one placeholder, named
    for the first span's kind. A null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        return pa.array(
            map(_redact_text, raw_texts, _find_spans(raw_texts, tagger)), pa.string()
        )

    redacted = map_text_slices(redact, "STRING", "text", _SLICE_BYTES)
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple]]:
    return list(map(_combine_spans, texts, tagger.spans(texts)))


def _combine_spans(text: str, tagged: list[Span]) -> list[tuple]:
    pattern_matches = pattern_spans(text)
    spans = [(*span, False) for span in pattern_matches]
    if tagged:
        is_matched = np.zeros(len(text), bool)
        for span in pattern_matches:
            is_matched[span.start : span.end] = True
        unmatched = (
            span for span in tagged if not is_matched[span.start : span.end].any()
        )
        spans += ((*span, True) for span in unmatched if is_plausible(text, span))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
