"""Join patterns to the rows that contain them, without requiring either side to be small.

An n-gram here is a substring of up to ``GRAM_WIDTH`` characters. One literal n-gram is selected as
each pattern's anchor, the anchors are equi-joined to all n-grams of all texts, and each candidate
pair is verified against the full pattern. Cost scales with the size of the texts and the number of
matches, not with patterns times rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.patterns import (
    WILDCARDS,
    matches_any_column,
    pattern_regex,
    texts_to_search,
)
from firmtree.operators.joins import skew_join, with_group_aggregates, join_by_digest
from firmtree.scratch import materialize, measure

GRAM_WIDTH = 8

# Any literal n-gram finds all of a pattern's matches, so it is safe to limit the candidates.
_MAX_ANCHOR_CANDIDATES = 16


def substring_join(
    rows: DataFrame,
    text_cols: Sequence[str],
    patterns: DataFrame,
    *,
    wildcards: bool = True,
) -> DataFrame:
    """Return each row once per distinct ``pattern`` that occurs in any of its ``text_cols``.

    If ``wildcards`` is false, ``%`` and ``_`` are matched literally.
    """
    anchors = measure(
        _select_anchors(patterns, wildcards), widths=F.collect_set(F.length("anchor"))
    )
    widths = sorted(anchors.metrics["widths"])
    if anchors.is_small:
        candidates = join_by_digest(_explode_ngrams(rows, text_cols, widths), anchors)
    else:
        # Shuffle each n-gram with a row ID instead of the full row.
        indexed = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        ngrams = _explode_ngrams(indexed, text_cols, widths).select(
            "_row", "_slot", "_offset", "digest"
        )
        candidates = skew_join(
            join_by_digest(ngrams, anchors), indexed, ["_row"], "inner"
        )
    is_match = _is_first_occurrence(text_cols) & matches_any_column(
        text_cols, "pattern", "regex"
    )
    return candidates.filter(is_match).select("pattern", *rows.columns)


def _select_anchors(patterns: DataFrame, wildcards: bool) -> DataFrame:
    """Return each distinct ``pattern`` with its ``regex``, ``anchor`` and anchor ``digest``.

    The anchor is the n-gram shared by the fewest patterns, which limits join fan-out.
    A pattern without literal text gets an empty anchor.
    """
    literal_char = f"[^{WILDCARDS}]" if wildcards else "(?s)."
    ngrams = F.regexp_extract_all(
        "pattern", F.lit(f"{literal_char}{{1,{GRAM_WIDTH}}}"), 0
    )
    candidates = (
        patterns.dropna(subset="pattern")
        .select(
            "pattern",
            F.explode_outer(F.slice(ngrams, 1, _MAX_ANCHOR_CANDIDATES)).alias("anchor"),
        )
        .fillna({"anchor": ""})
    )
    return (
        with_group_aggregates(candidates, ["anchor"], sharers=F.count("*"))
        .groupBy("pattern")
        .agg(
            F.min(F.struct("sharers", -F.length("anchor"), "anchor"))["anchor"].alias(
                "anchor"
            )
        )
        .withColumn(
            "regex",
            pattern_regex("pattern") if wildcards else F.lit(None).cast("string"),
        )
        .withColumn("digest", F.xxhash64("anchor"))
    )


def _explode_ngrams(
    rows: DataFrame, text_cols: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Emit one row per n-gram of these ``widths``, with ``_slot``, ``_offset`` and ``digest``."""
    substrings = F.regexp_extract_all(
        "_text", F.lit(f"(?s)(?=(.{{0,{GRAM_WIDTH}}})).?"), 1
    )
    width = F.col("_width")
    return (
        rows.select(
            "*", F.posexplode(texts_to_search(text_cols)).alias("_slot", "_text")
        )
        .select("*", F.posexplode(substrings).alias("_offset", "_run"))
        .withColumn("_widest", F.length("_run"))
        .withColumn("_width", F.explode(F.lit(list(widths)).cast("array<int>")))
        .filter((width <= F.col("_widest")) & ((width > 0) | (F.col("_offset") == 0)))
        .withColumn("digest", F.xxhash64(F.left("_run", width)))
    )


def _is_first_occurrence(text_cols: Sequence[str]) -> Column:
    """Check for the anchor's first occurrence in a row, to deduplicate pairs without a shuffle."""
    at_first_offset = [
        F.when(
            F.contains(column, "anchor"),
            (F.col("_slot") == index)
            & (F.col("_offset") == F.instr(column, F.col("anchor")) - 1),
        )
        for index, column in enumerate(text_cols)
    ]
    return F.coalesce(*at_first_offset)
