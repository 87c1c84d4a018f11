"""Fuzzy join on strings within edit distance 1 (one insertion, deletion or substitution).

Each string gets one signature per gap, computed from the prefix and suffix around it. A gap either
replaces a character or lies between two. Two strings share a signature if and only if they are
within one edit, so candidate pairs need no post-filtering. A signature is a cumulative 128-bit hash
of the characters and their offsets from the start (prefix) or end (suffix), and is shuffled with
only a row id. The cost is therefore linear in the string length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_rows, top_k
from firmtree.scratch import materialize

_SIGNATURE_COLUMNS = ["_high", "_low"]


def edit_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return distinct row pairs whose ``left_col`` and ``right_col`` are within edit distance 1."""
    right = _with_row_ids(right, "_other")
    return _join_on_signatures(
        left, left_col, right, gap_signatures(right, right_col, "_other")
    )


def top_edit_matches(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    order: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the top ``k`` ``edit_join`` pairs per ``left_col`` value.

    ``order`` ranks the rows of ``right``, which must be distinct. Strings that share a signature
    match the same rows through it, so each signature is pruned to its top ``k`` before the join.
    This prevents a join explosion when many strings are near-duplicates.
    """
    right = number_rows(right, order).withColumnRenamed("row_no", "_other")
    candidates = top_k(
        gap_signatures(right, right_col, "_other"), _SIGNATURE_COLUMNS, ["_other"], k
    )
    return top_k(
        _join_on_signatures(left, left_col, right, candidates.drop("row_no")),
        [left_col],
        order,
        k,
    )


def gap_signatures(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return the 2n + 1 signatures of each n-character string, with the row's unique ``id_col``."""
    characters = F.array_append(F.regexp_extract_all(text_col, F.lit("(?s)."), 0), "")
    chars_df = df.select(
        id_col, F.length(text_col).alias("size"), characters.alias("characters")
    )
    chars_df = chars_df.select(
        id_col, "size", F.posexplode("characters").alias("place", "character")
    )
    pos = F.col("place")
    suffix_len = F.col("size") - F.col("place")
    window = Window.partitionBy(id_col).rowsBetween(Window.unboundedPreceding, 0)
    insertion, substitution = [], []
    for hash_col in _SIGNATURE_COLUMNS:
        forward_hash = F.xxhash64(F.lit(f"{hash_col} start"), pos, "character")
        reverse_hash = F.xxhash64(F.lit(f"{hash_col} end"), suffix_len, "character")
        prefix_hash = (
            F.bit_xor(forward_hash).over(window.orderBy(pos)).bitwiseXOR(forward_hash)
        )
        gap_hash = prefix_hash.bitwiseXOR(
            F.bit_xor(reverse_hash).over(window.orderBy(pos.desc()))
        )
        insertion.append(gap_hash.alias(hash_col))
        substitution.append(gap_hash.bitwiseXOR(reverse_hash).alias(hash_col))
    gaps = chars_df.select(
        id_col, F.struct(*insertion), F.when(suffix_len > 0, F.struct(*substitution))
    )
    gaps = gaps.toDF(id_col, "between", "instead")
    return gaps.select(id_col, F.inline(F.array_compact(F.array("between", "instead"))))


def _with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    return materialize(
        df.distinct().withColumn(id_col, F.monotonically_increasing_id())
    )


def _join_on_signatures(
    left: DataFrame, left_col: str, right: DataFrame, right_signatures: DataFrame
) -> DataFrame:
    left = _with_row_ids(left, "_row")
    # Force a sort-merge join: Spark's size estimate ignores the signatures, so it might broadcast.
    hinted = right_signatures.hint("merge")
    matches = skew_join(
        gap_signatures(left, left_col, "_row"), hinted, _SIGNATURE_COLUMNS, "inner"
    )
    pairs = skew_join(
        matches.select("_row", "_other").distinct(), left, ["_row"], "inner"
    )
    return skew_join(pairs, right, ["_other"], "inner").drop("_row", "_other")
