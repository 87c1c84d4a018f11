"""Feature tokens that describe how a branch name aligns with a head name.

The head name is aligned with the start of the branch name, allowing at most one typo. The unmatched
suffixes are the strongest signal: without a predefined word list, the models learn that a suffix
such as 證券 (securities) can be ignored, while 期貨 (futures) indicates a sister firm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.functions.text import (
    WHITE_SPACE,
    decode_entities,
    normalize_variants,
    stem,
)
from firmtree.learning.token_model import feature_token

# Printable ASCII, its full-width forms, and the dashes that are normalized to a hyphen.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_DASHES = "‐‑‒–—―−"


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name, including the whitespace, width, case and dashes that match keys keep."""
    decoded = normalize_variants(decode_entities(name, passes=3))
    half_width = F.translate(
        decoded, _FULL_WIDTH + _DASHES + WHITE_SPACE, _ASCII + "-" * len(_DASHES)
    )
    return F.lower(half_width)


def with_pair_tokens(pairs_df: DataFrame, branch_col: str, head_col: str) -> DataFrame:
    """Add feature ``tokens`` for two columns of non-null normalized names."""
    prefix_length = F.col("_clean")

    def align_after_edit(head_skip: int, branch_skip: int) -> Column:
        realigned_length = _common_prefix_length(
            F.substr(head_col, prefix_length + head_skip + 1),
            F.substr(branch_col, prefix_length + branch_skip + 1),
        )
        return F.array(realigned_length, F.lit(head_skip), F.lit(branch_skip))

    # At the first mismatch, try a substitution, a deletion and an insertion.
    best_edit = F.col("_typo")
    realigned_length = best_edit[0]
    has_typo = best_edit[0] > 0

    def get_unmatched_suffix(name: ColumnOrName, skip_length: Column) -> Column:
        return F.substr(
            name,
            prefix_length
            + F.when(has_typo, realigned_length + skip_length).otherwise(0)
            + 1,
        )

    aligned_df = (
        pairs_df.withColumn("_clean", _common_prefix_length(head_col, branch_col))
        .withColumn(
            "_typo",
            F.greatest(
                align_after_edit(1, 1), align_after_edit(1, 0), align_after_edit(0, 1)
            ),
        )
        .withColumns(
            {
                "_tail": get_unmatched_suffix(head_col, best_edit[1]),
                "_rest": stem(get_unmatched_suffix(branch_col, best_edit[2])),
            }
        )
    )
    match_length = F.least(prefix_length + realigned_length, F.lit(5))
    head_suffix_length, branch_suffix_length = (
        F.least(F.length(column), F.lit(3)) for column in ("_tail", "_rest")
    )
    tokens = F.array(
        feature_token("agreeing", match_length),
        feature_token("tail", "_tail"),
        feature_token("tail_size", head_suffix_length),
        feature_token("next", F.left("_rest", F.lit(2))),
        feature_token("fit", match_length, has_typo, head_suffix_length),
        feature_token(
            "ends",
            head_suffix_length,
            branch_suffix_length,
            F.contains(branch_col, F.lit("-")),
        ),
    )
    return aligned_df.select(*pairs_df.columns, tokens.alias("tokens"))


def _common_prefix_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = F.zip_with(F.split(left, ""), F.split(right, ""), F.equal_null)
    first_mismatch = F.array_position(F.array_append(char_matches, False), False).cast(
        "int"
    )
    return F.least(first_mismatch - 1, F.length(left))
