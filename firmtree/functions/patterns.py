"""Wildcard matching: ``%`` matches zero or more characters, ``_`` matches one, the rest is literal."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName, as_column
from firmtree.functions.text import strip

WILDCARDS = "%_"


def keyword_pattern(keyword: ColumnOrName) -> Column:
    """Normalize a raw keyword to a pattern that can match anywhere in a name.

    Keywords that differ only in surrounding whitespace or redundant ``%`` wildcards share a pattern
    and are evaluated once. A null or empty keyword yields a null pattern and matches nothing; a
    whitespace-only keyword yields the empty pattern and matches every name.
    """
    pattern = F.btrim(F.regexp_replace(strip(keyword), "%+", "%"), F.lit("%"))
    only_wildcards = pattern.rlike(rf"\A[{WILDCARDS}]*\z")
    normalized = F.when(
        only_wildcards, F.replace(pattern, F.lit("%"), F.lit(""))
    ).otherwise(pattern)
    return F.when(as_column(keyword) != "", normalized)


def pattern_regex(pattern: ColumnOrName) -> Column:
    """Convert a wildcard pattern to a regex, or return null if it has no wildcards.

    Each segment between ``%`` wildcards is an atomic group that matches its first occurrence. This
    misses no matches and, unlike ``LIKE``, avoids catastrophic backtracking, so a keyword with many
    wildcards cannot stall a task.
    """
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = F.replace(
        F.replace(escaped, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    regex = F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))
    return F.when(as_column(pattern).rlike(f"[{WILDCARDS}]"), regex)


def texts_to_search(columns: Sequence[str]) -> Column:
    """Build an array of ``columns``, nulling any value that is a substring of the previous one."""
    remaining_columns = [
        F.when(F.contains(previous, current), None).otherwise(F.col(current))
        for previous, current in pairwise(columns)
    ]
    return F.array(columns[0], *remaining_columns)


def matches_any_column(
    columns: Sequence[str], pattern: ColumnOrName, regex: ColumnOrName
) -> Column:
    """Return whether any of ``columns`` contains ``pattern``, given its ``pattern_regex``.

    The result is never null: a null value or pattern does not match.
    """
    is_literal = F.isnull(regex)
    conditions = (
        F.when(is_literal, F.contains(column, pattern)).otherwise(
            F.regexp_like(column, regex)
        )
        for column in columns
    )
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))
