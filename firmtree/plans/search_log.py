"""Search log analytics that measure how well the chain answers visitors' searches.

The log may deliver a search more than once. Duplicates are identical, so ``distinct`` removes them,
and does so before the shuffle when one search is heavily duplicated.

``names`` is the chain's three name columns with their ``copies``, from ``count_copies``.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName
from firmtree.functions.dates import MICROS_PER_SECOND, micros_between
from firmtree.functions.text import strip, text_key
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_rows
from firmtree.operators.substring_join import substring_join
from firmtree.plans.batch_search import distinct_keywords, with_pattern
from firmtree.plans.search import SEARCHED_COLUMNS
from firmtree.scratch import materialize


def count_keywords(log: DataFrame) -> DataFrame:
    """Count the distinct searches for each raw, non-empty ``keyword``."""
    searches = (
        log.filter(F.col("keyword") != "").select("search_id", "keyword").distinct()
    )
    return searches.groupBy("keyword").agg(F.count("*").alias("searches"))


def with_stripped_keyword(log: DataFrame) -> DataFrame:
    """Strip whitespace from ``keyword`` and drop rows where the result is null or empty."""
    return log.withColumn("keyword", strip("keyword")).filter(F.col("keyword") != "")


def look_up_branches(log: DataFrame, names: DataFrame) -> DataFrame:
    """Look up the head office and group for searches equal to a branch name after normalization."""
    owners = (
        names.withColumn("key", text_key("branch_name"))
        .filter(F.col("key") != "")
        .groupBy("key", "head_name", "group_name")
        .agg(F.sum("copies").alias("branch_count"))
    )
    searches = log.select("search_id", text_key(strip("keyword")).alias("key"))
    return skew_join(searches, owners, ["key"], "inner").drop("key").distinct()


def explain_zero_hit_keywords(log: DataFrame, names: DataFrame) -> DataFrame:
    """Return zero-hit keywords and their matches when spaces, variants and case are ignored."""
    names = materialize(names)
    keywords = materialize(with_pattern(count_keywords(log)))
    misses = skew_join(
        keywords, _get_matched_patterns(keywords, names), ["pattern"], "left_anti"
    )
    misses = materialize(
        misses.withColumn("pattern", _case_insensitive_key(strip("keyword")))
    )
    normalized_names = names.select(
        F.col("head_name").alias("head"),
        "copies",
        *(_case_insensitive_key(column).alias(column) for column in SEARCHED_COLUMNS),
    )
    patterns = misses.filter(F.col("pattern") != "")
    sort_key = F.when(F.col("head").isNotNull(), F.struct(-F.col("count"), "head"))
    loose_matches = (
        substring_join(normalized_names, SEARCHED_COLUMNS, patterns, wildcards=False)
        .groupBy("pattern", "head")
        .agg(F.sum("copies").alias("count"))
        .groupBy("pattern")
        .agg(
            F.sum("count").alias("loose_matches"),
            F.min(sort_key)["head"].alias("likely_head"),
        )
    )
    return (
        skew_join(misses, loose_matches, ["pattern"])
        .drop("pattern")
        .fillna({"loose_matches": 0})
    )


def find_corrections(
    log: DataFrame, names: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Count keyword pairs where a visitor's zero-hit search directly precedes a successful one."""
    searches = log.filter(F.col("visitor_id").isNotNull() & (F.col("keyword") != ""))
    keywords = materialize(distinct_keywords(searches))
    matched_patterns = _get_matched_patterns(keywords, names)
    matched = skew_join(keywords, matched_patterns, ["pattern"], "left_semi").select(
        "keyword"
    )
    flagged = skew_join(
        searches, matched.withColumn("found", F.lit(True)), ["keyword"]
    ).distinct()
    # Global row numbering spreads a bot's searches across tasks; a per-visitor window would skew.
    numbered = number_rows(flagged, ["visitor_id", "searched_at", "search_id"])
    next_searches = numbered.filter("found").select(
        "visitor_id",
        (F.col("row_no") - 1).alias("row_no"),
        F.col("searched_at").alias("next_at"),
        F.col("keyword").alias("next_keyword"),
    )
    return (
        skew_join(
            numbered.filter(F.col("found").isNull()),
            next_searches,
            ["row_no", "visitor_id"],
            "inner",
        )
        .filter(
            micros_between("searched_at", "next_at")
            <= within_seconds * MICROS_PER_SECOND
        )
        .groupBy(F.col("keyword").alias("failed_keyword"), "next_keyword")
        .agg(
            F.count("*").alias("corrections"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
    )


def find_frequent_keywords(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all stripped keywords with at least ``min_share`` of searches, none below half that.

    Uses a fixed-size frequent-items sketch instead of an exact count per keyword. Its error is at
    most ``3.5 / max_tracked`` of all searches, well within the margin on both sides of the cutoff.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    searches = with_stripped_keyword(log).select("search_id", "keyword").distinct()
    top_keywords = F.call_function(
        "approx_top_k", F.col("keyword"), F.lit(k), F.lit(max_tracked)
    )
    return (
        searches.agg(top_keywords.alias("top"), F.count("*").alias("searches"))
        .select(F.inline("top"), "searches")
        .filter(F.col("count") >= F.col("searches") * min_share * 0.75)
        .select(F.col("item").alias("keyword"), F.col("count").alias("search_estimate"))
    )


def _get_matched_patterns(keywords: DataFrame, names: DataFrame) -> DataFrame:
    return (
        substring_join(names, SEARCHED_COLUMNS, keywords).select("pattern").distinct()
    )


def _case_insensitive_key(text: ColumnOrName) -> Column:
    return F.translate(text_key(text), string.ascii_uppercase, string.ascii_lowercase)
