"""Keyword search over the chain: the matching branches, and the footprint of their groups."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import isin_bulk, total
from firmtree.functions.patterns import (
    keyword_pattern,
    matches_any_column,
    pattern_regex,
)
from firmtree.functions.text import text_key
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_within_groups, explode_copies, top_k
from firmtree.operators.stack import union_by_name
from firmtree.plans.chain import (
    CHAIN_COLUMNS,
    FOOTPRINT_COLUMNS,
    directory_order,
    footprint_order,
    filter_mapped,
)

SEARCHED_COLUMNS = ("branch_name", "head_name", "group_name")
DEFAULT_CAP = 500

# Results up to this many rows are treated as one display page and collected to the driver.
LONGEST_PAGE = 10_000


@dataclass(frozen=True)
class SearchResult:
    """The ``hits`` in directory order, and branch counts per head office for the hits' groups."""

    keyword: str | None
    hits: DataFrame
    hit_count: int
    footprint: DataFrame


def matches_keyword(
    keyword: str | None, columns: Sequence[str] = SEARCHED_COLUMNS
) -> Column:
    """Return a predicate that is true when any of ``columns`` contains ``keyword``.

    The keyword is passed as a literal and is never parsed as SQL.
    """
    pattern = keyword_pattern(F.lit(keyword).cast("string"))
    return matches_any_column(columns, pattern, pattern_regex(pattern))


def filter_by_keywords(chain: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Match a short list of ``keywords`` in one scan, tagging each match with its ``keyword``."""
    matched = F.array(
        *(F.when(matches_keyword(keyword), keyword) for keyword in keywords)
    )
    tagged = chain.select(F.explode(matched).alias("keyword"), *CHAIN_COLUMNS)
    return tagged.dropna(subset="keyword")


def fits_in_page(limit: int | None) -> bool:
    """Return whether ``limit`` rows are few enough to hold in memory."""
    return limit is not None and limit <= LONGEST_PAGE


def search_branches(
    resolved: DataFrame,
    links: DataFrame,
    keyword: str | None,
    limit: int | None = DEFAULT_CAP,
) -> SearchResult:
    """Search resolved branches for one keyword, using ``links`` from ``count_links``.

    The full chain is never built: the limit is applied before branches are joined to groups, and
    duplicate mapping rows are represented as one link with a ``copies`` count. The footprint covers
    only the groups in the limited hits, but counts all of their branches.
    """
    name_match = matches_keyword(keyword, ["branch_name", "head_name"])
    group_match = matches_keyword(keyword, ["group_name"])
    top_branches = _get_top_matching_branches(
        resolved, name_match, links.filter(group_match).select("head_name"), limit
    )
    joined = skew_join(links, top_branches, ["head_name"], "inner", nulls_equal=True)
    matches = joined.filter(name_match | group_match)
    if limit is not None:
        matches = matches.orderBy(*directory_order()).limit(limit)
        if fits_in_page(limit):
            return build_result_from_page(keyword, matches.toArrow(), limit, links)
        matches = _cap_copies(matches, limit)
    groups = filter_mapped(matches).select("group_name").distinct()
    footprint = skew_join(links, groups, ["group_name"], "left_semi").select(
        *FOOTPRINT_COLUMNS
    )
    return SearchResult(
        keyword,
        explode_copies(matches).select(*CHAIN_COLUMNS).orderBy(*directory_order()),
        matches.agg(total("copies")).first()[0],
        footprint.orderBy(*footprint_order()),
    )


def build_result_from_page(
    keyword: str | None, page: pa.Table, limit: int, counts: DataFrame
) -> SearchResult:
    """Build a result from the first ``limit`` rows of a sorted ``page``, expanded by ``copies``."""
    capped_copies = np.diff(
        page["copies"].to_numpy().cumsum().clip(max=limit), prepend=0
    )
    hits = page.take(np.repeat(np.arange(page.num_rows), capped_copies)).select(
        CHAIN_COLUMNS
    )
    in_groups = isin_bulk(
        "group_name", hits["group_name"].unique().drop_null().to_pylist()
    )
    footprint = (
        counts.filter(in_groups).select(*FOOTPRINT_COLUMNS).orderBy(*footprint_order())
    )
    if (collected := _collect_page(footprint)) is not None:
        footprint = counts.sparkSession.createDataFrame(collected)
    return SearchResult(
        keyword, counts.sparkSession.createDataFrame(hits), len(hits), footprint
    )


def filter_by_hit_groups(df: DataFrame, result: SearchResult) -> DataFrame:
    """Return the rows of ``df`` whose parent group appears in the search hits."""
    groups = filter_mapped(result.hits).select("group_name")
    groups = (
        F.broadcast(groups) if fits_in_page(result.hit_count) else groups.distinct()
    )
    return skew_join(filter_mapped(df), groups, ["group_name"], "left_semi")


def _get_top_matching_branches(
    resolved: DataFrame, name_match: Column, firms: DataFrame, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` matching branches, the only ones that can produce the top hits.

    ``firms`` holds the heads that match by group name. It is usually small enough to collect and
    apply as a filter instead of a join.
    """
    branches = resolved.selectExpr(
        "head_name", "code AS branch_code", "name AS branch_name", "address"
    )
    if (collected := _collect_page(firms.orderBy("head_name"))) is not None:
        group_match = isin_bulk("head_name", collected["head_name"].to_pylist())
    else:
        flags = firms.distinct().withColumn("by_group", F.lit(True))
        branches = skew_join(branches, flags, ["head_name"])
        group_match = F.col("by_group")
    matches = branches.filter(name_match | group_match).drop("by_group")
    if limit is None:
        return matches
    top_branches = matches.orderBy(*map(F.asc_nulls_last, matches.columns)).limit(limit)
    return F.broadcast(top_branches) if fits_in_page(limit) else top_branches


def _collect_page(sorted_df: DataFrame) -> pa.Table | None:
    """Collect ``sorted_df`` in one job without a shuffle, or return None if it exceeds a page."""
    page = sorted_df.limit(LONGEST_PAGE + 1).toArrow()
    return page if len(page) <= LONGEST_PAGE else None


def _cap_copies(df: DataFrame, limit: int) -> DataFrame:
    """Cap the running total of ``copies`` at ``limit``. Expects at most ``limit`` input rows."""
    window = Window.orderBy(*directory_order()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining = limit - F.sum("copies").over(window) + F.col("copies")
    return df.withColumn("copies", F.least("copies", remaining)).filter(
        F.col("copies") > 0
    )


def count_footprint(counted_chain: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_copies`` into branch counts per group and head office."""
    grouped = filter_mapped(counted_chain).groupBy("group_name", "head_name")
    return grouped.agg(F.sum("copies").alias("branch_count"))


def combine_results(results: Sequence[SearchResult]) -> DataFrame:
    """Union search results, with numbered ``hit`` and ``footprint`` sections per keyword."""
    sections = union_by_name(
        df.withColumns({"keyword": F.lit(result.keyword), "section": F.lit(section)})
        for result in results
        for section, df in (("hit", result.hits), ("footprint", result.footprint))
    )
    footprint_group = F.when(F.col("section") == "footprint", F.col("group_name"))
    order = [footprint_group, F.desc("branch_count"), *directory_order()]
    return number_within_groups(sections, ["keyword", "section"], order).select(
        "keyword", "section", "row_no", *CHAIN_COLUMNS, "branch_count"
    )


def build_autocomplete(
    counts: DataFrame, max_prefix_length: int = 4, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` head and group names by branch count for each prefix.

    ``counts`` is the output of ``count_chain``. Prefixes are taken from match keys, so spaces and
    variant characters in a name do not prevent a match.
    """
    name_structs = [
        F.struct(F.col(f"{kind}_name").alias("name"), F.lit(kind).alias("kind"))
        for kind in ("head", "group")
    ]
    prefixes = (
        counts.select(F.inline(F.array(*name_structs)), "branch_count")
        .dropna(subset="name")
        .groupBy("name", "kind")
        .agg(F.sum("branch_count").alias("branch_count"))
        .withColumn("key", text_key("name"))
        .withColumn("typed", F.explode(F.sequence(F.lit(1), F.lit(max_prefix_length))))
        .filter(F.col("typed") <= F.length("key"))
        .select(
            F.left("key", "typed").alias("beginning"), "name", "kind", "branch_count"
        )
    )
    suggestions = top_k(
        prefixes, ["beginning"], [F.desc("branch_count"), "name", "kind"], limit
    )
    return suggestions.select("beginning", "row_no", "name", "kind", "branch_count")
