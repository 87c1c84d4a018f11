"""Keyword search queries, for individual keywords or the whole search log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmtree.concurrency import run_concurrently
from firmtree.jobs.search import search
from firmtree.jobs.search_index import SearchIndex
from firmtree.operators.ranking import number_rows
from firmtree.plans import search_log
from firmtree.plans.batch_search import BatchSearch, distinct_keywords
from firmtree.plans.chain import (
    CHAIN_COLUMNS,
    count_links,
    directory_order,
    footprint_order,
)
from firmtree.plans.search import (
    build_autocomplete,
    filter_by_keywords,
    matches_keyword,
    search_branches,
    combine_results,
    filter_by_hit_groups,
)
from firmtree.queries.dataset import Dataset
from firmtree.scratch import materialize
from firmtree.sources.tables import read_table

# Default keywords: a large firm, a place that also names a firm, and "financial holding".
FIRM = "嵐嶼"
PLACE = "霧汀"
HOLDING = "金控"

# Default keywords covering wildcards, padding, case, backslashes and blanks.
SYNTAX_EXAMPLES = (PLACE, " 嵐_-霧 ", "Group%待核", "group", "\\二", " ", "")


def search_hierarchy(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = (FIRM, PLACE, HOLDING)
) -> DataFrame:
    """Search the published chain and return each keyword's hits and their groups' footprint."""
    warehouse = Dataset(spark, data_dir).publish()
    searches = [
        partial(search, warehouse, keyword) for keyword in dict.fromkeys(keywords)
    ]
    return combine_results(run_concurrently(spark, searches))


def keyword_filter(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = SYNTAX_EXAMPLES
) -> DataFrame:
    """Return all chain rows that match each keyword, with no result limit."""
    return filter_by_keywords(Dataset(spark, data_dir).chain, keywords)


def search_top_k(
    spark: SparkSession, data_dir: str, keyword: str = HOLDING
) -> DataFrame:
    """Return a keyword's first 500 matches in directory order."""
    dataset = Dataset(spark, data_dir)
    resolved = materialize(
        dataset.resolved.select("code", "name", "head_name", "address")
    )
    hits = search_branches(
        resolved, count_links(resolved, dataset.mapping), keyword
    ).hits
    return number_rows(hits, directory_order()).select("row_no", *CHAIN_COLUMNS)


def footprint_sort(
    spark: SparkSession, data_dir: str, keyword: str = HOLDING
) -> DataFrame:
    """Return a keyword's footprint ordered by group, with the largest head office first."""
    result = search(Dataset(spark, data_dir).publish(), keyword)
    return number_rows(result.footprint, footprint_order())


def group_semi_join(
    spark: SparkSession, data_dir: str, keyword: str = PLACE
) -> DataFrame:
    """Return every branch that shares a parent group with one of the keyword's hits."""
    warehouse = Dataset(spark, data_dir).publish()
    related = filter_by_hit_groups(warehouse.view(), search(warehouse, keyword))
    return related.withColumn("is_match", matches_keyword(keyword))


def name_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest head offices or groups as suggestions for each prefix."""
    return build_autocomplete(Dataset(spark, data_dir).chain_counts)


def search_index_build(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the chain, build the search index, and return its stored entries."""
    return SearchIndex.refresh(Dataset(spark, data_dir, folder).publish()).entries()


def indexed_search(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = (FIRM, PLACE, HOLDING)
) -> DataFrame:
    """Publish and index the chain, then look up keywords in the index instead of scanning."""
    index = SearchIndex.refresh(Dataset(spark, data_dir).publish())
    return combine_results(
        [index.search(keyword) for keyword in dict.fromkeys(keywords)]
    )


def keyword_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search pattern for each logged keyword."""
    return distinct_keywords(read_table(spark, data_dir, "search_log"))


def batch_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 matching branches for each logged keyword."""
    dataset = Dataset(spark, data_dir)
    return BatchSearch(dataset.counted_chain).hits(dataset["search_log"])


def batch_search_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footprint of the groups in each logged keyword's hits."""
    dataset = Dataset(spark, data_dir)
    return BatchSearch(dataset.counted_chain).footprints(dataset["search_log"])


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parent groups for each logged keyword."""
    dataset = Dataset(spark, data_dir)
    return BatchSearch(dataset.counted_chain).groups(dataset["search_log"])


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged keyword's matching rows and the groups excluded by the result limit."""
    dataset = Dataset(spark, data_dir)
    keywords = search_log.count_keywords(dataset["search_log"])
    return BatchSearch(dataset.counted_chain).match_counts(keywords)


def branch_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the head office and group for each search that matches a full branch name."""
    dataset = Dataset(spark, data_dir)
    return search_log.look_up_branches(dataset["search_log"], dataset.counted_names)


def zero_hit_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords with no hits and what relaxed matching would find for them."""
    dataset = Dataset(spark, data_dir)
    return search_log.explain_zero_hit_keywords(
        dataset["search_log"], dataset.counted_names
    )


def keyword_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive did-you-mean suggestions from the keywords visitors enter after a failed search."""
    dataset = Dataset(spark, data_dir)
    return search_log.find_corrections(dataset["search_log"], dataset.counted_names)


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keywords are frequent enough to justify precomputing their results."""
    return search_log.find_frequent_keywords(read_table(spark, data_dir, "search_log"))
