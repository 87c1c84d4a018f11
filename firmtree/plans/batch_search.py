"""Search for a table of keywords in one batch, with the same results as individual searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.patterns import keyword_pattern
from firmtree.operators.joins import skew_join, join_many_to_many
from firmtree.operators.ranking import number_rows, number_within_groups, top_k
from firmtree.operators.substring_join import substring_join
from firmtree.plans.chain import (
    CHAIN_COLUMNS,
    directory_order,
    footprint_order,
    filter_mapped,
)
from firmtree.plans.search import DEFAULT_CAP, SEARCHED_COLUMNS, count_footprint
from firmtree.scratch import materialize


def with_pattern(searches: DataFrame) -> DataFrame:
    """Add the search ``pattern`` derived from each row's ``keyword``."""
    return searches.withColumn("pattern", keyword_pattern("keyword"))


def distinct_keywords(searches: DataFrame) -> DataFrame:
    """Return each distinct ``keyword`` with its ``pattern``."""
    return with_pattern(searches.select("keyword").distinct())


class BatchSearch:
    """Batch keyword search over the output of ``count_copies``, which is prepared once for reuse.

    Each distinct row is identified by ``place``, its position in directory order. Matches are
    ranked and capped as (pattern, place) pairs before the remaining columns are joined back.
    Each pattern is evaluated once, even if keywords are duplicated or differ only in padding.
    """

    def __init__(self, chain_counts: DataFrame, cap: int = DEFAULT_CAP):
        self._chain = number_rows(chain_counts, directory_order()).withColumnRenamed(
            "row_no", "place"
        )
        self._cap = cap

    def hits(self, searches: DataFrame) -> DataFrame:
        """Return the numbered hits for each distinct ``keyword``."""
        keywords = materialize(distinct_keywords(searches))
        hits = skew_join(
            self._hits(keywords).drop("group_name"), keywords, ["pattern"], "inner"
        )
        row_no = F.explode(F.sequence("first_hit", "last_hit")).alias("row_no")
        return skew_join(hits, self._chain, ["place"]).select(
            "keyword", row_no, *CHAIN_COLUMNS
        )

    def groups(self, searches: DataFrame) -> DataFrame:
        """Return the distinct parent groups in each distinct ``keyword``'s hits."""
        keywords = materialize(distinct_keywords(searches))
        hit_groups = (
            filter_mapped(self._hits(keywords))
            .select("pattern", "group_name")
            .distinct()
        )
        return skew_join(hit_groups, keywords, ["pattern"], "inner").select(
            "keyword", "group_name"
        )

    def footprints(self, searches: DataFrame) -> DataFrame:
        """Return the numbered footprint of the groups in each distinct ``keyword``'s hits.

        Head offices are numbered once per group. Each keyword has at most ``cap`` groups, whose row
        numbers are offset by the preceding head office count, so the large result is never sorted.
        """
        heads = number_within_groups(
            count_footprint(self._chain), ["group_name"], footprint_order()
        )
        running_total = F.sum("count").over(
            Window.partitionBy("keyword").orderBy("group_name")
        )
        group_offsets = materialize(
            skew_join(
                self.groups(searches),
                heads.groupBy("group_name").count(),
                ["group_name"],
            )
            .withColumn("shift", running_total - F.col("count"))
            .drop("count")
        )
        row_no = (F.col("shift") + F.col("row_no")).alias("row_no")
        return join_many_to_many(group_offsets, heads, ["group_name"]).select(
            "keyword", "group_name", "head_name", "branch_count", row_no
        )

    def match_counts(self, keywords: DataFrame) -> DataFrame:
        """Add counts of matches and of groups excluded by the cap to each distinct ``keyword``."""
        queries = materialize(with_pattern(keywords))
        matches = materialize(self._matches(queries))
        total_counts = matches.groupBy("pattern").agg(
            F.sum("copies").alias("match_count"),
            F.count_distinct("group_name").alias("groups"),
        )
        capped_counts = self._capped(matches).groupBy("pattern")
        capped_counts = capped_counts.agg(
            F.count_distinct("group_name").alias("groups_shown")
        )
        keyword_counts = skew_join(
            queries, total_counts.join(capped_counts, "pattern"), ["pattern"]
        )
        return keyword_counts.fillna(
            0, ["match_count", "groups", "groups_shown"]
        ).select(
            *keywords.columns,
            "match_count",
            F.least("match_count", F.lit(self._cap)).alias("hit_count"),
            "groups_shown",
            (F.col("groups") - F.col("groups_shown")).alias("groups_hidden"),
        )

    def summaries(self, searches: DataFrame) -> DataFrame:
        """Add result counts and the first hit's group to each search."""
        keywords = materialize(distinct_keywords(searches))
        hit_ranges = (
            self._hits(keywords)
            .groupBy("pattern", "group_name")
            .agg(
                F.min("first_hit").alias("first_hit"),
                F.max("last_hit").alias("last_hit"),
            )
        )
        sizes = (
            filter_mapped(self._chain)
            .groupBy("group_name")
            .agg(F.sum("copies").alias("size"))
        )
        pattern_stats = (
            skew_join(hit_ranges, sizes, ["group_name"])
            .groupBy("pattern")
            .agg(
                F.max("last_hit").alias("hit_count"),
                F.count("group_name").alias("group_count"),
                total("size").alias("footprint_branches"),
                F.min_by("group_name", "first_hit").alias("first_group"),
            )
        )
        keyword_stats = skew_join(keywords, pattern_stats, ["pattern"], "inner").drop(
            "pattern"
        )
        search_stats = skew_join(searches, keyword_stats, ["keyword"])
        return search_stats.fillna(
            0, ["hit_count", "group_count", "footprint_branches"]
        )

    def _hits(self, keywords: DataFrame) -> DataFrame:
        return self._capped(self._matches(keywords))

    def _matches(self, keywords: DataFrame) -> DataFrame:
        # Repartition to avoid skew: directory order puts a popular head office in just a few tasks.
        names = self._chain.select("place", "copies", *SEARCHED_COLUMNS).repartition(
            "place"
        )
        matches = substring_join(names, SEARCHED_COLUMNS, keywords)
        return matches.select("pattern", "place", "copies", "group_name")

    def _capped(self, matches: DataFrame) -> DataFrame:
        """Cap the matches, numbering each row's copies from ``first_hit`` to ``last_hit``."""
        running_total = F.sum("copies").over(
            Window.partitionBy("pattern").orderBy("place")
        )
        first_hit = running_total - F.col("copies") + 1
        last_hit = F.least(running_total, F.lit(self._cap))
        return (
            top_k(matches, ["pattern"], ["place"], self._cap)
            .withColumns({"first_hit": first_hit, "last_hit": last_hit})
            .filter(F.col("first_hit") <= self._cap)
            .drop("copies", "row_no")
        )
