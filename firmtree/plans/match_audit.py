"""Audit missing or ambiguous matches from branch to head office, and suggest fixes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.text import branch_key, stem, text_key
from firmtree.operators.edit_join import top_edit_matches
from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.operators.prefix_join import PrefixLookup, PrefixTable
from firmtree.operators.ranking import number_rows
from firmtree.plans.resolution import (
    HeadResolver,
    count_branches_per_head,
    head_priority,
)
from firmtree.scratch import materialize


def list_unmatched_stems(resolved: DataFrame) -> DataFrame:
    """Count unmatched branches by stem (the likely firm name), ranked by descending count."""
    by_stem = _get_unmatched_branches(resolved).groupBy("stem")
    stem_counts = by_stem.agg(
        F.count("*").alias("branch_count"), F.min("name").alias("example_name")
    )
    return number_rows(stem_counts, [F.desc("branch_count"), "stem"])


def audit_aliases(
    aliases: DataFrame, resolved: DataFrame, heads: DataFrame
) -> DataFrame:
    """Report per alias: branches matched and resolved, what shadows it, and if its head exists."""
    normalized_aliases = materialize(aliases.withColumn("prefix", text_key("prefix")))
    resolution_counts = materialize(resolved.groupBy("match_key", "alias_id").count())
    lookup = PrefixLookup(
        normalized_aliases.select("prefix", F.col("alias_id").alias("entry"))
    )
    match_counts = (
        lookup.all_matches(resolution_counts, "match_key")
        .groupBy(F.col("prefix").alias("key"))
        .agg(F.sum("count").alias("match_count"))
    )
    win_counts = resolution_counts.groupBy("alias_id").agg(
        F.sum("count").alias("win_count")
    )
    audited = lookup.best_match(
        normalized_aliases.withColumnRenamed("prefix", "key"), "key"
    )
    audited = skew_join(
        skew_join(audited, match_counts, ["key"]), win_counts, ["alias_id"]
    )
    shadowed_by = F.nullif("entry", "alias_id").alias("shadowed_by")
    return (
        _with_target_listed(audited, heads)
        .fillna(0, ["match_count", "win_count"])
        .select("alias_id", "match_count", "win_count", shadowed_by, "target_listed")
    )


def list_ambiguous_matches(branches: DataFrame, heads: DataFrame) -> DataFrame:
    """Return the branches that match multiple heads, with all candidates ranked by priority.

    A candidate is ``overruled`` if it matches a longer prefix than the top-ranked one. This happens
    when spaces or entities inflate the length of the top-ranked name.
    """
    names = heads.groupBy("name").agg(F.min("record_id").alias("first_listed"))
    candidates = PrefixTable(names.withColumn("prefix", text_key("name"))).all_matches(
        branches.select("record_id", branch_key("name").alias("match_key")), "match_key"
    )
    branch_window = Window.partitionBy("record_id")
    priority_window = branch_window.orderBy(head_priority(["first_listed"]))
    key_length = F.length("prefix").cast("long")
    return (
        candidates.select(
            "record_id",
            F.row_number().over(priority_window).cast("long").alias("priority"),
            F.col("name").alias("head_name"),
            key_length.alias("key_length"),
            (key_length > F.first(key_length).over(priority_window)).alias("overruled"),
            F.count("*").over(branch_window).alias("candidates"),
        )
        .filter(F.col("candidates") > 1)
        .drop("candidates")
    )


def list_nested_names(heads: DataFrame) -> DataFrame:
    """Pair head names where one key is a ``prefix`` of the other or equals it (``same_key``)."""
    prefix_table = PrefixTable(_get_name_keys(heads).toDF("short_name", "prefix"))
    pairs = prefix_table.all_matches(prefix_table.rows.toDF("long_name", "key"), "key")
    is_same_key = F.col("key") == F.col("prefix")
    relation = F.when(is_same_key, "same_key").otherwise("prefix").alias("relation")
    is_canonical_pair = ~is_same_key | (F.col("short_name") < F.col("long_name"))
    return pairs.filter(is_canonical_pair).select("short_name", "long_name", relation)


def list_heads_without_branches(heads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return heads with no resolved branches, counting matches that resolved to another head."""
    resolution_counts = materialize(
        resolved.groupBy("match_key", F.col("head_name").alias("name")).count()
    )
    unused_heads = skew_join(
        heads, resolution_counts.select("name").distinct(), ["name"], "left_anti"
    )
    keyed_heads = materialize(
        unused_heads.select(
            "record_id", "code", "name", text_key("name").alias("prefix")
        )
    )
    lost_counts = (
        PrefixTable(keyed_heads.select("prefix").distinct())
        .all_matches(resolution_counts, "match_key")
        .groupBy("prefix")
        .agg(F.sum("count").alias("lost_branches"))
    )
    return (
        skew_join(keyed_heads, lost_counts, ["prefix"])
        .drop("prefix")
        .fillna({"lost_branches": 0})
    )


def suggest_heads(
    resolved: DataFrame, heads: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Suggest heads whose key is one edit from each unmatched stem, ranked by branch count."""
    resolutions = materialize(resolved.select("match_key", "head_name"))
    branch_counts = count_branches_per_head(resolutions).withColumnRenamed(
        "branch_count", "head_branches"
    )
    candidates = skew_join(
        _get_name_keys(heads).toDF("head_name", "key"), branch_counts, ["head_name"]
    )
    top_matches = top_edit_matches(
        _get_unmatched_branches(resolutions).select("stem").distinct(),
        "stem",
        candidates.fillna({"head_branches": 0}),
        "key",
        order=[F.desc("head_branches"), "head_name"],
        k=max_suggestions,
    )
    return top_matches.select("stem", "row_no", "head_name", "head_branches")


def mine_aliases(resolved: DataFrame, history: DataFrame) -> DataFrame:
    """Propose aliases from the head that each currently unmatched branch code last resolved to."""
    unmatched = materialize(
        _get_unmatched_branches(resolved)
        .groupBy("code", "stem", F.col("snapshot_date").alias("today"))
        .count()
    )
    recency_key = F.struct(
        "snapshot_date", (-F.col("record_id")).alias("earliness"), "head_name"
    )
    last_matches = (
        skew_join(
            history, unmatched.select("code", "today").distinct(), ["code"], "inner"
        )
        .filter(
            F.col("head_name").isNotNull() & (F.col("snapshot_date") < F.col("today"))
        )
        .groupBy("code", "today")
        .agg(F.max(recency_key).alias("last"))
    )
    proposals = materialize(
        skew_join(unmatched, last_matches, ["code", "today"], "inner")
        .groupBy("stem", "last.head_name")
        .agg(F.sum("count"), F.max("last.snapshot_date"))
        .toDF("stem", "former_head", "branch_count", "last_matched")
    )
    return with_group_aggregates(
        proposals, ["stem"], of_stem=F.sum("branch_count")
    ).select(
        *proposals.columns, (F.col("branch_count") / F.col("of_stem")).alias("share")
    )


def evaluate_alias_proposals(
    resolved: DataFrame, proposals: DataFrame, heads: DataFrame
) -> DataFrame:
    """Simulate adding the ``mine_aliases`` proposals with a majority share, longest stem first.

    An alias matches every name with its prefix, not only its own stem. ``gained`` counts all the
    branches it would resolve; ``other_stems`` counts those with another stem, which need review.
    """
    aliases = proposals.filter(F.col("share") > 0.5).select(
        F.col("stem").alias("prefix"),
        F.struct(-F.length("stem"), "stem", "former_head").alias("entry"),
    )
    match_counts = (
        PrefixLookup(aliases)
        .best_match(_get_unmatched_branches(resolved), "match_key")
        .dropna(subset="entry")
        .groupBy(
            F.col("entry.stem").alias("prefix"),
            F.col("entry.former_head").alias("head_name"),
        )
        .agg(
            F.count("*").alias("gained"),
            F.count_if(F.col("stem") != F.col("entry.stem")).alias("other_stems"),
        )
    )
    return _with_target_listed(match_counts, heads)


def score_against_reviews(reviews: DataFrame, resolver: HeadResolver) -> DataFrame:
    """Compute the confusion matrix and accuracy against manual reviews, per match method."""
    labeled = reviews.dropna(subset="is_match")
    pairs = labeled.groupBy(
        "branch_name", F.col("head_name").alias("proposed"), "is_match"
    ).count()
    is_accepted = F.coalesce(F.col("head_name") == F.col("proposed"), F.lit(False))
    is_match = F.col("is_match")
    return (
        resolver.resolve_names(pairs, "branch_name")
        .groupBy("matched_by")
        .agg(
            total("count", is_accepted & is_match).alias("true_accepts"),
            total("count", is_accepted & ~is_match).alias("false_accepts"),
            total("count", ~is_accepted & is_match).alias("false_rejects"),
            total("count", ~is_accepted & ~is_match).alias("true_rejects"),
            (total("count", is_accepted == is_match) / F.sum("count")).alias(
                "accuracy"
            ),
        )
    )


def _get_unmatched_branches(resolved: DataFrame) -> DataFrame:
    unmatched = resolved.filter(F.col("head_name").isNull())
    return unmatched.withColumn("stem", stem("match_key")).filter(F.col("stem") != "")


def _with_target_listed(aliases: DataFrame, heads: DataFrame) -> DataFrame:
    listed_heads = heads.select(
        F.col("name").alias("head_name"), F.lit(True).alias("target_listed")
    )
    return skew_join(aliases, listed_heads.distinct(), ["head_name"]).fillna(
        {"target_listed": False}
    )


def _get_name_keys(heads: DataFrame) -> DataFrame:
    names = heads.select("name").distinct()
    return names.withColumn("key", text_key("name")).filter(F.col("key") != "")
