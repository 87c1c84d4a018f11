"""Audit the manual mapping from head office to parent group. Mappings must already be trimmed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.functions.text import text_key
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_rows
from firmtree.plans.resolution import count_branches_per_head
from firmtree.scratch import materialize

# Substring that marks a group label as pending verification.
UNVERIFIED_MARK = "待核"


def get_valid_links(mapping: DataFrame) -> DataFrame:
    """Return ``firm`` and ``group_name`` for the mapping rows where neither is null or empty."""
    is_populated = (F.col("firm") != "") & (F.col("group_name") != "")
    return mapping.filter(is_populated).select("firm", "group_name")


def with_verification_status(heads: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the ``verified_group`` for each ``head_name``, or the ``reason`` it has none.

    The reasons are unmapped, conflict (multiple groups) and unverified.
    """
    group_bounds = (
        mapping.filter(F.col("group_name") != "")
        .groupBy(F.col("firm").alias("head_name"))
        .agg(F.min("group_name").alias("least"), F.max("group_name").alias("greatest"))
    )
    reason = (
        F.when(F.col("least").isNull(), "unmapped")
        .when(F.col("least") != F.col("greatest"), "conflict")
        .when(F.col("least").contains(UNVERIFIED_MARK), "unverified")
    )
    return skew_join(heads, group_bounds, ["head_name"]).select(
        *heads.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("least")).alias("verified_group"),
    )


def build_mapping_worklist(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rank the heads without a verified group by descending branch count."""
    flagged_heads = with_verification_status(
        count_branches_per_head(resolved), mapping
    ).dropna(subset="reason")
    worklist = flagged_heads.select("head_name", "reason", "branch_count")
    return number_rows(worklist, [F.desc("branch_count"), "head_name"])


def audit_mapping(
    mapping: DataFrame, heads: DataFrame, head_archive: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Classify what each mapped firm name refers to; only exact head names join to branches."""
    firms = (
        mapping.filter(F.col("firm") != "")
        .groupBy("firm")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullif("group_name", F.lit(""))).alias("group_count"),
        )
        .withColumn("key", text_key("firm"))
    )
    roles = (
        heads.select(F.col("name").alias("firm"), F.lit("listed").alias("role"))
        .union(head_archive.select("name", F.lit("retired")))
        .union(aliases.select("head_name", F.lit("alias_target")))
        .union(mapping.select("group_name", F.lit("group")))
        .groupBy("firm")
        .agg(F.collect_set("role").alias("roles"))
    )
    canonical_names = (
        heads.withColumn("key", text_key("name"))
        .filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.min_by("name", "record_id").alias("spelling"))
    )
    finding = (
        F.when(F.array_contains("roles", "listed"), "listed")
        .when(F.col("spelling").isNotNull(), "respelt")
        .when(F.array_contains("roles", "retired"), "retired")
        .when(F.array_contains("roles", "alias_target"), "alias_target")
        .when(F.array_contains("roles", "group"), "group")
        .otherwise("unknown")
    )
    return skew_join(
        skew_join(firms, roles, ["firm"]), canonical_names, ["key"]
    ).select(
        "firm",
        "row_count",
        "group_count",
        finding.alias("finding"),
        F.when(finding == "respelt", F.col("spelling")).alias("suggested_name"),
    )


def compare_mappings(
    old_mapping: DataFrame, new_mapping: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the firms whose groups differ between two mappings, with affected branch counts.

    Group lists are collected from deduplicated links, and only for the firms that changed.
    """
    links = materialize(
        get_valid_links(old_mapping)
        .withColumn("is_new", F.lit(False))
        .unionByName(get_valid_links(new_mapping).withColumn("is_new", F.lit(True)))
        .groupBy("firm", "group_name")
        .agg(F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"))
    )
    changed_firms = links.filter(F.col("old") != F.col("new")).select("firm").distinct()

    def collect_groups(side: str) -> Column:
        group_names = F.collect_list(F.when(F.col(side), F.col("group_name")))
        return F.sort_array(group_names).alias(f"{side}_groups")

    changed_firm_links = skew_join(links, changed_firms, ["firm"], "left_semi")
    firms = changed_firm_links.groupBy("firm").agg(
        collect_groups("old"), collect_groups("new")
    )
    change_type = (
        F.when(F.size("old_groups") == 0, "added")
        .when(F.size("new_groups") == 0, "removed")
        .otherwise("changed")
    )
    branch_counts = count_branches_per_head(resolved).withColumnRenamed(
        "head_name", "firm"
    )
    return (
        skew_join(firms, branch_counts, ["firm"])
        .select(
            "firm",
            change_type.alias("change"),
            "old_groups",
            "new_groups",
            "branch_count",
        )
        .fillna({"branch_count": 0})
    )
