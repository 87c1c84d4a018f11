"""Build and aggregate the chain from branch to head office to parent group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.text import city
from firmtree.operators.joins import skew_join
from firmtree.operators.ranking import number_copies
from firmtree.operators.stack import union_by_name
from firmtree.scratch import materialize, measure

CHAIN_COLUMNS = ("branch_code", "branch_name", "head_name", "group_name", "address")
COUNTED_CHAIN_SCHEMA = ", ".join(
    [*(f"{name} STRING" for name in CHAIN_COLUMNS), "copies BIGINT"]
)
FOOTPRINT_COLUMNS = ("group_name", "head_name", "branch_count")
LINKS_SCHEMA = "group_name STRING, head_name STRING, branch_count BIGINT, copies BIGINT"


def directory_order() -> list[Column]:
    """Return the sort order used to list the chain and to cap search results."""
    columns = ("head_name", "branch_code", "branch_name", "group_name", "address")
    return [F.asc_nulls_last(column) for column in columns]


def footprint_order() -> list[Column]:
    """Return the footprint sort order: by group, with the largest head office first."""
    return [F.asc("group_name"), F.desc("branch_count"), F.asc("head_name")]


def join_groups(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join ``group_name`` on exact ``head_name``. Multiple mappings duplicate a firm's rows."""
    groups = mapping.select(F.col("firm").alias("head_name"), "group_name")
    return skew_join(rows, groups, ["head_name"])


def build_chain(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return ``CHAIN_COLUMNS`` for resolved branches, with nulls for a missing head or group."""
    joined = join_groups(resolved, mapping)
    return joined.select("code", "name", "head_name", "group_name", "address").toDF(
        *CHAIN_COLUMNS
    )


def filter_mapped(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null parent group. An empty string counts as a group."""
    return rows.filter(F.col("group_name").isNotNull())


def count_chain(
    resolved: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count chain rows per ``by``, ``group_name`` and ``head_name`` without building the chain."""
    return count_links(resolved, mapping, by).drop("copies")


def count_links(
    resolved: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count_chain`` result plus the number of ``copies`` of each branch in the chain.

    Both sides are pre-aggregated, so even the largest head office is a single row in the join.
    """
    branches = resolved.groupBy(*by, "head_name").agg(F.count("*").alias("branches"))
    links = mapping.groupBy(F.col("firm").alias("head_name"), "group_name").count()
    copies = F.coalesce("count", F.lit(1))
    branch_count = (F.col("branches") * copies).alias("branch_count")
    return skew_join(branches, links, ["head_name"]).select(
        *by, "group_name", "head_name", branch_count, copies.alias("copies")
    )


def count_copies(
    resolved: DataFrame,
    mapping: DataFrame,
    branch_cols: Sequence[str] = ("code", "name", "address"),
) -> DataFrame:
    """Return the deduplicated chain, with each row's occurrence count in ``copies``.

    Duplicate branches and duplicate mappings fan out in the full chain, so most jobs use this
    form. Of the branch's own columns, only ``branch_cols`` are kept and used for deduplication.
    """
    renames = {"code": "branch_code", "name": "branch_name", "branch_count": "copies"}
    return count_chain(resolved, mapping, by=branch_cols).withColumnsRenamed(renames)


def number_chain(chain_counts: DataFrame) -> DataFrame:
    """Expand the output of ``count_copies`` into the full chain, numbered in directory order."""
    return number_copies(chain_counts, directory_order()).select(
        "row_no", *CHAIN_COLUMNS
    )


def compute_coverage(
    rows: DataFrame, link_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return one row of total, non-null and null ``link_col`` counts, optionally weighted."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return rows.agg(
        total(weight).alias("row_count"),
        total(weight, F.isnotnull(link_col)).alias("linked"),
        total(weight, F.isnull(link_col)).alias("unlinked"),
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_by_name(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def roll_up(counts: DataFrame) -> DataFrame:
    """Roll up ``count_chain`` output by head, group and market, with shares of the parent level.

    Unmatched and unmapped branches keep their own rows, so every level sums to the market total.
    """
    materialized = measure(counts, market=total("branch_count"))
    heads = materialized.frame
    branch_count = F.col("branch_count")
    groups = heads.groupBy("group_name").agg(
        F.sum(branch_count).alias("branch_count"),
        F.count("head_name").alias("head_count"),
    )
    group_totals = groups.select("group_name", branch_count.alias("above"))
    levels = {
        "head": skew_join(heads, group_totals, ["group_name"], nulls_equal=True).select(
            *heads.columns,
            F.col("head_name").isNotNull().cast("long").alias("head_count"),
            (branch_count / F.col("above")).alias("share"),
        ),
        "group": groups.withColumn(
            "share", branch_count / materialized.metrics["market"]
        ),
        "total": heads.agg(
            total(branch_count).alias("branch_count"),
            F.count_distinct("head_name").alias("head_count"),
            F.lit(1.0).alias("share"),
        ),
    }
    return union_by_name(
        df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()
    )


def with_city(resolved: DataFrame) -> DataFrame:
    """Extract ``city`` from each branch's address and drop branches without one."""
    return resolved.withColumn("city", city("address")).filter(F.col("city") != "")


def rank_groups_by_city(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute each group's branch count, share and rank per city. Tied groups share a rank.

    Ranks are derived from each city's histogram of group sizes. With n branches it has fewer than
    ``sqrt(2n)`` bins, so the window partition stays small even for the largest city.
    """
    group_sizes = materialize(
        count_chain(with_city(resolved), mapping, by=["city"])
        .groupBy("city", "group_name")
        .agg(F.sum("branch_count").alias("branch_count"))
    )
    city_window = Window.partitionBy("city")
    cumulative_groups = F.sum("groups").over(
        city_window.orderBy(F.desc("branch_count"))
    )
    histogram = (
        group_sizes.groupBy("city", "branch_count")
        .agg(
            F.count("group_name").alias("groups"),
            F.sum("branch_count").alias("branches"),
        )
        .select(
            "city",
            "branch_count",
            (F.col("branch_count") / F.sum("branches").over(city_window)).alias(
                "share"
            ),
            (cumulative_groups - F.col("groups") + 1).alias("city_rank"),
        )
    )
    return skew_join(
        filter_mapped(group_sizes), histogram, ["city", "branch_count"], "inner"
    )
