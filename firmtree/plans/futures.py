"""Links between futures firms and the securities firms acting as their introducing brokers (IBs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.functions.columns import total
from firmtree.functions.text import strip_text_columns
from firmtree.operators.joins import skew_join
from firmtree.plans.resolution import HeadResolver, count_branches_per_head


def resolve_links(links: DataFrame, resolver: HeadResolver) -> DataFrame:
    """Resolve each distinct (``futures_firm``, ``ib``) pair to ``futures_head`` and ``ib_head``."""
    firm_cols = ["futures_firm", "ib"]
    firm_names = (
        strip_text_columns(links.select(*firm_cols))
        .filter((F.col("futures_firm") != "") & (F.col("ib") != ""))
        .withColumn("name", F.explode(F.array(*firm_cols)))
    )

    def get_head_name(firm_col: str):
        return F.max(F.when(F.col("name") == F.col(firm_col), F.col("head_name")))

    return (
        resolver.resolve_names(firm_names, "name")
        .groupBy(*firm_cols)
        .agg(
            get_head_name("futures_firm").alias("futures_head"),
            get_head_name("ib").alias("ib_head"),
        )
    )


def join_link_groups(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add both firms' parent groups and a ``same_group`` flag to resolved links.

    A head office mapped to several groups uses the minimum group name, so no link is duplicated.
    """
    valid_mapping = mapping.filter(F.col("group_name") != "")
    groups = valid_mapping.groupBy("firm").agg(F.min("group_name"))
    for side in ("futures", "ib"):
        links = skew_join(
            links, groups.toDF(f"{side}_head", f"{side}_group"), [f"{side}_head"]
        )
    return links.select(
        "futures_firm",
        "ib",
        "futures_head",
        "futures_group",
        "ib_head",
        "ib_group",
        (F.col("futures_group") == F.col("ib_group")).alias("same_group"),
    )


def count_reach(links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count the brokers and branches through which each futures firm takes orders."""
    brokers = (
        links.dropna(subset="futures_head")
        .groupBy("futures_head", "ib_head", "same_group")
        .count()
    )
    branch_counts = count_branches_per_head(resolved).withColumnRenamed(
        "head_name", "ib_head"
    )
    is_broker = F.col("ib_head") != F.col("futures_head")
    is_outside_group = ~F.col("same_group").eqNullSafe(True)
    return (
        skew_join(brokers, branch_counts, ["ib_head"])
        .groupBy("futures_head")
        .agg(
            F.count_if(is_broker).alias("broker_count"),
            total("branch_count", is_broker).alias("branch_count"),
            total("branch_count", is_broker & is_outside_group).alias(
                "outside_branches"
            ),
            total("count", F.col("ib_head").isNull()).alias("unresolved_links"),
        )
    )
