"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from firmtree.jobs.build import publish_chain
from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.queries import hierarchy, names, search
from firmtree.scratch import materialize
from firmtree.sources.registers import get_latest_snapshot
from firmtree.sources.warehouse import Warehouse
from tests.support import final_plan, settings

UNSCALABLE_OPERATORS = re.compile(
    "NestedLoop|CartesianProduct|BatchEvalPython|Exchange SinglePartition"
)


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield branches where one head has a third of the rows, with AQE skew thresholds lowered to match."""
    id_str = F.col("id").cast("string")
    head_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(id_str).alias("head_name")
    branch_cols = [F.md5(id_str).alias(name) for name in ("code", "name", "address")]
    spark_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, spark_conf):
        yield materialize(
            spark.range(30_000, numPartitions=8).select(head_col, *branch_cols)
        )


def test_resolve_parent_broadcasts_small_heads_and_prunes_scan_without_shuffle(
    spark, sample
):
    plan = final_plan(
        names.resolve_parent(spark, sample.folder).select("record_id", "head_name")
    )
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("+- BroadcastExchange") == 1
    assert "EqualTo(snapshot_date," in plan
    assert "address" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [names.resolve_parent, hierarchy.chain_sort, search.batch_search_hits]
)
def test_large_table_plans_broadcast_only_bloom_filters(spark, odd, query):
    plan = final_plan(query(spark, odd.folder))
    assert not UNSCALABLE_OPERATORS.search(plan)
    assert plan.count("+- BroadcastExchange") == plan.count("functions=[partial_bit_or")


def test_latest_snapshot_is_repartitioned_only_if_it_spans_too_few_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)

    def build_latest_snapshot(day_expr: str):
        archive_df = spark.range(800_000, numPartitions=8).toDF("record_id")
        date_col = F.expr(f"date_from_unix_date(int({day_expr}))")
        return get_latest_snapshot(archive_df.withColumn("snapshot_date", date_col))

    clustered_df = build_latest_snapshot("record_id / 100000")
    distributed_df = build_latest_snapshot("record_id % 8")
    assert clustered_df.count() == distributed_df.count() == 100_000
    assert clustered_df.select(F.spark_partition_id()).distinct().count() == 5
    assert "Exchange" not in final_plan(distributed_df.filter("record_id < 10"))


def test_hit_limit_is_applied_before_first_shuffle(spark, odd):
    plan = final_plan(search.batch_search_hits(spark, odd.folder))
    assert re.search(
        r"WindowGroupLimit \[pattern#\d+, _salt#\d+\].*, 500, Partial", plan
    )


def test_hot_key_is_split_between_two_aggregations_on_same_key(skewed):
    joined_df = with_group_aggregates(skewed, ["head_name"], size=F.count("*"))
    assert "skew=true" in final_plan(
        joined_df.groupBy("head_name").agg(F.max("code"), F.max("size"))
    )


def test_hot_key_is_split_in_both_consecutive_joins(skewed):
    counts_df = skewed.groupBy("head_name").count()
    first_join_df = skew_join(skewed, counts_df, ["head_name"])
    second_join_df = skew_join(
        first_join_df, counts_df.toDF("head_name", "n"), ["head_name"]
    )
    assert (
        final_plan(second_join_df.agg(F.max("code"), F.max("count"), F.max("n"))).count(
            "skew=true"
        )
        == 2
    )


def test_hot_key_is_split_in_published_view_join(spark, skewed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    mapping_df = (
        skewed.select("head_name", "head_name").toDF("firm", "group_name").distinct()
    )
    publish_chain(warehouse, skewed, mapping_df)
    filtered_df = warehouse.view().filter(F.col("branch_name") != F.col("group_name"))
    assert "skew=true" in final_plan(
        filtered_df.groupBy("group_name", "head_name").count()
    )
