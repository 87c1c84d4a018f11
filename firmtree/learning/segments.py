"""Cluster head offices by branch location to distinguish regional firms from nationwide ones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from firmtree.operators.joins import skew_join, with_group_aggregates
from firmtree.operators.ranking import number_rows
from firmtree.plans.chain import with_city
from firmtree.scratch import materialize


def segment_heads(
    resolved_df: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Assign each head a k-means ``segment`` based on the share of its branches in each city.

    ``distance`` is the squared Euclidean distance from those shares to the segment's centroid.
    Heads are weighted equally, regardless of ``branch_count``.
    """
    city_counts_df = materialize(
        with_city(resolved_df)
        .dropna(subset="head_name")
        .groupBy("head_name", "city")
        .count()
    )
    shares_df = with_group_aggregates(
        city_counts_df, ["head_name"], branch_count=F.sum("count")
    )
    shares_df = materialize(
        shares_df.withColumn("share", F.col("count") / F.col("branch_count"))
    )
    assignments_df = materialize(_cluster(shares_df, num_segments, seed))
    return _with_distance(
        skew_join(shares_df, assignments_df, ["head_name"], "inner"), assignments_df
    )


def _cluster(shares_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Cluster sparse profiles with one dimension per city.

    If there are at most ``num_segments`` distinct profiles, each gets its own segment.
    """
    cities_df = number_rows(shares_df.select("city").distinct(), ["city"])
    city_indices_df = cities_df.select(
        "city", (F.col("row_no") - 1).cast("int").alias("axis")
    )
    profiles_df = materialize(
        skew_join(shares_df, city_indices_df, ["city"], "inner")
        .groupBy("head_name")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "share"))).alias("profile"))
    )
    distinct_profiles_df = profiles_df.select("profile").distinct()
    if distinct_profiles_df.limit(num_segments + 1).count() <= num_segments:
        numbered_df = skew_join(
            profiles_df,
            number_rows(distinct_profiles_df, ["profile"]),
            ["profile"],
            "inner",
        )
        return numbered_df.select(
            "head_name", (F.col("row_no") - 1).cast("int").alias("segment")
        )
    features_df = profiles_df.select(
        "head_name", _sparse_vector(cities_df.count()).alias("features")
    )
    # Use the row solver: the block solver fails if initialization finds fewer than k centroids.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _sparse_vector(size: int) -> Column:
    """Build a sparse vector via JSON, since Spark has no SQL function that constructs one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("profile.axis").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def _with_distance(shares_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Compute the squared distance from each head's profile p to its segment's centroid m.

    Uses |p - m|² = |m|² + sum of p(p - 2m), which needs only the cities where a head has branches.
    """
    segment_sizes_df = assignments_df.groupBy("segment").agg(
        F.count("*").alias("heads")
    )
    share_sums_df = shares_df.groupBy("segment", "city").agg(
        F.sum("share").alias("summed")
    )
    centroids_df = skew_join(
        share_sums_df, segment_sizes_df, ["segment"], "inner"
    ).select("segment", "city", (F.col("summed") / F.col("heads")).alias("mean"))
    share, mean = F.col("share"), F.col("mean")
    squared_norms_df = centroids_df.groupBy("segment").agg(
        F.sum(mean * mean).alias("norm")
    )
    partial_distances_df = (
        skew_join(shares_df, centroids_df, ["segment", "city"], "inner")
        .groupBy("head_name", "branch_count", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("own"))
    )
    distance = F.greatest(F.col("norm") + F.col("own"), F.lit(0.0)).alias("distance")
    return skew_join(
        partial_distances_df, squared_norms_df, ["segment"], "inner"
    ).select("head_name", "branch_count", "segment", distance)
