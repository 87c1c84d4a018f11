"""Merge manually reviewed parent groups into the next version of the mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.filesystem import next_version_path
from firmtree.functions.text import strip_text_columns
from firmtree.operators.joins import skew_join
from firmtree.operators.stack import union_by_name
from firmtree.scratch import materialize
from firmtree.sources.commented_csv import (
    MAPPING_COLUMNS,
    parse_csv,
    read_lines,
    write_mapping,
)


def apply_reviews(
    mapping_df: DataFrame,
    reviews_df: DataFrame,
    mapping_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Map each reviewed head to only the group in its latest review, and write the result as CSV.

    Other firms keep their rows. Rows of either table with a blank or multiline firm or group are
    excluded and written to a new version in ``quarantine_folder``. Returns the rows as the build
    reads them back, each with the applied ``review_id`` and an ``action``: kept, added, confirmed
    or corrected. Reapplying the same reviews leaves that mapping unchanged.
    """
    spark = mapping_df.sparkSession
    cleaned_df = strip_text_columns(mapping_df.select(*MAPPING_COLUMNS))
    reviews_df = strip_text_columns(reviews_df).withColumnRenamed("head_name", "firm")
    union_by_name([cleaned_df, reviews_df]).filter(~_is_valid_row()).write.parquet(
        next_version_path(spark, quarantine_folder)
    )

    cleaned_df = cleaned_df.filter(_is_valid_row())
    outcomes_df = materialize(
        _get_review_outcomes(cleaned_df, reviews_df.filter(_is_valid_row()))
    )
    unreviewed_df = skew_join(
        cleaned_df, outcomes_df.select("firm"), ["firm"], "left_anti"
    )
    write_mapping(
        unreviewed_df.union(outcomes_df.select(*MAPPING_COLUMNS)), mapping_folder
    )

    written_df = parse_csv(read_lines(spark, mapping_folder)).rows.select(
        *MAPPING_COLUMNS
    )
    return skew_join(written_df, outcomes_df.drop("group_name"), ["firm"]).fillna(
        {"action": "kept"}
    )


def _is_valid_row() -> Column:
    is_valid_firm, is_valid_group = (
        F.col(column).rlike(r"\A[^\r\n]++\z") for column in MAPPING_COLUMNS
    )
    return F.coalesce(is_valid_firm & is_valid_group, F.lit(False))


def _get_review_outcomes(mapping_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return the latest review of each ``firm`` and the resulting ``action`` on the mapping."""
    latest_df = reviews_df.groupBy("firm").agg(
        F.max(F.struct("review_id", "group_name")).alias("last")
    )
    group_bounds_df = mapping_df.groupBy("firm").agg(
        F.min("group_name").alias("least"), F.max("group_name").alias("greatest")
    )
    reviewed_group = F.col("last.group_name")
    action = (
        F.when(F.isnull("least"), "added")
        .when(
            (F.col("least") == reviewed_group) & (F.col("greatest") == reviewed_group),
            "confirmed",
        )
        .otherwise("corrected")
    )
    return skew_join(latest_df, group_bounds_df, ["firm"]).select(
        "firm", "last.*", action.alias("action")
    )
