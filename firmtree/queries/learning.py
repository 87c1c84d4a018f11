"""Queries that train a model and return its predictions. Held-out accuracy is logged."""

from pyspark.sql import DataFrame, SparkSession

from firmtree.learning.group_suggestions import suggest_groups
from firmtree.learning.head_assignment import assign_heads
from firmtree.learning.match_classifier import train_classifier
from firmtree.learning.segments import segment_heads
from firmtree.queries.dataset import Dataset


def match_classifier(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a name match classifier on manual reviews, save the model, and score every pair."""
    data = Dataset(spark, data_dir, folder)
    result = train_classifier(data["match_reviews"])
    result.model.save(spark, data.output("match_model"))
    return result.predictions.select("review_id", "split", "score", "predicted")


def learned_head_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a head office and confidence score for each name that the rules leave unmatched."""
    data = Dataset(spark, data_dir)
    reviews = data["match_reviews"]
    head_archive = data["head_snapshots"]
    return assign_heads(data.branches, reviews, head_archive, data.resolver).predictions


def group_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest parent groups for the heads whose mapping is missing, conflicting or unverified."""
    data = Dataset(spark, data_dir)
    return suggest_groups(data.heads, data.mapping, data.broker_links).predictions


def footprint_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the head offices by the distribution of their branches across cities."""
    return segment_heads(Dataset(spark, data_dir).resolved)
