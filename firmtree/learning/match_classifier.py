"""Classify whether a branch name belongs to a head office, using manually labelled pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmtree.learning.evaluation import TrainingResult, report_accuracy, review_split
from firmtree.learning.name_features import normalize_name, with_pair_tokens
from firmtree.learning.token_model import TokenModel
from firmtree.scratch import materialize


def train_classifier(reviews_df: DataFrame) -> TrainingResult:
    """Fit on the training split and score all reviews, including pending ones."""
    features_df = materialize(
        _build_pair_features(reviews_df).withColumn("split", review_split())
    )
    train_df = features_df.filter(F.col("split") == "train")
    model = TokenModel.fit(train_df.withColumnRenamed("is_match", "label"))
    predictions_df = _predict(model, features_df)
    test_df = predictions_df.filter(F.col("split") == "test")
    is_correct = F.col("predicted") == F.col("is_match")
    return TrainingResult(
        model, predictions_df, report_accuracy("Match classifier", test_df, is_correct)
    )


def score_pairs(model: TokenModel, pairs_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` to rows with a ``branch_name`` and a ``head_name``."""
    return _predict(model, _build_pair_features(pairs_df))


def _build_pair_features(pairs_df: DataFrame) -> DataFrame:
    normalized_cols = {
        f"_{side}": F.coalesce(normalize_name(f"{side}_name"), F.lit(""))
        for side in ("branch", "head")
    }
    return with_pair_tokens(
        pairs_df.withColumns(normalized_cols), "_branch", "_head"
    ).drop(*normalized_cols)


def _predict(model: TokenModel, features_df: DataFrame) -> DataFrame:
    return (
        model.score(features_df)
        .drop("tokens")
        .withColumn("predicted", F.col("score") >= 0.5)
    )
