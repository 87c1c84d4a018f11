"""Train/test splitting and model evaluation on held-out examples."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmtree.learning.token_model import TokenModel

logger = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class Accuracy:
    """Counts of held-out examples (``cases``) and correct predictions (``right``)."""

    cases: int
    right: int

    @property
    def share(self) -> float | None:
        """The fraction of correct predictions, or None if there are no examples."""
        return self.right / self.cases if self.cases else None


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions, and its accuracy on held-out examples."""

    model: TokenModel
    predictions: DataFrame
    accuracy: Accuracy


def review_split() -> Column:
    """Assign each review a split: ``pending`` if unlabelled, else ``test`` or ``train``.

    Every fifth id goes to ``test``.
    """
    return (
        F.when(F.col("is_match").isNull(), "pending")
        .when(F.col("review_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )


def report_accuracy(
    model_name: str, test_df: DataFrame, is_correct: Column
) -> Accuracy:
    """Compute and log the accuracy on ``test_df`` using the ``is_correct`` condition."""
    accuracy = Accuracy(*test_df.agg(F.count("*"), F.count_if(is_correct)).first())
    logger.info(
        "%s: right on %d of %d held-out cases.",
        model_name,
        accuracy.right,
        accuracy.cases,
    )
    return accuracy
