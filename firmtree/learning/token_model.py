"""Logistic regression over features encoded as string tokens, such as ``edits=1``."""

from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmtree.errors import InputError
from firmtree.filesystem import latest_version_path, next_version_path
from firmtree.functions.columns import ColumnOrName, as_column
from firmtree.scratch import materialize

_NUM_FEATURES = 1 << 14
_REGULARIZATION = 0.5
_ITERATIONS = 25


def feature_token(name: str, *values: ColumnOrName) -> Column:
    """Encode a feature as a ``name=value`` token. Multiple values produce a feature cross."""
    return F.concat_ws(
        "=", F.lit(name), *(as_column(value).cast("string") for value in values)
    )


class TokenModel:
    """Binary classifier that predicts the positive-class probability from a ``tokens`` array.

    Feature hashing keeps the number of weights fixed, so the model does not grow with the data.
    """

    def __init__(self, regression: LogisticRegressionModel):
        self._regression = regression

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Train on ``tokens`` and a boolean ``label``, collapsing duplicates into weighted rows."""
        counts_df = training_df.groupBy(
            "tokens", F.col("label").cast("double").alias("label")
        ).count()
        # One empty example per class acts as a uniform prior and keeps single-class data trainable.
        prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
            F.array().cast("array<string>"), F.col("id").cast("double"), F.lit(1)
        )
        # A fitted model serializes its session to executors, which fails in Spark 4.1 once that
        # session has used an Observation. Train in a separate session to avoid this.
        weighted_df = materialize(
            counts_df.union(prior_df), reader=training_df.sparkSession.newSession()
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION / weighted_df.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=_ITERATIONS,
        )
        return cls(estimator.fit(_vectorize(weighted_df)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest fully written model version from ``folder``."""
        if path := latest_version_path(spark, folder, last_written="data"):
            return cls(LogisticRegressionModel.load(path))
        raise InputError(f"No model has been saved in {folder}.")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as the next version in ``folder``."""
        self._regression.save(next_version_path(spark, folder))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the positive-class probability, from 0 to 1."""
        probability = vector_to_array(F.col("probability"))[1].alias("score")
        return self._regression.transform(_vectorize(df)).select(
            *df.columns, probability
        )


def _vectorize(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
