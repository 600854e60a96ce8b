"""Purchase propensity model. Cheaper than the ranker, with probabilities that are comparable across customers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, isnull, lit, log1p, signum

from rackrank.errors import InputError
from rackrank.functions.literals import create_local_df
from rackrank.operators.assembly import select_ranker_columns
from rackrank.operators.features import MODEL_INPUTS
from rackrank.sources.store import MAIN, Store

logger = logging.getLogger(__name__)

# These are null exactly when the article, the customer or the age is unknown.
MISSING_INDICATOR_FEATURES = ("art_total_buys", "cust_total_buys", "cust_age")
REG_PARAM = 1e-4
TOLERANCE = 1e-4


def _build_regression_features(input_cols: Sequence[str]) -> dict[str, Column]:
    """Log-transform the long-tailed counts and prices, impute nulls with 0 and add missing-value indicators."""
    log_features = {
        f"log_{name}": coalesce(signum(name) * log1p(F.abs(name)), lit(0.0))
        for name in input_cols
    }
    return log_features | {
        f"lacks_{name}": isnull(name).cast("double")
        for name in input_cols
        if name in MISSING_INDICATOR_FEATURES
    }


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression on the ranker's input features."""

    inputs: Sequence[str]
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
    ) -> PropensityModel:
        """Fit the model to the `label` column of a materialized DataFrame.

        Rows are not sampled, so the predicted probabilities sum to the number of purchases.
        """
        feature_exprs = _build_regression_features(input_cols)
        if df.isEmpty():
            logger.warning(
                "There are no labelled candidates to learn from, so every probability will be 0.5"
            )
            return cls(input_cols, 0.0, dict.fromkeys(feature_exprs, 0.0))
        training_df = select_ranker_columns(df, input_cols).select(
            "label", array_to_vector(array(*feature_exprs.values())).alias("features")
        )
        model = LogisticRegression(
            family="binomial", regParam=REG_PARAM, tol=TOLERANCE
        ).fit(training_df)
        return cls(
            input_cols,
            model.intercept,
            dict(zip(feature_exprs, model.coefficients.toArray().tolist())),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null `probability` column with values from 0 to 1."""
        odds = exp(
            sum(
                (
                    expr * self.weights[name]
                    for name, expr in _build_regression_features(self.inputs).items()
                ),
                self.intercept,
            )
        )
        return df.withColumn("probability", 1 - 1 / (1 + odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as a table, with the input columns and intercept as commit metadata."""
        with Store(spark, path).commit() as commit:
            commit.replace(
                MAIN,
                create_local_df(
                    spark, list(self.weights.items()), "term string, weight double"
                ),
            )
            commit.notes.update(inputs=self.inputs, intercept=self.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PropensityModel:
        """Load the latest model saved at `path`."""
        snapshot = Store(spark, path).latest()
        if "intercept" not in snapshot.notes:
            raise InputError(f"No purchase model has been saved at {path}.")
        return cls(
            snapshot.notes["inputs"],
            snapshot.notes["intercept"],
            dict(snapshot.read().collect()),
        )
