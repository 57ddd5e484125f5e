"""Logistic regression with features defined as SQL expressions.

Spark ML fits the weights. The fitted model is then a plain column expression, so scoring billions
of pairs needs no feature vectors and stays within whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetie.sources.stages import stage

# Weights are rounded so that probabilities do not depend on task completion order.
_WEIGHT_DECIMALS = 4
_MODEL_SCHEMA = "intercept double, features array<string>, weights array<double>"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one weight per feature. Null feature values count as 0 and true as 1."""

    intercept: float
    features: tuple[str, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label_col: str,
        copies: Column | int = 1,
        reg_param: float = 0.005,
    ) -> LogisticModel:
        """Fit a model to the boolean `label_col`, using `copies` as each row's sample weight.

        Examples are pre-aggregated by feature values and label, so training scans few rows.
        Unless both classes are present, the model always predicts 0.5.
        """
        values = F.expr(
            f"array({', '.join(map(_numeric_feature_sql, features))})"
        ).alias("values")
        grouped = examples.groupBy(
            values, F.col(label_col).cast("double").alias("label")
        )
        weighted_df = stage(grouped.agg(F.sum(F.lit(copies)).alias("examples")))
        if weighted_df.select("label").distinct().count() < 2:
            return cls(0.0, tuple(features), (0.0,) * len(features))
        estimator = LogisticRegression(
            weightCol="examples", regParam=reg_param, tol=1e-5
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(F.col("values")))
        )
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS), tuple(features), tuple(weights)
        )

    def probability(self) -> Column:
        """Return the positive-class probability as a column that is never null."""
        terms = map(
            "{!r}D * {}".format, self.weights, map(_numeric_feature_sql, self.features)
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"1 / (1 + exp(-({log_odds})))").alias("probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to `path` as one line of JSON, overwriting any existing model."""
        spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            F.lit(list(self.features)).alias("features"),
            F.lit(list(self.weights)).alias("weights"),
        ).write.json(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by `save`."""
        row = spark.read.json(path, schema=_MODEL_SCHEMA).first()
        return cls(row.intercept, tuple(row.features), tuple(row.weights))


def _numeric_feature_sql(feature: str) -> str:
    return f"nvl(double({feature}), 0D)"
