"""Shared components of the two call-level models: a linear model plus a fitted effect per port."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quayline.sinks.stored_table import StoredTable

# Pseudo-count of zero-effect calls used to shrink each port's effect towards zero.
PRIOR_CALLS = 5


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients, applied as a plain column expression."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Column, label: Column
    ) -> Self:
        """Fit an MLlib linear estimator on an array column of features."""
        train_df = df.select(
            array_to_vector(features).alias("features"), label.alias("label")
        )
        model = estimator.fit(train_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def apply(self, features: Column) -> Column:
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


@dataclass(frozen=True)
class PortModel:
    """A linear model with per-port effects.

    The effects are a DataFrame rather than extra weights, as the port count grows with the data.
    """

    linear: LinearModel
    effects: DataFrame

    def store(self, model_dir: str) -> Self:
        """Save the model to `model_dir`, overwriting any existing one.

        The coefficients are stored as column metadata in the same write as the effects.
        """
        spark = self.effects.sparkSession
        metadata = {"linear": json.dumps(asdict(self.linear))}
        StoredTable(spark, model_dir).replace(
            self.effects.withMetadata("port_effect", metadata)
        )
        return self.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        effects = StoredTable(spark, model_dir).read()
        linear_params = json.loads(effects.schema["port_effect"].metadata["linear"])
        return cls(LinearModel(**linear_params), effects)


def port_effects(df: DataFrame, residual: Column) -> DataFrame:
    """Compute `port_effect` as each port's mean residual, shrunk towards zero."""
    effect = F.sum(residual) / (count("*") + PRIOR_CALLS)
    return df.groupBy("cdtup").agg(effect.alias("port_effect"))


def with_port_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add `port_effect`, defaulting to zero for ports not seen in training."""
    return df.join(effects, "cdtup", "left").fillna({"port_effect": 0.0})


def split_by_year(calls: DataFrame) -> Column:
    """Return `test` where `first_year` is the latest year partition in `calls`, else `train`."""
    latest_year = calls.agg(F.max("ano_pasta")).scalar()
    return when(col("first_year") == latest_year, "test").otherwise("train")
