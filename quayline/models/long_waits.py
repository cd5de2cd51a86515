"""Predict whether a ship will wait more than a day, using only features available on arrival."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, log1p

from quayline.functions.times import DAY_SECONDS
from quayline.models import port_model
from quayline.models.port_model import LinearModel, PortModel
from quayline.reports.traffic import get_reported_wait_intervals, with_queue_length
from quayline.storage import materialize


def build_examples(calls: DataFrame) -> DataFrame:
    """Return `ships_waiting` on arrival, `long_wait` and `split_name` for each port and call."""
    waits = materialize(
        get_reported_wait_intervals(calls)
        .groupBy("cdtup", "id_atracacao")
        .agg(
            F.min("start").alias("start"),
            F.min("end").alias("end"),
            F.min("ano_pasta").alias("first_year"),
        )
    )
    return with_queue_length(waits).select(
        "cdtup",
        "id_atracacao",
        port_model.split_by_year(calls).alias("split_name"),
        (col("end") - col("start") > DAY_SECONDS).alias("long_wait"),
        "ships_waiting",
    )


def train(train_df: DataFrame, model_dir: str) -> PortModel:
    """Fit and save a logistic regression on queue length and each port's long-wait propensity."""
    label = col("long_wait").cast("double")
    base_rate = train_df.agg(avg(label)).first()[0]
    effects = materialize(port_model.port_effects(train_df, label - base_rate))
    df = port_model.with_port_effect(train_df, effects)
    linear = LinearModel.fit(
        LogisticRegression(regParam=1e-3, tol=1e-4), df, _feature_array(), label
    )
    return PortModel(linear, effects).store(model_dir)


def predict(model: PortModel, df: DataFrame) -> DataFrame:
    """Add the `probability` of a long wait to a DataFrame with `cdtup` and `ships_waiting`."""
    probability = 1 / (1 + exp(-model.linear.apply(_feature_array())))
    features_df = port_model.with_port_effect(df, model.effects)
    return features_df.select(*df.columns, probability.alias("probability"))


def train_and_predict(calls: DataFrame, model_dir: str) -> DataFrame:
    """Train on all but the latest year and score every call; 0.5 if there is no training data."""
    examples_df = materialize(build_examples(calls))
    train_df = examples_df.where(col("split_name") == "train")
    if train_df.isEmpty():
        predictions = examples_df.withColumn("probability", lit(0.5))
    else:
        predictions = predict(train(train_df, model_dir), examples_df)
    return predictions.drop("ships_waiting")


def _feature_array() -> Column:
    return array(log1p("ships_waiting"), "port_effect")
