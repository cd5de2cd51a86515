"""Regression on cargo features to impute a call's withheld or missing working hours."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from quayline.functions.values import parse_positive_number, safe_divide
from quayline.models import port_model
from quayline.models.port_model import LinearModel, PortModel
from quayline.reports.tonnage import CARGO_KINDS
from quayline.storage import materialize

# Predictions are clamped to the range that a reported duration can represent.
_LOG_HOURS_RANGE = (math.log(1e-6), math.log(1e12))


def examples(calls: DataFrame, durations: DataFrame, cargo: DataFrame) -> DataFrame:
    """Return `inputs`, `actual_hours` and `split_name` for each call with a known cargo weight."""
    tonnes = col("tonnes")
    cargo_totals = (
        cargo.withColumn("tonnes", parse_positive_number("peso_bruto"))
        .groupBy("id_atracacao")
        .agg(
            count("*").alias("movements"),
            F.sum(tonnes).alias("tonnes"),
            F.sum(parse_positive_number("teu")).alias("units"),
            *(
                F.sum(when(col("natureza_carga") == cargo_type, tonnes)).alias(name)
                for name, cargo_type in CARGO_KINDS.items()
            ),
        )
        .where(tonnes.isNotNull())
    )
    call_ports = calls.groupBy("id_atracacao").agg(
        F.min("cdtup").alias("cdtup"), F.min("ano_pasta").alias("first_year")
    )
    actual_hours = durations.groupBy("id_atracacao").agg(
        F.max(parse_positive_number("t_operacao")).cast("double").alias("actual_hours")
    )
    # Handling rates vary by cargo type, so each gets a share and a log-tonnage interaction term.
    shares = [safe_divide(zeroifnull(name), tonnes) for name in CARGO_KINDS]
    size_features = [log(tonnes), log("movements"), log1p(zeroifnull("units"))]
    features = array(
        *size_features, *shares, *(share * log(tonnes) for share in shares)
    )
    split = when(col("actual_hours").isNull(), "unlabelled")
    return (
        cargo_totals.join(call_ports, "id_atracacao")
        .join(actual_hours, "id_atracacao", "left")
        .withColumn("split_name", split.otherwise(port_model.split_by_year(calls)))
        .select(
            "id_atracacao",
            "cdtup",
            "split_name",
            "actual_hours",
            features.alias("inputs"),
        )
    )


def train(train_df: DataFrame, model_dir: str) -> PortModel:
    """Fit a linear regression on log hours, then port effects on its residuals, and save both."""
    log_hours = log("actual_hours")
    regression = LinearRegression(solver="normal", regParam=1e-3)
    linear = LinearModel.fit(regression, train_df, col("inputs"), log_hours)
    effects = port_model.port_effects(train_df, log_hours - linear.apply(col("inputs")))
    return PortModel(linear, effects).store(model_dir)


def predict(model: PortModel, df: DataFrame) -> DataFrame:
    """Add `predicted_hours` to a DataFrame returned by `examples`."""
    lower_bound, upper_bound = map(lit, _LOG_HOURS_RANGE)
    log_hours = model.linear.apply(col("inputs")) + col("port_effect")
    hours = exp(least(greatest(log_hours, lower_bound), upper_bound))
    features_df = port_model.with_port_effect(df, model.effects)
    return features_df.select(*df.columns, hours.alias("predicted_hours"))


def estimate(
    calls: DataFrame, durations: DataFrame, cargo: DataFrame, model_dir: str
) -> DataFrame:
    """Train on all but the latest year and score every call; null if there is no training data."""
    examples_df = materialize(examples(calls, durations, cargo))
    train_df = examples_df.where(col("split_name") == "train")
    if train_df.isEmpty():
        predictions = examples_df.withColumn(
            "predicted_hours", lit(None).cast("double")
        )
    else:
        predictions = predict(train(train_df, model_dir), examples_df)
    return predictions.select(
        "id_atracacao", "split_name", "actual_hours", "predicted_hours"
    )
