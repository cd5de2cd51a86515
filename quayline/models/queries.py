"""Query entry points that run the models against a data directory.

Fitted models are saved under `output_dir`, or in a scratch directory if none is given.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from quayline.models import (
    forecast,
    long_waits,
    net_weights,
    segments,
    unusual_calls,
    work_hours,
)
from quayline.operators.baskets import mine_pair_rules
from quayline.plans.dimensions import get_call_ports
from quayline.sources.tables import Tables
from quayline.storage import output_folder


def operation_time_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a regression on cargo features and predict the working hours of every call.

    The predictions impute withheld or missing hours (`unlabelled`). The latest year is held out as
    `test`, so the error can be measured on unseen calls.
    """
    tables = Tables(spark, data_dir)
    model_dir = output_folder(spark, output_dir, "work-hours-model")
    return work_hours.estimate(tables.calls, tables.durations, tables.cargo, model_dir)


def long_wait_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict on arrival whether a ship will wait more than a day for its berth.

    The model uses only features available on arrival: the queue length and the port's historical
    long-wait rate. The latest year is held out as `test`.
    """
    model_dir = output_folder(spark, output_dir, "long-wait-model")
    return long_waits.train_and_predict(Tables(spark, data_dir).calls, model_dir)


def net_weight_imputation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute missing net weights for containerised movements.

    Movements with no declared contents have a null net weight in the cargo fact table, which
    understates totals. The estimate is a least-squares fit on gross weight and TEU, clamped between
    zero and the gross weight.
    """
    tables = Tables(spark, data_dir)
    model_dir = output_folder(spark, output_dir, "net-weight-model")
    return net_weights.impute(tables.cargo, tables.contents, model_dir)


def port_call_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each port's monthly calls for the next year.

    Each port is fitted with a linear trend plus monthly seasonality, which requires at least two
    years of history. Forecasts are never negative.
    """
    return forecast.forecast_monthly_calls(Tables(spark, data_dir).calls)


def port_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ports into four segments by cargo mix.

    Container terminals and oil ports inherently differ in wait times and productivity, so ports are
    only comparable within a segment. Port size is ignored, and segment numbers are arbitrary.
    """
    tables = Tables(spark, data_dir)
    return segments.cluster_by_cargo_mix(tables.cargo, get_call_ports(tables.calls))


def commodity_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for commodities that co-occur in a containerised movement.

    A rule requires at least three movements, 0.01% support and 10% confidence. A `lift` above 1
    means that the pair co-occurs more often than expected by chance.
    """
    contents = Tables(spark, data_dir).contents
    baskets = contents.selectExpr(
        "id_carga AS basket", "cd_mercadoria_conteinerizada AS item"
    )
    return mine_pair_rules(
        baskets.dropna(),
        min_baskets=3,
        min_support=Fraction(1, 10_000),
        min_confidence=Fraction(1, 10),
    )


def unusual_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each call's durations, stoppages and cargo are for its port.

    High-scoring calls are candidates for the publisher's outlier marker. Each row includes the most
    anomalous measure and its port median, so that the score can be reviewed manually.
    """
    tables = Tables(spark, data_dir)
    return unusual_calls.score(
        unusual_calls.compute_measures(
            tables.calls, tables.durations, tables.stoppages, tables.cargo
        )
    )
