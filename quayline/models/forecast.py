"""Forecast of next year's monthly call counts per port."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    make_date,
    month,
    posexplode,
    when,
    year,
    zeroifnull,
)

from quayline.functions.times import month_start
from quayline.functions.values import parse_time
from quayline.operators.cleaning import with_columns_no_pushdown

_NEGLIGIBLE_CALLS = 0.0001


def forecast_monthly_calls(calls: DataFrame) -> DataFrame:
    """Forecast each port's calls for the twelve months after the latest year partition.

    The model is a least-squares linear trend plus one seasonal intercept per calendar month. Over
    whole years, a month's forecast reduces to that month's mean plus the trend, both weighted sums
    of the counts. A single aggregation therefore fits all ports without zero-filling empty months.
    One year of data cannot separate trend from seasonality, so it yields an empty result.
    """
    min_year, max_year = calls.agg(F.min("ano_pasta"), F.max("ano_pasta")).first()
    if min_year == max_year:
        schema = "cdtup string, month_start date, forecast_calls double"
        return calls.sparkSession.createDataFrame([], schema)
    years = range(min_year, max_year + 1)
    mean_year = (min_year + max_year) / 2
    trend_weight = (max_year + 1 - mean_year) / (
        12 * sum((y - mean_year) ** 2 for y in years)
    )

    counts = (
        with_columns_no_pushdown(calls, month=month_start(parse_time("data_atracacao")))
        .dropna(subset=["cdtup", "id_atracacao"])
        .where(year("month").between(min_year, max_year))
        .groupBy("cdtup", "month")
        .agg(count_distinct("id_atracacao").alias("calls"))
    )
    month_totals = (
        F.sum(when(month("month") == m, col("calls"))) for m in range(1, 13)
    )
    fitted = counts.groupBy("cdtup").agg(
        (F.sum((year("month") - mean_year) * col("calls")) * trend_weight).alias(
            "trend"
        ),
        array(*month_totals).alias("month_totals"),
    )
    forecast = zeroifnull("month_total") / len(years) + col("trend")
    return fitted.select(
        "*", posexplode("month_totals").alias("offset", "month_total")
    ).select(
        "cdtup",
        make_date(lit(max_year + 1), col("offset") + 1, lit(1)).alias("month_start"),
        when(forecast < _NEGLIGIBLE_CALLS, 0.0)
        .otherwise(forecast)
        .alias("forecast_calls"),
    )
