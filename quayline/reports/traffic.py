"""Port traffic reports: call volumes, wait times and congestion."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping,
    lit,
    when,
    year,
    zeroifnull,
)

from quayline.functions.times import (
    from_seconds,
    month_label,
    month_number,
    month_start,
    parse_seconds,
)
from quayline.functions.values import parse_number, parse_time, safe_divide
from quayline.operators.cleaning import with_columns_no_pushdown
from quayline.operators.intervals import count_open_intervals
from quayline.operators.joins import skew_safe_join
from quayline.operators.quantiles import (
    interpolated_quantile,
    group_ranked_values,
    value_count,
)
from quayline.operators.running import max_before, time_block, with_running_aggregates
from quayline.plans.dimensions import with_port
from quayline.storage import materialize


def monthly_rollup(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Roll up monthly call counts, mean wait and mean berth time by state, region and country."""
    wait_hours = parse_number("t_espera_atracacao")
    berthed_hours = parse_number("t_atracado")
    duration_totals = (
        durations.select(
            "id_atracacao", wait_hours.alias("wait"), berthed_hours.alias("berthed")
        )
        .groupBy("id_atracacao")
        .agg(
            count("*").alias("reports"),
            F.sum("wait").alias("wait_hours"),
            count("wait").alias("waits"),
            F.sum("berthed").alias("berthed_hours"),
            count("berthed").alias("berthings"),
        )
    )
    group_cols = ["month", "regiao_geografica", "sguf"]
    area_level = (
        when(grouping("regiao_geografica") == 1, "country")
        .when(grouping("sguf") == 1, "region")
        .otherwise("state")
    )
    measures = {
        "fact_rows": F.sum(coalesce("reports", lit(1))),
        "calls": count_distinct("id_atracacao"),
        "mean_wait_hours": safe_divide(F.sum("wait_hours"), F.sum("waits")),
        "mean_berthed_hours": safe_divide(F.sum("berthed_hours"), F.sum("berthings")),
    }
    return (
        skew_safe_join(
            _with_work_month(calls), duration_totals, "id_atracacao", how="left"
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            area_level.alias("area_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .selectExpr(
            "year(month) AS ano",
            "month(month) AS mes",
            "area_level",
            *group_cols[1:],
            *measures,
        )
    )


def year_over_year(calls: DataFrame) -> DataFrame:
    """Compare each port's monthly distinct call count with the same month of the previous year."""
    monthly_calls = (
        _with_work_month(calls.dropna(subset=["cdtup", "id_atracacao"]))
        .groupBy("cdtup", year("month").alias("ano"), F.month("month").alias("mes"))
        .agg(count_distinct("id_atracacao").alias("calls"))
    )
    prior_year_window = (
        Window.partitionBy("cdtup", "mes").orderBy("ano").rangeBetween(-1, -1)
    )
    return monthly_calls.withColumn(
        "previous_calls", zeroifnull(F.sum("calls").over(prior_year_window))
    ).withColumn("growth_ratio", safe_divide("calls", "previous_calls"))


def period_shift(calls: DataFrame) -> DataFrame:
    """Count call records by berthing month and operation start month."""
    period_counts = calls.groupBy(
        month_start(parse_time("data_atracacao")).alias("berthed"),
        month_start(parse_time("data_inicio_operacao")).alias("worked"),
    ).agg(count("*").alias("call_rows"))
    return period_counts.select(
        year("berthed").alias("ano_atracacao"),
        month_label("berthed").alias("mes_atracacao"),
        year("worked").alias("ano_inicio_operacao"),
        month_label("worked").alias("mes_inicio_operacao"),
        "call_rows",
        (month_number("worked") - month_number("berthed")).alias("months_apart"),
    )


def reported_wait_percentiles(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of reported wait time per port and year partition."""
    valid_waits = with_columns_no_pushdown(
        durations, hours=parse_number("t_espera_atracacao")
    ).where("hours >= 0")
    return group_ranked_values(
        with_port(valid_waits, calls), ["cdtup", "ano_pasta"], "hours"
    ).agg(
        value_count().alias("value_count"),
        *(
            interpolated_quantile(Fraction(p, 100)).alias(f"p{p}_hours")
            for p in (50, 90, 99)
        ),
    )


def get_reported_wait_intervals(calls: DataFrame) -> DataFrame:
    """Return records with a valid wait from arrival (`start`) to berthing (`end`), in seconds."""
    intervals = with_columns_no_pushdown(
        calls.dropna(subset=["cdtup", "id_atracacao"]),
        start=parse_seconds("data_chegada"),
        end=parse_seconds("data_atracacao"),
    )
    return intervals.where(col("end") >= col("start"))


def get_wait_per_call(calls: DataFrame) -> DataFrame:
    """Return one wait interval per port and call, from earliest arrival to earliest berthing."""
    return (
        get_reported_wait_intervals(calls)
        .groupBy("cdtup", "id_atracacao")
        .agg(F.min("start").alias("start"), F.min("end").alias("end"))
    )


def with_queue_length(port_waits: DataFrame) -> DataFrame:
    """Add `ships_waiting` (other ships queued on arrival) and `last_end` (last prior berthing)."""
    queue_states = count_open_intervals(port_waits, ["cdtup"]).withColumnRenamed(
        "instant", "start"
    )
    self_count = (col("end") > col("start")).cast("int")
    return (
        port_waits.join(queue_states, ["cdtup", "start"])
        .withColumn("ships_waiting", col("open_after") - self_count)
        .drop("open_before", "open_after")
    )


def arrival_queues(calls: DataFrame) -> DataFrame:
    """Return the port's queue length and most recent berthing time at each ship's arrival."""
    return with_queue_length(materialize(get_wait_per_call(calls))).select(
        "cdtup",
        "id_atracacao",
        from_seconds("start").alias("arrived_at"),
        (col("end") - col("start")).alias("wait_seconds"),
        "ships_waiting",
        from_seconds("last_end").alias("last_berthing"),
    )


def congestion_episodes(calls: DataFrame, min_ships: int = 3) -> DataFrame:
    """Find the contiguous periods in which at least `min_ships` ships were waiting at a port."""
    congested = materialize(
        count_open_intervals(get_wait_per_call(calls), ["cdtup"])
        .where(greatest("open_before", "open_after") >= min_ships)
        .drop("last_end")
    )
    onset = when(col("open_before") < min_ships, col("instant"))
    with_last_onset = with_running_aggregates(
        congested,
        ["cdtup"],
        ["instant"],
        time_block("instant"),
        last_onset=max_before(onset),
    )
    started_at = from_seconds(coalesce(onset, "last_onset"))
    return with_last_onset.groupBy("cdtup", started_at.alias("started_at")).agg(
        from_seconds(F.max("instant")).alias("ended_at"),
        F.max("open_after").alias("peak_waiting"),
    )


def _with_work_month(calls: DataFrame) -> DataFrame:
    month = month_start(parse_time("data_inicio_operacao"))
    return with_columns_no_pushdown(calls, month=month).where(col("month").isNotNull())
