"""Curated fact tables: port calls with their durations, and cargo with its container contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from quayline.functions.times import month_label
from quayline.functions.values import parse_time
from quayline.operators.joins import left_join, skew_safe_join
from quayline.operators.latest import latest_per_key
from quayline.schemas import (
    CALL_TIMES,
    CALLS,
    CARGO,
    CARGO_DERIVED,
    CONTENTS,
    DURATIONS,
    PORT_CALL_FACT,
    Layout,
    names,
)

# The packaging value that identifies containerised cargo.
CONTAINER_PACKAGING = "Conteinerizada"


def is_containerised() -> Column:
    """Return whether a cargo row's packaging exactly matches `CONTAINER_PACKAGING`; never null."""
    return col("acondicionamento").eqNullSafe(CONTAINER_PACKAGING)


def with_net_weight(joined: DataFrame) -> DataFrame:
    """Add the cargo fact's derived columns to movements already joined to their contents."""
    return joined.withColumns(
        {
            "conteinerizada": is_containerised(),
            "cd_mercadoria": _content_value_if_containerised(
                "cd_mercadoria_conteinerizada", "cd_mercadoria"
            ),
            "peso_liquido": _content_value_if_containerised(
                "peso_conteinerizado", "peso_bruto"
            ),
        }
    )


def build_port_call_fact(calls: DataFrame, durations: DataFrame) -> DataFrame:
    """Join calls to durations, parse their timestamps and add the operation start year and month.

    The result has one row per matching pair and one per unmatched call row. IDs are matched across
    years, because a call that spans New Year is reported in two deliveries. Other string columns
    are left unchanged.
    """
    joined = left_join(
        calls.select(names(CALLS)), durations.select(names(DURATIONS)), "id_atracacao"
    )
    parsed = joined.withColumns({name: parse_time(name) for name in names(CALL_TIMES)})
    return parsed.withColumns(_work_period_columns(col("data_inicio_operacao"))).select(
        names(PORT_CALL_FACT)
    )


def cargo(
    movements: DataFrame, contents: DataFrame, layout: Layout = CARGO
) -> DataFrame:
    """Left-join movements to container contents and derive net weight and effective commodity.

    Containerised cargo takes both values from its contents, and both are null if no contents were
    declared. Other cargo keeps its own commodity and gross weight. Gross weight is repeated on
    every match, so summing it over the result overcounts. `layout` lists the movement columns to
    include.
    """
    joined = left_join(
        movements.select(names(layout)), contents.select(names(CONTENTS)), "id_carga"
    )
    return with_net_weight(joined).select(names((*layout, *CARGO_DERIVED)))


def enrich_cargo_with_calls(
    movements: DataFrame, contents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Enrich every cargo fact row with the port, state and period from its call's latest report."""
    order_columns = ["recebido_em", "cdtup", "sguf", "data_inicio_operacao"]
    reports = calls.where(col("id_atracacao").isNotNull()).select(
        "id_atracacao", *order_columns
    )
    latest_reports = latest_per_key(
        reports, ["id_atracacao"], order_columns
    ).withColumns(_work_period_columns(parse_time("data_inicio_operacao")))
    return skew_safe_join(
        cargo(movements, contents), latest_reports, "id_atracacao", how="left"
    ).select(
        "id_carga",
        "id_atracacao",
        "origem",
        "destino",
        "sentido",
        "cd_mercadoria",
        "peso_bruto",
        "peso_liquido",
        "cdtup",
        "sguf",
        "ano_inicio_operacao",
        "mes_inicio_operacao",
    )


def _content_value_if_containerised(
    content_column: str, movement_column: str
) -> Column:
    return when(is_containerised(), col(content_column)).otherwise(col(movement_column))


def _work_period_columns(operation_start: Column) -> dict[str, Column]:
    return {
        "ano_inicio_operacao": year(operation_start),
        "mes_inicio_operacao": month_label(operation_start),
    }
