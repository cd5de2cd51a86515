"""Port, berth and call dimensions, derived from the denormalized attributes on call reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from quayline.functions.times import from_seconds, month_start, parse_seconds
from quayline.functions.values import is_placeholder, parse_time
from quayline.operators.cleaning import with_columns_no_pushdown
from quayline.operators.joins import skew_safe_join
from quayline.operators.running import (
    max_before,
    min_after,
    sum_before,
    time_block,
    with_running_aggregates,
)
from quayline.storage import materialize

PORT_ATTRIBUTES = (
    "porto_atracacao",
    "complexo_portuario",
    "tipo_autoridade",
    "municipio",
    "sguf",
    "regiao_geografica",
)


def get_call_ports(calls: DataFrame) -> DataFrame:
    """Return each call's port (the minimum `cdtup` in its reports), dropping calls without one."""
    return get_call_periods(calls).where(col("cdtup").isNotNull()).drop("month_start")


def with_port(df: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the port code `cdtup` by joining on `id_atracacao`, dropping rows without a port."""
    return skew_safe_join(df, get_call_ports(calls), "id_atracacao")


def get_call_periods(calls: DataFrame) -> DataFrame:
    """Return each call's port and the `month_start` of its earliest operation start, if known."""
    return (
        calls.where(col("id_atracacao").isNotNull())
        .groupBy("id_atracacao")
        .agg(
            F.min("cdtup").alias("cdtup"),
            month_start(F.min(parse_time("data_inicio_operacao"))).alias("month_start"),
        )
    )


def build_port_dimension(calls: DataFrame) -> DataFrame:
    """Build one record per port from the mode of each attribute; ties go to the smallest string."""
    value_counts = (
        calls.where(col("cdtup").isNotNull())
        .unpivot("cdtup", [*PORT_ATTRIBUTES, "id_berco"], "attribute", "value")
        .groupBy("cdtup", "attribute", "value")
        .agg(count("*").alias("votes"))
    )
    sort_key = when(~is_placeholder("value"), struct(-col("votes"), "value"))
    is_berth = col("attribute") == "id_berco"

    def get_mode(attribute: str) -> Column:
        return F.min(when(col("attribute") == attribute, sort_key))["value"].alias(
            attribute
        )

    return value_counts.groupBy("cdtup").agg(
        *map(get_mode, PORT_ATTRIBUTES),
        F.sum(when(is_berth, col("votes"))).alias("call_rows"),
        count(when(is_berth, col("value"))).alias("berths"),
    )


def build_berth_history(calls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each berth's name and terminal, with validity periods."""
    observations = (
        with_columns_no_pushdown(calls, seen=parse_seconds("data_atracacao"))
        .dropna(subset=["id_berco", "berco", "terminal", "seen"])
        .groupBy("id_berco", "seen")
        .agg(F.max(struct("berco", "terminal")).alias("label"))
    )
    window_kwargs = {
        "keys": ["id_berco"],
        "order": ["seen"],
        "block": time_block("seen"),
    }
    with_previous = with_running_aggregates(
        observations, **window_kwargs, last=max_before(struct("seen", "label"))
    )
    changes = materialize(with_previous.where("NOT label <=> last.label").drop("last"))
    versions = with_running_aggregates(
        changes,
        **window_kwargs,
        earlier=sum_before(lit(1)),
        next_seen=min_after("seen"),
    )
    return versions.select(
        "id_berco",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "label.berco",
        "label.terminal",
        from_seconds("seen").alias("valid_from"),
        from_seconds("next_seen").alias("valid_to"),
    )
