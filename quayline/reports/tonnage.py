"""Tonnage reports by port, month, route and cargo type.

Cargo is pre-aggregated per call, and container contents per movement, before joining. This reduces
a skewed call or movement key to a single row and prevents double counting from join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    when,
    year,
    zeroifnull,
)

from quayline.functions.times import month_from_number, month_number
from quayline.functions.values import (
    TOTAL_TYPE,
    parse_number,
    parse_positive_number,
    total,
    sum_or_zero,
)
from quayline.operators.joins import skew_safe_join
from quayline.plans.dimensions import get_call_periods
from quayline.plans.facts import is_containerised

CUBE_DIMENSIONS = ("ano_pasta", "tipo_navegacao", "natureza_carga", "sentido")

# Output column for each pivoted cargo type, mapped to the value used in the source data.
CARGO_KINDS = {
    "container_tonnes": "Contêiner",
    "dry_tonnes": "Granel Seco",
    "liquid_tonnes": "Granel Líquido",
}


def monthly_by_port(
    cargo: DataFrame, contents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Aggregate gross and net tonnes per port and month, counting each cargo row once."""
    declared_weights = contents.groupBy("id_carga").agg(
        total(parse_number("peso_conteinerizado")).alias("declared")
    )
    net_weight = when(col("boxed"), col("declared")).otherwise(col("gross"))
    parsed_cargo = cargo.withColumns(
        {"gross": parse_number("peso_bruto"), "boxed": is_containerised()}
    )
    call_totals = (
        skew_safe_join(parsed_cargo, declared_weights, "id_carga", how="left")
        .groupBy("id_atracacao")
        .agg(
            count("*").alias("rows"),
            total("gross").alias("gross"),
            total(net_weight).alias("net"),
        )
    )
    return (
        call_totals.join(get_call_periods(calls), "id_atracacao", "left")
        .groupBy("cdtup", "month_start")
        .agg(
            F.sum("rows").alias("cargo_rows"),
            total("gross").alias("gross_tonnes"),
            total("net").alias("net_tonnes"),
        )
    )


def rolling_by_port(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Return gap-filled monthly gross tonnes per port, with YTD and trailing 12-month totals."""
    call_totals = cargo.groupBy("id_atracacao").agg(
        total(parse_positive_number("peso_bruto")).alias("tonnes")
    )
    monthly_totals = (
        call_totals.join(get_call_periods(calls), "id_atracacao")
        .dropna()
        .groupBy("cdtup", month_number("month_start").alias("busy_month"))
        .agg(total("tonnes").alias("tonnes"))
    )
    # The grain is now one row per port and month, so the window partitions are small.
    active_month = col("busy_month")
    fill_until = coalesce(
        lead(active_month).over(Window.partitionBy("cdtup").orderBy(active_month)) - 1,
        active_month,
    )
    gap_filled = (
        monthly_totals.withColumn("until", fill_until)
        .withColumn("month", explode(sequence(active_month, "until")))
        .withColumn("month_start", month_from_number("month"))
        .withColumn(
            "tonnes", when(col("month") == active_month, col("tonnes")).otherwise(0)
        )
    )
    ytd_window = Window.partitionBy("cdtup", year("month_start")).orderBy("month")
    trailing_window = Window.partitionBy("cdtup").orderBy("month").rowsBetween(-11, 0)
    return gap_filled.select(
        "cdtup",
        "month_start",
        "tonnes",
        F.sum("tonnes").over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date_tonnes"),
        F.sum("tonnes").over(trailing_window).cast(TOTAL_TYPE).alias("trailing_tonnes"),
    )


def build_cargo_cube(cargo: DataFrame) -> DataFrame:
    """Aggregate cargo over all 16 grouping sets of year, navigation type, cargo type and direction.

    `rolled_up` is a bitmask of the rolled-up dimensions, with year as the most significant bit.

    Spark's built-in cube would expand every cargo row 16 times to count distinct calls. Instead,
    call IDs are first packed into bitmaps of 64 consecutive IDs per word. Only the bitmaps are
    expanded, and they are merged with bitwise OR, so the distinct counts stay exact.
    """
    call_bitmaps = cargo.groupBy(
        *CUBE_DIMENSIONS, shiftright("id_atracacao", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(id_atracacao & 63))) AS bits"),
        count("*").alias("rows"),
        total(parse_number("peso_bruto")).alias("tonnes"),
        total(parse_number("teu")).alias("units"),
    )
    masked_dims = {
        name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    # Each word has few rows. Co-locate them first so the exploded rows aggregate without a shuffle.
    word_totals = (
        call_bitmaps.repartition("word")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(2 ** len(masked_dims) - 1)))
        )
        .withColumns(masked_dims)
        .groupBy("word", "rolled_up", *CUBE_DIMENSIONS)
        .agg(
            bit_count(bit_or("bits")).alias("calls"),
            *(F.sum(name).alias(name) for name in ("rows", "tonnes", "units")),
        )
    )
    return word_totals.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.sum("rows").alias("cargo_rows"),
        zeroifnull(F.sum("calls")).alias("calls"),
        total("tonnes").alias("gross_tonnes"),
        total("units").alias("total_teu"),
    )


def route_balance(cargo: DataFrame) -> DataFrame:
    """Aggregate yearly tonnes per location pair, with one column per direction."""
    is_a_to_b = col("origem") < col("destino")
    imbalance = col("tonnes_a_to_b") - col("tonnes_b_to_a")
    return (
        cargo.where(col("origem") != col("destino"))
        .withColumn("tonnes", parse_positive_number("peso_bruto"))
        .groupBy(
            "ano_pasta",
            least("origem", "destino").alias("place_a"),
            greatest("origem", "destino").alias("place_b"),
        )
        .agg(
            count("tonnes").alias("cargo_rows"),
            sum_or_zero(when(is_a_to_b, col("tonnes"))).alias("tonnes_a_to_b"),
            sum_or_zero(when(~is_a_to_b, col("tonnes"))).alias("tonnes_b_to_a"),
        )
        .where(col("cargo_rows") > 0)
        .withColumn("imbalance_tonnes", imbalance.cast(TOTAL_TYPE))
    )


def mix_per_call(calls: DataFrame, cargo: DataFrame) -> DataFrame:
    """Return one row per call with tonnes by cargo type, including calls with no cargo."""
    cargo_type = coalesce("natureza_carga", lit(""))

    def sum_tonnes_if(condition: Column) -> Column:
        return total(when(condition, col("tonnes")))

    measures = {
        "cargo_rows": count("*"),
        "destinations": count_distinct("destino"),
        **{
            name: sum_tonnes_if(cargo_type == label)
            for name, label in CARGO_KINDS.items()
        },
        "other_tonnes": sum_tonnes_if(~cargo_type.isin(*CARGO_KINDS.values())),
    }
    call_totals = (
        cargo.withColumn("tonnes", parse_number("peso_bruto"))
        .groupBy("id_atracacao")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    call_ids = calls.select("id_atracacao").dropna().distinct()
    return call_ids.join(call_totals, "id_atracacao", "left").withColumns(
        {name: zeroifnull(name) for name in measures}
    )
