"""Net tonnage reports by commodity, including container contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from quayline.functions.values import parse_positive_number, safe_divide, total
from quayline.operators.joins import skew_safe_join
from quayline.operators.running import (
    sum_after,
    sum_before,
    with_running_aggregates_by_range,
)
from quayline.plans.dimensions import with_port
from quayline.plans.facts import is_containerised


def net_tonnes(
    cargo: DataFrame, contents: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum the cargo fact's positive net weights by `cd_mercadoria` and `group_by` cargo columns.

    The fact table itself is not built. To avoid join fan-out, each movement's rows are counted and
    its contents summed by commodity before the join, and duplicate counts are applied as
    multipliers. As in the fact table, non-containerised cargo counts once per content row if it
    has any.
    """
    commodity = col("cd_mercadoria_conteinerizada").alias("cd_mercadoria")
    content_weights = contents.groupBy("id_carga", commodity).agg(
        total(parse_positive_number("peso_conteinerizado")).alias("declared")
    )
    containerised = (
        cargo.where(is_containerised())
        .groupBy("id_carga", *group_by)
        .agg(count("*").alias("copies"))
        .join(content_weights, "id_carga")
        .selectExpr(*group_by, "cd_mercadoria", "declared * copies AS net")
    )
    fanout_counts = (
        contents.groupBy("id_carga").agg(count("*").alias("copies")).where("copies > 1")
    )
    scaled_weight = parse_positive_number("peso_bruto") * coalesce("copies", lit(1))
    non_containerised = skew_safe_join(
        cargo.where(~is_containerised()), fanout_counts, "id_carga", how="left"
    ).select(*group_by, "cd_mercadoria", scaled_weight.alias("net"))
    by_commodity = containerised.unionByName(non_containerised).groupBy(
        *group_by, "cd_mercadoria"
    )
    return by_commodity.agg(total("net").alias("net_tonnes")).dropna()


def top_per_port(
    cargo: DataFrame, contents: DataFrame, calls: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` commodities by net tonnes for each port and year folder."""
    # Spark applies the rank limit in every task before the shuffle, so the window stays small.
    rank_window = Window.partitionBy("cdtup", "ano_pasta").orderBy(
        desc("net_tonnes"), "cd_mercadoria"
    )
    return (
        net_tonnes(with_port(cargo, calls), contents, ["cdtup", "ano_pasta"])
        .withColumn("commodity_rank", row_number().over(rank_window))
        .where(col("commodity_rank") <= top_n)
        .select("cdtup", "ano_pasta", "commodity_rank", "cd_mercadoria", "net_tonnes")
    )


def pareto_classes(cargo: DataFrame, contents: DataFrame) -> DataFrame:
    """Classify commodities by descending net tonnes: A until 80% of the total, B to 95%, then C."""
    ranked = with_running_aggregates_by_range(
        net_tonnes(cargo, contents),
        keys=[],
        order=[-col("net_tonnes"), "cd_mercadoria"],
        heavier=sum_before(lit(1)),
        before=sum_before("net_tonnes"),
        after=sum_after("net_tonnes"),
    )
    preceding_tonnes = col("before")
    total_tonnes = preceding_tonnes + col("net_tonnes") + col("after")
    abc_class = (
        when(preceding_tonnes * 100 < total_tonnes * 80, "A")
        .when(preceding_tonnes * 100 < total_tonnes * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "cd_mercadoria",
        "net_tonnes",
        (col("heavier") + 1).cast("int").alias("commodity_rank"),
        safe_divide(preceding_tonnes + col("net_tonnes"), total_tonnes).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def port_concentration(
    cargo: DataFrame, contents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each commodity's top port and the Herfindahl index of its port shares."""
    tonnes = col("net_tonnes")
    return (
        net_tonnes(with_port(cargo, calls), contents, ["cdtup"])
        .groupBy("cd_mercadoria")
        .agg(
            count("*").alias("ports"),
            total(tonnes).alias("net_tonnes"),
            F.min(struct(-tonnes, "cdtup"))["cdtup"].alias("top_port"),
            safe_divide(F.max(tonnes), total(tonnes)).alias("top_share"),
            (F.sum(F.pow(tonnes, 2)) / F.pow(total(tonnes), 2)).alias("concentration"),
        )
    )
