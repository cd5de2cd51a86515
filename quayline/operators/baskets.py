"""Exact association rule mining for item pairs."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, zeroifnull

from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

WIDE_BASKET_THRESHOLD = 32


def mine_pair_rules(
    df: DataFrame,
    *,
    min_baskets: int,
    min_support: Fraction,
    min_confidence: Fraction,
    wide_basket: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return every pairwise association rule that meets all three thresholds.

    `df` must have non-null `basket` and `item`. The result has `antecedent`, `consequent`,
    `basket_count`, `confidence` and `lift`.

    Infrequent items are pruned first, since they cannot appear in a rule. A basket with more than
    `wide_basket` items would still produce a quadratic number of pairs, so an antecedent's wide
    baskets are deferred when they are too few to support a rule on their own. Candidates are then
    generated from its other baskets, and the wide baskets are probed only for those candidates.
    The result is exact.
    """
    basket_items = materialize(df.select("basket", "item").distinct())
    baskets = basket_items.groupBy("basket").agg(
        (count("*") > wide_basket).alias("wide")
    )
    total_baskets = baskets.count()
    basket_items = skew_safe_join(
        basket_items, baskets.where("wide"), "basket", how="left"
    ).fillna({"wide": False})
    min_support_count = max(min_baskets, math.ceil(min_support * total_baskets))
    items = materialize(
        _frequent_items(basket_items, min_support_count, min_confidence)
    )
    is_deferred = expr("wide AND wide_support < needed")
    frequent_basket_items = materialize(
        basket_items.join(items, "item")
        .withColumn("deferred", is_deferred)
        .drop("wide_support")
    )

    antecedents = items.withColumnRenamed("item", "antecedent")
    candidates = materialize(
        _count_direct_pairs(frequent_basket_items)
        .join(antecedents, "antecedent")
        .where("searched + wide_support >= needed")
    )
    pair_counts = (
        candidates.join(
            _count_deferred_pairs(frequent_basket_items, candidates),
            ["antecedent", "consequent"],
            "left",
        )
        .withColumn("basket_count", col("searched") + zeroifnull("probed"))
        .where("basket_count >= needed")
    )
    confidence = col("basket_count") / col("support")
    return pair_counts.select(
        "antecedent",
        "consequent",
        "basket_count",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("consequent_support")).alias("lift"),
    )


def _frequent_items(
    basket_items: DataFrame, min_support_count: int, min_confidence: Fraction
) -> DataFrame:
    """Return the items that appear in at least `min_support_count` baskets.

    `support` counts an item's baskets and `wide_support` counts its wide baskets. `needed` is the
    minimum basket count for a rule with that item as the antecedent.
    """
    min_confidence_count = expr(
        f"(support * {min_confidence.numerator} - 1) div {min_confidence.denominator} + 1"
    )
    return (
        basket_items.groupBy("item")
        .agg(count("*").alias("support"), count_if("wide").alias("wide_support"))
        .where(col("support") >= min_support_count)
        .withColumn("needed", greatest(min_confidence_count, lit(min_support_count)))
    )


def _count_direct_pairs(frequent_basket_items: DataFrame) -> DataFrame:
    """Count pairs in non-deferred baskets, skipping consequents with insufficient support."""
    antecedents = frequent_basket_items.where("NOT deferred").selectExpr(
        "basket", "item AS antecedent", "needed"
    )
    consequents = frequent_basket_items.selectExpr(
        "basket", "item AS consequent", "support AS consequent_support"
    )
    return (
        antecedents.join(consequents, "basket")
        .where("antecedent <> consequent AND consequent_support >= needed")
        .groupBy("antecedent", "consequent", "consequent_support")
        .agg(count("*").alias("searched"))
    )


def _count_deferred_pairs(
    frequent_basket_items: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the candidate pairs in the deferred baskets."""
    deferred_antecedents = frequent_basket_items.where("deferred").selectExpr(
        "basket", "item AS antecedent"
    )
    wide_consequents = frequent_basket_items.where("wide").selectExpr(
        "basket", "item AS consequent"
    )
    return (
        deferred_antecedents.join(
            candidates.select("antecedent", "consequent"), "antecedent"
        )
        .join(wide_consequents, ["basket", "consequent"], "left_semi")
        .groupBy("antecedent", "consequent")
        .agg(count("*").alias("probed"))
    )
