"""Entity resolution that maps historical berth codes to physical berths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, trim

from quayline.operators.graphs import connected_components
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize


def canonical_codes(calls: DataFrame) -> DataFrame:
    """Map each berth code to its berth's canonical (smallest) code and number of codes.

    Codes refer to the same berth if they ever shared a name within a port, directly or
    transitively. Each code is linked only to the smallest code with that name, which avoids
    generating all pairs.
    """
    join_keys = ["cdtup", "name"]
    normalized_name = nullif(lower(trim("berco")), lit(""))
    berth_names = materialize(
        calls.where(col("id_berco").isNotNull())
        .select("id_berco", "cdtup", "berco")
        .distinct()
        .select("id_berco", "cdtup", normalized_name.alias("name"))
    )
    min_codes = berth_names.groupBy(join_keys).agg(F.min("id_berco").alias("target"))
    edges = skew_safe_join(berth_names, min_codes, *join_keys).selectExpr(
        "id_berco AS source", "target"
    )
    components = connected_components(edges.where("source <> target"))
    codes = berth_names.select("id_berco").distinct()
    return codes.join(components, col("id_berco") == col("node"), "left").select(
        "id_berco",
        coalesce("component", "id_berco").alias("canonical_id"),
        coalesce("component_size", lit(1)).alias("code_count"),
    )
