"""The cargo network: places are nodes, and each movement is a leg from origin to destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from quayline.operators import graphs
from quayline.storage import materialize


def build_edges(cargo: DataFrame) -> DataFrame:
    """Build directed edges between places, weighted by movement count and excluding self-loops."""
    return (
        cargo.where(col("origem") != col("destino"))
        .groupBy(col("origem").alias("source"), col("destino").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_place_pagerank(cargo: DataFrame) -> DataFrame:
    """Compute the PageRank of each place. The scores sum to 1."""
    return graphs.pagerank(build_edges(cargo)).toDF("place_code", "score")


def find_route_components(cargo: DataFrame) -> DataFrame:
    """Return each place with the minimum place code and the size of its connected component."""
    return graphs.connected_components(build_edges(cargo)).toDF(
        "place_code", "component_code", "component_size"
    )


def hub_distances(cargo: DataFrame) -> DataFrame:
    """Return the minimum leg count from the busiest origin to each place; null if unreachable."""
    edges = materialize(build_edges(cargo))
    origins = edges.groupBy("source").agg(F.sum("weight").alias("movements"))
    busiest_origin = origins.orderBy(desc("movements"), "source").first()
    hub = busiest_origin.source if busiest_origin else None
    places = edges.selectExpr("stack(2, source, target) AS node").distinct()
    return places.join(graphs.hop_counts(edges, hub), "node", "left").select(
        col("node").alias("place_code"),
        lit(hub).cast("string").alias("hub_code"),
        col("hops").alias("legs"),
    )
