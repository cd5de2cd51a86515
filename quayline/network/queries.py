"""Query entry points that run the network analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayline.network import berth_codes, routes
from quayline.sources.tables import Tables


def place_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ports, river landings and foreign places by their importance in the cargo network.

    The score is PageRank after 20 iterations, with routes weighted by movement count. A place ranks
    highly if important places ship to it, and all scores sum to 1.
    """
    return routes.compute_place_pagerank(Tables(spark, data_dir).cargo)


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cargo network's connected components, such as rivers with no link to the sea.

    Places are in the same component if any path of movements connects them, ignoring direction.
    Each component is identified by its smallest place code.
    """
    return routes.find_route_components(Tables(spark, data_dir).cargo)


def legs_from_main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in shipping legs, from the busiest origin to every place.

    Legs follow the direction of the cargo. The leg count measures how remote a place is from the
    hub, and is null for unreachable places.
    """
    return routes.hub_distances(Tables(spark, data_dir).cargo)


def berth_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve berth codes and names that change over time to physical berths.

    Codes that ever shared a name within a port refer to the same berth. Group by `canonical_id`,
    the smallest of those codes, to track a berth across code changes.
    """
    return berth_codes.canonical_codes(Tables(spark, data_dir).calls)
