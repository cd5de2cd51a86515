"""Change detection between consecutive deliveries of the same year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, struct, when

from quayline.functions.times import to_seconds
from quayline.operators.running import max_before, time_block, with_running_aggregates
from quayline.sinks.year_store import DELIVERY_ORDER, YEAR_KEY
from quayline.sources import archives
from quayline.sources.text_files import BlockTable
from quayline.storage import materialize


def cargo_changes(downloads: DataFrame) -> DataFrame:
    """Return the movements `added`, `removed` or `changed` between consecutive valid downloads.

    Movements are compared by their sets of (commodity, gross weight) pairs. The sets are never
    collected: each pair is flagged with the downloads it appears in, and a pair found in only one
    of the two is a difference.
    """
    comparison_sides = materialize(
        _pair_consecutive_downloads(downloads).selectExpr(
            "download_id AS later_id",
            "previous_download_id",
            "stack(2, download_id, true, previous_download_id, false) AS (download_id, is_later)",
        )
    )
    blocks = archives.unpack(
        downloads, comparison_sides, archives.subject_member_name("Carga")
    )
    movements = archives.parse_subject_rows(BlockTable(blocks), "Carga")
    movement_keys = ["later_id", "previous_download_id", "id_carga"]
    pair_presence = (
        movements.where(col("id_carga").isNotNull())
        .join(comparison_sides, "download_id")
        .groupBy(*movement_keys, "cd_mercadoria", "peso_bruto")
        .agg(
            bool_or("is_later").alias("now"), bool_or(~col("is_later")).alias("before")
        )
    )
    change_kind = (
        when(~bool_or("before"), "added")
        .when(~bool_or("now"), "removed")
        .when(bool_or(col("now") != col("before")), "changed")
    )
    return (
        pair_presence.groupBy(*movement_keys)
        .agg(change_kind.alias("change_kind"))
        .where(col("change_kind").isNotNull())
        .selectExpr(
            "later_id AS download_id", "id_carga", "previous_download_id", "change_kind"
        )
    )


def _pair_consecutive_downloads(downloads: DataFrame) -> DataFrame:
    """Return the ID pairs of consecutive valid downloads for each site and year."""
    valid_downloads = materialize(
        archives.validate_downloads(downloads)
        .where(archives.is_valid_download())
        .select(*YEAR_KEY, *DELIVERY_ORDER)
    )
    with_previous = with_running_aggregates(
        valid_downloads,
        YEAR_KEY,
        order=DELIVERY_ORDER,
        block=time_block(to_seconds("fetched_at")),
        previous=max_before(struct(*DELIVERY_ORDER)),
    )
    return with_previous.where(col("previous").isNotNull()).selectExpr(
        "download_id", "previous.download_id AS previous_download_id"
    )
