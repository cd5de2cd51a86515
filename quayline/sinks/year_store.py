"""Raw storage that exposes exactly one delivery per site and year."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayline.operators.joins import skew_safe_join
from quayline.operators.latest import latest_per_key
from quayline.sinks.stored_table import StoredTable

YEAR_KEY = ["site", "ano_pasta"]
DELIVERY_ORDER = ["fetched_at", "download_id"]

# A download ingested twice is stored twice; `refresh_id` ensures that only one copy is read.
_VERSION_KEY = ["download_id", "refresh_id"]


class YearStore:
    """Year-partitioned raw data, with a ledger tracking the current delivery per site and year.

    A refresh writes only the redelivered years and then updates the ledger atomically. Until then
    readers see the complete previous data, and an empty delivery still clears its year.
    Spark's dynamic partition overwrite provides neither guarantee.

    Files are partitioned by year and then by the columns in `partition_by`. Site is not a
    partition column because there are many sites and most are small.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self._ledger = StoredTable(spark, f"{folder}/ledger")
        self._rows = StoredTable(
            spark, f"{folder}/years", partition_by=["ano_pasta", *partition_by]
        )

    def refresh(
        self, df: DataFrame, get_valid_deliveries: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write `df`, then make the latest valid delivery current for each site and year.

        Each row must have an `ano_pasta` and a `download_id`. The written rows are returned and
        also passed to `get_valid_deliveries`, which must return the eligible deliveries with their
        `site`, `ano_pasta`, `fetched_at`, `download_id` and any extra ledger columns. Rows from
        other deliveries are never read, and re-ingesting a delivery is idempotent.
        """
        refresh_id, written_dfs = uuid.uuid4().hex, []
        tagged_df = df.withColumn("refresh_id", lit(refresh_id))
        self._rows.append(tagged_df, refresh_id, before_commit=written_dfs.append)
        candidates = get_valid_deliveries(*written_dfs).withColumns(
            {"refresh_id": lit(refresh_id), "stored": lit(False)}
        )
        if self._ledger.exists():
            candidates = candidates.unionByName(
                self._ledger.read().withColumn("stored", lit(True))
            )
        current_deliveries = latest_per_key(
            candidates, YEAR_KEY, [*DELIVERY_ORDER, "stored"]
        )
        self._ledger.replace(current_deliveries.drop("stored"))
        return written_dfs[0]

    def standing(self) -> DataFrame:
        """Return the current delivery for each site and year."""
        return self._ledger.read().drop("refresh_id")

    def snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Return the current deliveries' version keys and all stored rows, joinable on them."""
        # Read the ledger first: the rows it references are always committed before it.
        return self._ledger.read().select(_VERSION_KEY), self._rows.read()

    def read(self) -> DataFrame:
        """Read the rows of the current deliveries."""
        return self._standing_rows().drop("refresh_id")

    def compact(self) -> list[str]:
        """Rewrite the store with only the current deliveries and return the obsolete folders."""
        self._rows.replace(self._standing_rows())
        return self._rows.obsolete_folders() + self._ledger.obsolete_folders()

    def _standing_rows(self) -> DataFrame:
        current_keys, df = self.snapshot()
        return skew_safe_join(df, current_keys, *_VERSION_KEY, how="semi")
