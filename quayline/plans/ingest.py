"""Ingest stage: validate downloaded archives and store their content by site and year."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, when

from quayline.operators.joins import skew_safe_join
from quayline.operators.latest import latest_per_key
from quayline.sinks.stored_table import StoredTable
from quayline.sinks.year_store import DELIVERY_ORDER, YEAR_KEY, YearStore
from quayline.sources import archives
from quayline.sources.archives import is_valid_download
from quayline.sources.pages import YEARS_TO_FETCH, build_manifest
from quayline.sources.text_files import BlockTable, TextFiles
from quayline.storage import materialize

log = logging.getLogger(__name__)


def listed_urls(pages: DataFrame, years: int = YEARS_TO_FETCH) -> DataFrame:
    """Return each distinct archive `url` listed for the first `years` years of any page."""
    return build_manifest(pages, years).selectExpr("archive_url AS url").distinct()


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Return each download's verdict and size, flagging the latest valid one per site and year."""
    validated = materialize(archives.validate_downloads(downloads))
    valid_downloads = validated.where(is_valid_download()).select(
        *YEAR_KEY, *DELIVERY_ORDER
    )
    current = latest_per_key(valid_downloads, YEAR_KEY, DELIVERY_ORDER).selectExpr(
        "download_id", "true AS is_current"
    )
    return (
        validated.select("download_id", "verdict", "member_count", "unpacked_bytes")
        .join(current, "download_id", "left")
        .fillna({"is_current": False})
    )


def summarise_site_health(downloads: DataFrame) -> DataFrame:
    """Summarise each site's attempts, years with no valid download, and latest valid download."""
    yearly_stats = (
        archives.validate_downloads(downloads)
        .groupBy(YEAR_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(~is_valid_download()).alias("refused"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max(when(is_valid_download(), col("fetched_at"))).alias("last_good_at"),
        )
    )
    has_data = col("last_good_at").isNotNull()
    return yearly_stats.groupBy("site").agg(
        *(F.sum(name).alias(name) for name in ("attempts", "refused")),
        count_if(~has_data).alias("years_without_data"),
        F.max(when(has_data, col("ano_pasta"))).alias("newest_year"),
        *(F.max(name).alias(name) for name in ("last_attempt_at", "last_good_at")),
    )


def pending_archives(
    pages: DataFrame, downloads: DataFrame, years: int = YEARS_TO_FETCH
) -> DataFrame:
    """Return the latest URL per site and year, its attempts, and whether none has succeeded."""
    manifest = build_manifest(pages, years, keep=["site", "saved_at", "url"])
    latest_links = materialize(
        latest_per_key(manifest, ["site", "ano"], ["saved_at", "page_id"]).selectExpr(
            "site", "ano", "url AS page_url", "archive_url AS url"
        )
    )
    attempt_stats = (
        archives.validate_downloads(
            skew_safe_join(
                downloads, latest_links.select("url").distinct(), "url", how="semi"
            )
        )
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            bool_and(~is_valid_download()).alias("is_pending"),
        )
    )
    return (
        skew_safe_join(latest_links, attempt_stats, "url", how="left")
        .fillna({"attempts": 0, "is_pending": True})
        .withColumnRenamed("url", "archive_url")
        .select(
            "site",
            "ano",
            "page_url",
            "archive_url",
            "attempts",
            "last_attempt",
            "is_pending",
        )
    )


class DeliveryStore(ABC):
    """Stores the content of the latest valid download for each site and year."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.years = YearStore(spark, folder, partition_by)
        self._verdicts = StoredTable(spark, f"{folder}/verdicts", keys=["download_id"])

    def ingest(
        self,
        downloads: DataFrame,
        batch: object = None,
        *,
        urls: DataFrame | None = None,
    ) -> None:
        """Validate downloads; each valid one overwrites its year unless a later one is stored.

        If `urls` is given (see `listed_urls`), downloads of other URLs are ignored. A `batch` that
        was already ingested is skipped entirely. Without a batch id, `downloads` may be the full
        history: downloads that already passed validation are not reprocessed.

        Downloads are filtered without their binary payloads, so those are shuffled at most once.
        Each archive is validated during extraction.
        """
        if batch is not None and self._verdicts.has_batch(batch):
            return
        pending = unfiltered = downloads.select("download_id", "url")
        if urls is not None:
            pending = skew_safe_join(pending, urls, "url", how="semi")
        if batch is None and self._verdicts.exists():
            pending = pending.join(
                self._verdicts.read().where(is_valid_download()), "download_id", "anti"
            )
        if pending is not unfiltered:
            # Materialize for accurate size statistics: payloads shuffle only for a large id set.
            pending_ids = materialize(pending.select("download_id"))
            downloads = downloads.join(pending_ids, "download_id", "semi")
        batch_id = uuid.uuid4().hex if batch is None else batch
        self._verdicts.append(
            self._refresh(downloads), batch_id, before_commit=self._report
        )

    def refused(self) -> DataFrame:
        """Return the rejected downloads with their `verdict` and `reason`."""
        return (
            self._verdicts.read()
            .where(~is_valid_download())
            .drop("member_count", "unpacked_bytes")
        )

    def _report(self, verdicts: DataFrame) -> None:
        if rejected_count := verdicts.where(~is_valid_download()).count():
            log.warning(
                "refused %d downloads; reasons in %s",
                rejected_count,
                self._verdicts.folder,
            )

    @abstractmethod
    def _refresh(self, downloads: DataFrame) -> DataFrame:
        """Refresh the stored years from `downloads` and return their validation verdicts."""


class RawStore(DeliveryStore):
    """Stores every regular file in each archive, byte for byte."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, partition_by=["subject_name"])

    def files(self) -> TextFiles:
        """Return the stored archive members as year folders, with each site as a root."""
        current_deliveries, blocks = self.years.snapshot()
        return BlockTable(blocks).of_deliveries(current_deliveries)

    def members(self) -> DataFrame:
        """Return one row per stored archive member, with its size and checksum."""
        last_blocks = self.years.read().where(col("byte_count").isNotNull())
        return last_blocks.select(
            *YEAR_KEY, "member_name", "download_id", "byte_count", "sha256"
        )

    def _refresh(self, downloads: DataFrame) -> DataFrame:
        return archives.extract_verdicts(
            self.years.refresh(archives.expand(downloads), _get_valid_deliveries)
        )


class SubjectStore(DeliveryStore):
    """Stores the parsed rows of one subject from each archive."""

    def __init__(self, spark: SparkSession, folder: str, subject: str):
        super().__init__(spark, folder)
        self._subject = subject

    def _refresh(self, downloads: DataFrame) -> DataFrame:
        expanded = materialize(
            archives.expand(downloads, archives.subject_member_name(self._subject))
        )
        latest = latest_per_key(
            _get_valid_deliveries(expanded), YEAR_KEY, DELIVERY_ORDER
        )
        files = BlockTable(expanded).of_deliveries(latest.select("download_id"))
        self.years.refresh(
            archives.parse_subject_rows(files, self._subject), lambda _: latest
        )
        return archives.extract_verdicts(expanded)


def _get_valid_deliveries(expanded: DataFrame) -> DataFrame:
    return (
        archives.extract_verdicts(expanded)
        .where(is_valid_download())
        .drop("url", "verdict", "reason")
    )
