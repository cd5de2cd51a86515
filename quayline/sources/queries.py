"""Queries over the pages, archives and year folders in a data folder.

Rejected inputs are recorded under `output_dir`, or in scratch space if it is not set.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from quayline import schemas
from quayline.sinks.stored_table import publish
from quayline.sources import archives, pages
from quayline.sources.tables import Tables
from quayline.sources.text_files import FileTable
from quayline.storage import materialize, output_folder

log = logging.getLogger(__name__)

_REMARK_FIELD = schemas.Field("observacao", "Observação")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive link for each of the first two years on every saved page.

    This is the download manifest for a run. Each year uses the page's first link with the
    publisher's download label and a URL ending in `txt/<year>.zip`. URLs are returned unchanged.
    """
    return pages.build_manifest(Tables(spark, data_dir).pages)


def page_year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year options on each saved page, flagging those that a run would fetch.

    Options come from the page's last drop-down menu, in document order. Placeholders and duplicates
    are kept because they count towards the two-option limit and can explain a skipped year.
    """
    return pages.extract_year_options(Tables(spark, data_dir).pages)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every link on the saved pages, including the year for archive links.

    Links are numbered in document order, excluding those in HTML comments. Use this to debug site
    changes when `archive_manifest` stops finding archives.
    """
    return pages.links(Tables(spark, data_dir).pages)


def archive_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract numbered lines from valid archives, reporting and skipping invalid downloads.

    Superseded downloads, headers and empty lines are included, so any source value can be traced
    to its archive, member and line.
    """
    downloads_df = Tables(spark, data_dir).downloads
    verdicts_df = materialize(archives.validate_downloads(downloads_df))
    _report_rejects(
        verdicts_df.where(~archives.is_valid_download()), "downloads", output_dir
    )
    return archives.explode_numbered_lines(
        archives.unpack(downloads_df, verdicts_df.where(archives.is_valid_download()))
    )


def union_by_position(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union container-content files by position, reporting those with the wrong column count.

    Use this for sources that rename columns but preserve their order. Header names are ignored, so
    values in a reordered file are mapped to the wrong columns.
    """
    layout = schemas.as_string_layout(schemas.CONTENTS)
    files = _landing_files(spark, data_dir).of_subjects(["Carga_Conteinerizada"])
    column_counts_df = files.headers().select(
        "file_path", array_size("header").alias("column_count")
    )
    _report_rejects(
        column_counts_df.where(col("column_count") != len(layout)), "files", output_dir
    )
    return files.by_position(layout)


def union_by_name(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union cargo files by column name, publish them, and return the declared and remark columns.

    Use this for sources that add or reorder columns. Missing columns are filled with null, and all
    values remain raw strings. Any extra columns are stored in the published table's `undeclared`
    map.
    """
    files = _landing_files(spark, data_dir).of_subjects(["Carga"])
    cargo_df = files.by_name(
        (*schemas.as_string_layout(schemas.CARGO), _REMARK_FIELD, schemas.UNDECLARED)
    )
    return publish(cargo_df, output_folder(spark, output_dir, "cargo")).drop(
        schemas.UNDECLARED.name
    )


def _landing_files(spark: SparkSession, data_dir: str) -> FileTable:
    return FileTable(Tables(spark, data_dir).landing_files)


def _report_rejects(rejected_df: DataFrame, label: str, output_dir: str | None) -> None:
    """Write the rejected records and, if there are any, log their count and location."""
    folder = output_folder(rejected_df.sparkSession, output_dir, f"rejected-{label}")
    if count := publish(rejected_df, folder).count():
        log.warning("left out %d %s; details in %s", count, label, folder)
