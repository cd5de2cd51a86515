"""Build and maintenance jobs, exposed as queries over a data directory.

Jobs that write do so under `output_dir`, which should be a new directory, or in scratch space if it
is omitted, and return the output as read back from storage. A rejected load leaves its table
unchanged, and the query still returns that table. The failure and its reason are recorded in
`outcomes` under `output_dir`, where `Outcomes` reads them; the `query` command then fails.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayline import schemas
from quayline.functions.times import time_literal
from quayline.functions.values import parse_time
from quayline.operators.cleaning import nullify_placeholders
from quayline.plans import changes, dimensions, facts, ingest, other_subjects
from quayline.plans.incremental import CurrentCallsTable, IncrementalCargoFact
from quayline.plans.scheduled import ScheduledPipeline
from quayline.schemas import UNDECLARED, Field, Layout
from quayline.sinks.stored_table import StoredTable, publish
from quayline.sources.tables import Tables
from quayline.sources.text_files import FileTable
from quayline.storage import output_folder, scratch_folder

_FOLDER_YEAR = Field("ano_pasta", "AnoPasta", "int")


def scheduled_run_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline once per calendar year of downloads and return the port call change log.

    Downstream systems can apply these changes instead of reloading `atracacao_fato`. Each distinct
    row has a `run_year` and a `row_delta`, the net number of copies inserted or deleted. A failed
    run produces no changes and does not block later runs.
    """
    downloads = Tables(spark, data_dir).downloads
    pipeline = ScheduledPipeline(spark, output_dir or scratch_folder(spark, "runs"))
    for year in _collect_distinct_years(downloads.select(F.year("fetched_at"))):
        pipeline.run(str(year), _filter_by_fetch_year(downloads, year))
    change_log = pipeline.changes().withColumn("run_name", col("run_name").cast("int"))
    return change_log.withColumnRenamed("run_name", "run_year")


def ingest_listed_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives listed on saved pages into raw year folders.

    The latest valid download for a site and year replaces all of that year's files. Returns one row
    per stored member with its size and SHA-256, so the store can be checked against its source.
    """
    tables = Tables(spark, data_dir)
    store = ingest.RawStore(spark, output_folder(spark, output_dir, "raw"))
    store.ingest(tables.downloads, urls=ingest.listed_urls(tables.pages))
    return store.members()


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listed archives a restarted ingest still needs to fetch.

    Returns one row per site and year with the URL from the latest page, its download attempts,
    and `is_pending`, which is true until an attempt yields a valid archive.
    """
    tables = Tables(spark, data_dir)
    return ingest.pending_archives(tables.pages, tables.downloads).drop("page_url")


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every download and flag the current one for each site and year.

    The verdict explains why a year is missing or stale: the request failed (`http_error`), the
    format is `unsupported`, or the archive is `corrupt`.
    """
    return ingest.audit_downloads(Tables(spark, data_dir).downloads)


def site_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise download outcomes and data freshness per site.

    A failed download leaves existing data in place, so a broken site raises no error. Alert on
    `years_without_data`, or when `last_good_at` lags behind `last_attempt_at`.
    """
    return ingest.summarise_site_health(Tables(spark, data_dir).downloads)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cargo movements that each redelivered year added, removed or changed.

    Publishers revise past years without notice. Each valid download is compared with the previous
    one on commodity and gross weight, to explain why figures changed between two runs.
    """
    return changes.cargo_changes(Tables(spark, data_dir).downloads)


def year_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the raw cargo table, with one batch per calendar year of downloads.

    A valid download overwrites only the rows for its own site and year. Returns the final table,
    in which each row identifies its source download.
    """
    downloads = Tables(spark, data_dir).downloads
    store = ingest.SubjectStore(
        spark, output_folder(spark, output_dir, "raw-cargo"), "Carga"
    )
    for year in _collect_distinct_years(downloads.select(F.year("fetched_at"))):
        store.ingest(_filter_by_fetch_year(downloads, year), batch=year)
    return store.years.read()


def full_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all years of container contents, then overwrite the table with the latest two.

    Unlike `year_refresh`, a delivery that is not scoped to a year also deletes the years missing
    from it. Readers see the old table until the new one is complete.
    """
    contents = Tables(spark, data_dir).contents.drop("recebido_em")
    folder = output_folder(spark, output_dir, "contents")
    store = StoredTable(spark, folder, partition_by=["ano_pasta"])
    store.replace(contents)
    delivered_years = _collect_distinct_years(contents.select("ano_pasta"))[-2:]
    store.replace(contents.where(col("ano_pasta").isin(delivered_years)))
    return store.read()


def cargo_with_port_calls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the cargo fact table enriched with port, state and period, partitioned by year.

    These columns come from the latest report of each movement's port call, so analysts need no
    further join and duplicate reports do not double-count cargo.
    """
    tables = Tables(spark, data_dir)
    enriched = facts.enrich_cargo_with_calls(
        tables.cargo, tables.contents, tables.calls
    )
    folder = output_folder(spark, output_dir, "cargo-with-calls")
    return publish(enriched, folder, partition_by=["ano_inicio_operacao"])


def other_subject_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a typed fact table for each subject with no declared schema, such as occupancy rates.

    Column names come from the file headers and types are inferred from the values. Returns all the
    tables unioned by name, with each row's subject, root and year folder.
    """
    tables = Tables(spark, data_dir)
    files = FileTable(tables.landing_files.union(tables.other_subject_files))
    published = other_subjects.publish_facts(
        files, output_folder(spark, output_dir, "facts")
    )
    return other_subjects.union_facts(spark, published)


def port_call_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each year folder's reports into a table with one current row per port call.

    The most recently received report replaces the entire row, regardless of batch order. Reports
    with a null id cannot be merged and are quarantined.
    """
    calls = Tables(spark, data_dir).calls
    current = CurrentCallsTable(
        spark, output_folder(spark, output_dir, "current-calls")
    )
    for year in _collect_distinct_years(calls.select("ano_pasta")):
        current.merge(calls.where(col("ano_pasta") == year), batch=year)
    return current.read()


def cargo_fact_incremental(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the cargo fact table incrementally, one calendar year of received rows at a time.

    The result equals `cargo_fact`, but each batch joins only the affected movements and appends
    only the new rows, so the history is never rebuilt.
    """
    tables = Tables(spark, data_dir)
    fact = IncrementalCargoFact(spark, output_folder(spark, output_dir, "cargo-fact"))
    received_times = tables.cargo.select("recebido_em").union(
        tables.contents.select("recebido_em")
    )
    for year in _collect_distinct_years(received_times.select(F.year("recebido_em"))):
        fact.advance(tables.cargo, tables.contents, through=_end_of_year(year))
    return fact.read()


def berth_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each berth's name and terminal history, with validity periods.

    This type 2 slowly changing dimension supports point-in-time lookups of a port call's berth.
    The current version has a null `valid_to`.
    """
    versions = dimensions.build_berth_history(Tables(spark, data_dir).calls)
    return publish(versions, output_folder(spark, output_dir, "berths"))


def port_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one canonical record per port.

    A port's name, town and region are repeated on each of its calls, sometimes with errors. Each
    attribute takes its most frequent value.
    """
    ports = dimensions.build_port_dimension(Tables(spark, data_dir).calls)
    return publish(ports, output_folder(spark, output_dir, "ports"))


def _filter_by_fetch_year(downloads: DataFrame, year: int) -> DataFrame:
    start = time_literal(datetime(year, 1, 1))
    end = time_literal(_end_of_year(year))
    return downloads.where(col("fetched_at").between(start, end))


def _collect_distinct_years(years_df: DataFrame) -> list[int]:
    """Return the sorted distinct years, or [1970] for empty input so the table is still created."""
    return sorted(year for (year,) in years_df.distinct().collect()) or [1970]


def _end_of_year(year: int) -> datetime:
    return datetime.max.replace(year=year)
