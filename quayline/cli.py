"""Turn yearly port-statistics archives into curated facts, warehouse tables and reports."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayline.catalog import all_queries
from quayline.errors import LoadError, QuaylineError
from quayline.plans.ingest import RawStore, pending_archives
from quayline.plans.load import DATASETS, load_dataset
from quayline.plans.outcomes import Outcomes
from quayline.plans.run import Locations, run_stages
from quayline.plans.transform import export_cargo, export_port_calls
from quayline.sinks.jdbc import JdbcWarehouse
from quayline.sinks.stored_table import StoredTable
from quayline.sinks.warehouse import ParquetWarehouse, Warehouse
from quayline.sources import downloads
from quayline.sources.folders import Folder
from quayline.sources.pages import YEARS_TO_FETCH
from quayline.sources.tables import TABLE_SCHEMAS
from quayline.sources.year_folders import NEWEST_YEARS, YearFolders
from quayline.storage import FileSystem, escape_glob_path, scratch_folder
from quayline.streaming import jobs

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 if the job failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayline").setLevel(logging.INFO)
    try:
        options.command(options)
    except QuaylineError:
        log.exception("the job failed")
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    commands = {
        "fetch": (_fetch, _add_fetch_arguments),
        "run": (_run, _add_run_arguments),
        "transform": (_transform, _add_transform_arguments),
        "load": (_load, _add_load_arguments),
        "stream": (_stream, _add_stream_arguments),
        "compact": (_compact, _add_compact_arguments),
        "query": (_run_query, _add_query_arguments),
        "list": (_list_queries, _add_list_arguments),
    }
    parser = ArgumentParser(prog="quayline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, add_arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        add_arguments(subparser)
    return parser


def _add_fetch_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="Parquet table of saved pages")
    parser.add_argument(
        "--downloads", required=True, help="Parquet folder to add the attempts to"
    )
    parser.add_argument(
        "--years-to-fetch", type=int, default=YEARS_TO_FETCH, help="per page"
    )


def _fetch(options: Namespace) -> None:
    """Download the listed archives that have no successful download yet."""
    spark = _get_spark_session()
    FileSystem(spark, options.downloads).make_folder(options.downloads)
    pages = _table(spark, "download_pages", options.pages)
    previous_downloads = _table(spark, "archive_downloads", options.downloads)
    pending = pending_archives(pages, previous_downloads, options.years_to_fetch).where(
        "is_pending"
    )
    downloads.fetch(pending).write.parquet(options.downloads, mode="append")


def _add_run_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--downloads", help="Parquet table of download attempts")
    source.add_argument(
        "--archives", help="folder of <site>/<year>.zip, .tar or .tar.gz files"
    )
    parser.add_argument(
        "--pages", help="Parquet table of saved pages; ingest only their links"
    )
    parser.add_argument(
        "--output", required=True, help="folder for raw, curated and run records"
    )
    parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    parser.add_argument(
        "--years-to-fetch", type=int, default=YEARS_TO_FETCH, help="per page"
    )
    parser.add_argument(
        "--years", type=int, default=NEWEST_YEARS, help="newest, per site"
    )
    _add_warehouse_arguments(parser)


def _run(options: Namespace) -> None:
    """Ingest archives, build both curated facts and load the port calls."""
    spark = _get_spark_session()
    if options.archives:
        archive_downloads = downloads.from_folder(spark, options.archives)
    else:
        archive_downloads = _table(spark, "archive_downloads", options.downloads)
    run_stages(
        archive_downloads,
        Locations.under(options.output),
        _create_warehouse(spark, options),
        pages=_table(spark, "download_pages", options.pages) if options.pages else None,
        years_to_fetch=options.years_to_fetch,
        years_to_transform=options.years,
        run_id=options.run_id,
    )


def _add_transform_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw", required=True, help="folder of <year>/<year><subject>.txt"
    )
    parser.add_argument(
        "--many-roots", action="store_true", help="it has a folder per site"
    )
    parser.add_argument("--encoding", default="UTF-8", help="of the text files")
    parser.add_argument(
        "--years", type=int, default=NEWEST_YEARS, help="newest, per site"
    )
    parser.add_argument(
        "--curated", required=True, help="folder for the two curated datasets"
    )


def _transform(options: Namespace) -> None:
    """Build both curated facts from year folders of text files."""
    raw = Folder(
        _get_spark_session(),
        options.raw,
        is_root=not options.many_roots,
        encoding=options.encoding,
    )
    year_folders = YearFolders.newest(raw, options.years)
    export_port_calls(year_folders, f"{options.curated}/atracacao")
    export_cargo(year_folders, f"{options.curated}/carga")


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--curated", required=True, help="folder of the curated datasets"
    )
    parser.add_argument(
        "--many-roots", action="store_true", help="it has a folder per site"
    )
    parser.add_argument("--dataset", choices=DATASETS, default="atracacao")
    parser.add_argument("--table", help="table name, if not the dataset's usual one")
    parser.add_argument(
        "--report", required=True, help="folder for verdicts and added columns"
    )
    _add_warehouse_arguments(parser)


def _load(options: Namespace) -> None:
    """Replace a warehouse table with a curated dataset."""
    spark = _get_spark_session()
    files = Folder(spark, options.curated, is_root=not options.many_roots)
    warehouse = _create_warehouse(spark, options)
    report = load_dataset(
        files, options.dataset, warehouse, options.report, options.table
    )
    if not report.accepted_files:
        raise LoadError(f"no readable file of {options.dataset} in {options.curated}")


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=jobs.JOBS)
    parser.add_argument(
        "--inbox", required=True, help="folder of growing <table>.parquet folders"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--batch-bytes", type=int, default=jobs.BATCH_BYTES, help="per table"
    )
    parser.add_argument("--disorder-days", type=float, help="of port_call_join's feeds")


def _stream(options: Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    spark = _get_spark_session()
    build_job = jobs.JOBS[options.job]
    if options.disorder_days is not None:
        if build_job is not jobs.port_call_join:
            raise QuaylineError(f"{options.job} takes rows in any order")
        build_job = partial(build_job, disorder=timedelta(days=options.disorder_days))
    job = build_job(
        jobs.Inbox(spark, options.inbox, batch_bytes=options.batch_bytes),
        options.output,
    )
    jobs.start(spark, job, options.output, every=options.every).awaitTermination()


def _add_compact_arguments(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--raw", help="the raw folder of a run")
    target.add_argument("--table", help="the folder of a stored table")


def _compact(options: Namespace) -> None:
    """Compact a store to drop superseded rows, and print the folders that can then be expired."""
    spark = _get_spark_session()
    store = (
        RawStore(spark, options.raw).years
        if options.raw
        else StoredTable(spark, options.table)
    )
    for folder in store.compact():
        print(folder)


def _add_query_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=all_queries(), metavar="name")
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--keep", help="new folder for the tables, reports and models it stores"
    )


def _run_query(options: Namespace) -> None:
    """Run a named query on a folder of input tables and write its rows as Parquet."""
    spark = _get_spark_session()
    query = all_queries()[options.name]
    if "output_dir" not in inspect.signature(query).parameters:
        if options.keep:
            raise QuaylineError(
                f"{options.name} stores nothing to keep besides its result"
            )
        query(spark, options.data).write.parquet(options.output)
        return
    artifact_dir = options.keep or scratch_folder(spark, options.name)
    if FileSystem(spark, artifact_dir).children(artifact_dir):
        raise QuaylineError(f"{artifact_dir} is not empty")
    query(spark, options.data, output_dir=artifact_dir).write.parquet(options.output)
    Outcomes(spark, f"{artifact_dir}/outcomes").raise_failures()


def _add_list_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--long", action="store_true", help="describe each query in full"
    )


def _list_queries(options: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        print(
            f"{name}:",
            f"{description}\n" if options.long else description.splitlines()[0],
        )


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="folder for Parquet warehouse tables")
    target.add_argument("--jdbc-url", help="database for the warehouse tables")
    parser.add_argument(
        "--jdbc-properties", type=Path, help="local file of key=value lines"
    )


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.warehouse:
        return ParquetWarehouse(spark, options.warehouse)
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and line[0] != "#"
    )
    return JdbcWarehouse(spark, options.jdbc_url, properties)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("quayline").getOrCreate()


def _table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(escape_glob_path(path))
