"""The streaming jobs exposed as queries over a data folder.

Each query replays whole tables through its job in several batches, restarting it in between, and
returns the final stored result. The job's tables and checkpoint are written under `output_dir`,
which should be a new folder, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayline.functions.times import to_seconds
from quayline.sources.tables import Tables
from quayline.storage import output_folder
from quayline.streaming import jobs
from quayline.streaming.replay import replay


def stream_archive_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh raw year folders as downloads arrive.

    Downloads may arrive in any order: a failed one, or one older than what is stored, is ignored.
    Returns the current delivery for each site and year, with its size.
    """
    feeds = {"archive_downloads": Tables(spark, data_dir).downloads}
    folder = output_folder(spark, output_dir, "archive_refresh")
    return replay(jobs.archive_refresh, feeds, folder, order=col("download_id"))


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load curated port-call files as they appear, each exactly once.

    Files are validated and cleaned as in the batch load, but appended, so new calls are available
    without waiting for a full reload. Returns the loaded table.
    """
    feeds = {"curated_files": Tables(spark, data_dir).curated_files}
    folder = output_folder(spark, output_dir, "warehouse_load")
    return replay(jobs.warehouse_load, feeds, folder, order=to_seconds("modified_at"))


def stream_port_call_join(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Left-join the call and duration streams within a thirty-day match window.

    Either report may arrive first. A call with no durations in its window is emitted with nulls,
    and rows that can no longer match are evicted, which bounds the state.
    """
    tables = Tables(spark, data_dir)
    calls = tables.calls.select(
        "id_atracacao", "cdtup", "data_inicio_operacao", "recebido_em"
    )
    # A far-future heartbeat signals end of stream, which flushes the remaining unmatched calls.
    final_heartbeat = spark.sql(
        "SELECT make_timestamp_ntz(10001, 1, 1, 0, 0, 0) AS recebido_em"
    )
    feeds = {
        "atracacao": calls,
        "tempos_atracacao": tables.durations,
        jobs.HEARTBEATS: final_heartbeat,
    }
    folder = output_folder(spark, output_dir, "port_call_join")
    joined = replay(jobs.port_call_join, feeds, folder, order=to_seconds("recebido_em"))
    jobs.close(spark, folder)
    return joined


def stream_cargo_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cargo records, however often and however late they are resent.

    Duplicates would double-count tonnage downstream. A revision differs in at least one value, so
    it counts as a distinct record. Each record includes the time it was first received.
    """
    tables = Tables(spark, data_dir)
    return _replay_in_received_order(
        jobs.cargo_dedup, tables, output_dir, carga=tables.cargo
    )


def stream_port_tonnage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each port's reported tonnes in sliding four-week windows.

    A window starts every Monday and counts cargo by when it was received, so a drop or spike in a
    port's reports is visible within days.
    """
    tables = Tables(spark, data_dir)
    feed = tables.cargo.select("id_atracacao", "peso_bruto", "recebido_em")
    return _replay_in_received_order(jobs.port_tonnage, tables, output_dir, carga=feed)


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily arrival counts per port, counting reports over thirty days late separately.

    No report is dropped for lateness. The two counts show how much of a day's traffic was reported
    on time.
    """
    tables = Tables(spark, data_dir)
    feed = tables.calls.select("cdtup", "data_chegada", "recebido_em")
    return _replay_in_received_order(
        jobs.daily_arrivals, tables, output_dir, atracacao=feed
    )


def stream_arrival_bunches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each port's arrivals into sessions, merging those that a late report connects.

    A session ends when no ship arrives for more than 24 hours, so it is a period in which the port
    had no idle day. Returns each session's first arrival, last arrival and report count.
    """
    tables = Tables(spark, data_dir)
    feed = tables.calls.select("cdtup", "data_chegada", "recebido_em")
    return _replay_in_received_order(
        jobs.arrival_bunches, tables, output_dir, atracacao=feed
    )


def stream_berth_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest known call per berth from out-of-order reports.

    Calls are ordered by berthing time, so a late report of an older call does not overwrite a newer
    one. Returns one row per berth, with the ship's berthing time and, if known, departure time.
    """
    tables = Tables(spark, data_dir)
    feed = tables.calls.select(
        "id_berco", "id_atracacao", "data_atracacao", "data_desatracacao", "recebido_em"
    )
    return _replay_in_received_order(
        jobs.berth_status, tables, output_dir, atracacao=feed
    )


def _replay_in_received_order(
    build_job: jobs.JobBuilder,
    history: Tables,
    output_dir: str | None,
    **feeds: DataFrame
) -> DataFrame:
    folder = output_folder(history.spark, output_dir, build_job.__name__)
    return replay(
        build_job, feeds, folder, order=to_seconds("recebido_em"), history=history
    )
