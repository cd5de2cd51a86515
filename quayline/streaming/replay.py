"""Backfill a streaming job by replaying stored tables in arrival order."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, percentile_approx

from quayline.sources.tables import Tables
from quayline.storage import FileSystem, write_parquet
from quayline.streaming.jobs import Inbox, JobBuilder, start

DEFAULT_NUM_BATCHES = 3


def replay(
    build_job: JobBuilder,
    feeds: Mapping[str, DataFrame],
    folder: str,
    *,
    order: Column,
    history: Tables | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run a job in a new folder on all the rows of its feeds, and return its result.

    `feeds` maps table names to DataFrames. The first is range-partitioned on the integer expression
    `order` into batches of about equal size, and the others use the same boundaries. Each batch is
    moved to the inbox and the job is started, resuming from its checkpoint as a scheduled job would.
    """
    primary_df = next(iter(feeds.values()))
    spark = primary_df.sparkSession
    fs = FileSystem(spark, folder)
    # Files within a batch are unordered, so the job must read them in a single micro-batch.
    inbox = Inbox(spark, f"{folder}/inbox", history, batch_bytes=sys.maxsize)

    fractions = [(index + 1) / batches for index in range(batches)]
    quantiles = percentile_approx(order, fractions, accuracy=100)
    row_count, upper_bounds = primary_df.agg(count("*"), quantiles).first()
    boundaries = sorted(set(upper_bounds[:-1])) if row_count else []
    batch_number = sum(
        ((order > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for table, df in feeds.items():
        write_parquet(
            df.withColumn("batch", batch_number), f"{folder}/due/{table}", ["batch"]
        )
        if row_count:
            fs.make_folder(inbox.folder_of(table))
        else:
            # With no rows, an empty file still triggers a batch, which creates the job's tables.
            write_parquet(df.where(lit(False)), inbox.folder_of(table))

    job = build_job(inbox, folder)
    for index in range(len(boundaries) + 1):
        for table in feeds:
            if fs.exists(staged_path := f"{folder}/due/{table}/batch={index}"):
                fs.move(staged_path, f"{inbox.folder_of(table)}/batch={index}")
        start(spark, job, folder).awaitTermination()
    return job.result()
