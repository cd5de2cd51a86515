"""Scheduled runs against a shared store, each publishing a log of its warehouse changes."""

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quayline.errors import LoadError, MissingSubjectError
from quayline.plans.load import PORT_CALL_TABLE
from quayline.plans.outcomes import Outcomes
from quayline.plans.run import Locations, run_stages
from quayline.schemas import PORT_CALL_FACT, names
from quayline.sinks.stored_table import StoredTable, publish
from quayline.sinks.warehouse import ParquetWarehouse, TableDefinition
from quayline.storage import FileSystem


class ScheduledPipeline:
    """Updates the raw year folders, the curated folders and `atracacao_fato` as archives arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.outcomes = Outcomes(spark, f"{folder}/outcomes")
        self.warehouse = ParquetWarehouse(spark, f"{folder}/warehouse")
        self.warehouse.create(PORT_CALL_TABLE)
        self._spark = spark
        self._folder = folder

    def run(self, run_name: str, new_downloads: DataFrame) -> None:
        """Process the downloads that arrived since the last run. Runs are idempotent.

        A run with a missing subject or a rejected load is recorded as failed and leaves the table
        unchanged. Its downloads remain available to later runs. Retrying the latest run after any
        failure resumes it.
        """
        history = self.outcomes.all()
        if run_name in dict(history) and not (
            history[-1].step == run_name and history[-1].reason
        ):
            return
        warehouse = _ChangeLoggingWarehouse(self._spark, self._folder, run_name)
        locations = Locations.under(f"{self._folder}/lake")
        with self.outcomes.recording(
            run_name, go_on_after=(LoadError, MissingSubjectError)
        ):
            run_stages(new_downloads, locations, warehouse, run_id=run_name)

    def changes(self) -> DataFrame:
        """Return the change log: the net count change (`row_delta`) per `run_name` and row.

        Summing the deltas over all runs reconstructs the current table.
        """
        folder = f"{self._folder}/changes"
        table = self.warehouse.stored(PORT_CALL_TABLE)
        logs = (
            StoredTable(self._spark, f"{folder}/{name}").read()
            for name in FileSystem(self._spark, folder).children(folder)
            if table.has_batch(unquote(name))
        )
        empty_df = self.warehouse.read(PORT_CALL_TABLE).where(lit(False))
        return reduce(
            DataFrame.union, logs, _compute_row_deltas(empty_df, empty_df, None)
        )


class _ChangeLoggingWarehouse(ParquetWarehouse):
    """Writes a run's change log before the table commit, which publishes both atomically."""

    def __init__(self, spark: SparkSession, folder: str, run_name: str):
        super().__init__(spark, f"{folder}/warehouse")
        self._log_folder = f"{folder}/changes/{quote(run_name, safe='')}"
        self._run_name = run_name

    def replace(self, table: TableDefinition, rows: DataFrame) -> None:
        def log_changes(written: DataFrame) -> None:
            after = written.toDF(*names(table.layout))
            table.check_lengths(after)
            publish(
                _compute_row_deltas(self.read(table), after, self._run_name),
                self._log_folder,
            )

        self.stored(table).replace(
            self._to_stored(table, rows), self._run_name, log_changes
        )


def _compute_row_deltas(
    before: DataFrame, after: DataFrame, run_name: str | None
) -> DataFrame:
    signed = before.withColumn("sign", lit(-1)).union(after.withColumn("sign", lit(1)))
    grouped = signed.groupBy(
        lit(run_name).cast("string").alias("run_name"), *names(PORT_CALL_FACT)
    )
    return grouped.agg(F.sum("sign").alias("row_delta")).where("row_delta <> 0")
