"""Shared storage utilities for marker files and scratch space accessible to all executors."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayline.errors import QuaylineError

# A row group is the smallest unit a task can read. Small row groups allow parallel reads of a file
# written by a single task, such as the contents of one large archive.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


class FileSystem:
    """A minimal wrapper around the Hadoop file system for a given folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def children(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        return [path.rpartition("/")[2] for path in self._paths_of(statuses)]

    def matching_files(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        matches = self._paths_of(self._fs.globStatus(self._path(pattern)))
        return [re.sub(r"\A[^:/]+:(?://[^/]*)?", "", path) for path in matches]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise QuaylineError(
                f"could not create {target}; is another job writing there?"
            )

    def _paths_of(self, statuses: object) -> list[str]:
        # Join the paths in the JVM to fetch them in one Py4J call instead of two per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path for path in joined.split("\0") if path]


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nobody has used yet, in the shared folder named by `spark.checkpoint.dir`."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/quayline/{prefix}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return an output path under `output_dir`, falling back to scratch space if it is not set."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else scratch_folder(spark, name)
    )


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as Parquet. The folder must not already exist."""
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy(list(partition_by)).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates lineage and survives executor loss. Unlike `checkpoint()`, it also gives the
    planner accurate size statistics, so the result is only broadcast when it is actually small.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(folder))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(materialize), df)
            for df in dfs
        ]
        return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise QuaylineError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
    return sc.getCheckpointDir()
