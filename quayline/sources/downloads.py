"""Build `archive_downloads` rows from HTTP downloads or existing archive files."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, unix_seconds, xxhash64

from quayline.functions.times import from_seconds
from quayline.functions.values import parse_year
from quayline.storage import escape_glob_path, materialize

_ATTEMPT_COLUMNS = (
    "site",
    "ano_pasta",
    "url",
    "fetched_at",
    "http_status",
    "file_bytes",
)
_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, file_bytes binary"


def fetch(
    links_df: DataFrame,
    *,
    connections: int = 64,
    timeout_seconds: float = 30,
    open_url: Callable = urllib.request.urlopen,
) -> DataFrame:
    """Download archives on the executors and return one row per attempt, including failures.

    `links_df` has `site`, `ano`, `page_url` and `archive_url` (see `ingest.pending_archives`). Only
    HTTP and HTTPS links with a four-digit year are fetched. The result is eagerly materialized to
    shared storage so that later actions do not repeat the downloads.
    """

    def fetch_archive(
        page_url: str, archive_url: str
    ) -> tuple[int | None, bytes | None]:
        try:
            url = urljoin(page_url, archive_url)
            if urlsplit(url).scheme not in ("http", "https"):
                return None, None
            with open_url(url, timeout=timeout_seconds) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for link in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            status, content = fetch_archive(
                link["page_url"][0].as_py(), link["url"][0].as_py()
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            yield (
                link.append_column("fetched_at", pa.array([now]))
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("file_bytes", pa.array([content], pa.binary()))
            )

    requests_df = links_df.select(
        "site",
        parse_year("ano").alias("ano_pasta"),
        "page_url",
        col("archive_url").alias("url"),
    ).dropna()
    schema = f"{requests_df.schema.toDDL()}, {_RESPONSE_SCHEMA}"
    return materialize(
        _with_download_id(
            requests_df.repartition(connections).mapInArrow(fetch_batches, schema)
        )
    )


def from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `<site>/<year>.<kind>` files under a folder as downloads.

    `fetched_at` is the file's modification time. Archive bytes are not loaded into rows, so they
    are never shuffled or subject to row size limits. PyArrow later streams each archive from its
    `stored_at` URI and must have access to that storage.
    """
    binary_df = spark.read.load(
        escape_glob_path(folder), format="binaryFile", recursiveFileLookup=True
    )
    files_df = binary_df.selectExpr(
        "path",
        "modificationTime",
        "_metadata.file_path AS stored_at",
        "binary(NULL) AS file_bytes",
    )
    path_pattern = r"/([^/]+)/([0-9]{4})[.][^/]+\z"
    attempts_df = files_df.where(col("path").rlike(path_pattern)).withColumns(
        {
            "site": regexp_extract("path", path_pattern, 1),
            "ano_pasta": parse_year(regexp_extract("path", path_pattern, 2)),
            "url": col("path"),
            "fetched_at": from_seconds(unix_seconds("modificationTime")),
            "http_status": lit(200),
        }
    )
    return _with_download_id(attempts_df, "stored_at")


def _with_download_id(attempts_df: DataFrame, *extra_columns: str) -> DataFrame:
    download_id = xxhash64("site", "ano_pasta", "url", "fetched_at")
    return attempts_df.select(
        download_id.alias("download_id"), *_ATTEMPT_COLUMNS, *extra_columns
    )
