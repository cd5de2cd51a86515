"""Validate and extract downloaded ZIP, TAR and gzipped TAR archives on the executors.

`downloads_df` has the schema of the `archive_downloads` table, plus an optional `stored_at` URI.
When that is set, tasks stream the archive from storage instead of reading `file_bytes`. Members are
extracted to rows and never written under their own names, so names such as `../x` cannot cause
path traversal.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    format_string,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.functions import delimited, paths
from quayline.schemas import SUBJECT_LAYOUTS
from quayline.sources import members
from quayline.sources.members import ARCHIVE_ERRORS, BLOCK_BYTES
from quayline.sources.text_files import BlockTable

# The `subject_name` of the trailer row emitted after each download's blocks.
TRAILER = "closing"

_SUMMARY_SCHEMA = "member_count bigint, unpacked_bytes bigint, fault string"
_DELIVERY_COLUMNS = ("site", "ano_pasta", "download_id")
_REQUEST_COLUMNS = ("url", "fetched_at", "http_status")
_EXPANDED_SCHEMA = (
    "site string, ano_pasta int, download_id bigint, member_name string, block_no bigint, "
    "first_line_no bigint, header_line string, holds_header boolean, content binary, "
    "byte_count bigint, sha256 string, "
    f"url string, fetched_at timestamp_ntz, http_status int, summary struct<{_SUMMARY_SCHEMA}>"
)
_BLOCKS_PER_BATCH = 512


def archive_kind(url: Column | str) -> Column:
    """Return `zip`, `tar` or `tar.gz` from the URL's extension (case-sensitive), otherwise null."""
    return nullif(regexp_extract(url, r"[.](zip|tar|tar[.]gz)\z", 1), lit(""))


def validate_downloads(downloads_df: DataFrame) -> DataFrame:
    """Validate each download and return its metadata with a `verdict` and rejection `reason`.

    The verdict is the first match among `http_error`, `unsupported`, `corrupt` and `good`. Valid
    downloads also include the `member_count` and `unpacked_bytes` of their regular files.
    """
    summary_type = pa.struct(to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA)))

    def summarise_archive(
        content: bytes | None, stored_at: str | None, kind: str | None
    ) -> dict:
        if kind is None:
            return {}
        with members.open_archive(content, stored_at) as archive:
            try:
                return members.success_summary(members.verify(archive, kind))
            except ARCHIVE_ERRORS as error:
                return members.error_summary(error)

    @arrow_udf(_SUMMARY_SCHEMA)
    def summarise_udf(contents: pa.Array, uris: pa.Array, kinds: pa.Array) -> pa.Array:
        archives = (
            [value.as_py() for value in row] for row in zip(contents, uris, kinds)
        )
        return pa.array(
            [summarise_archive(*archive) for archive in archives], summary_type
        )

    # Mark as nondeterministic so predicate pushdown on the verdict does not run the UDF twice.
    summary = summarise_udf.asNondeterministic()(
        "file_bytes", _stored_at(downloads_df), _archive_kind_if_fetched()
    )
    return _assign_verdicts(downloads_df.withColumn("summary", summary))


def extract_verdicts(expanded_df: DataFrame) -> DataFrame:
    """Return the same results as `validate_downloads`, using the trailer rows from `expand`."""
    return _assign_verdicts(expanded_df.where(col("subject_name") == TRAILER))


def _assign_verdicts(summary_df: DataFrame) -> DataFrame:
    is_http_ok = col("http_status").eqNullSafe(200)
    kind = archive_kind("url")
    verdict = (
        when(~is_http_ok, "http_error")
        .when(kind.isNull(), "unsupported")
        .when(col("summary.fault").isNotNull(), "corrupt")
        .otherwise("good")
    )
    reason = (
        when(col("http_status").isNull(), "no response")
        .when(~is_http_ok, format_string("HTTP status %d", "http_status"))
        .when(kind.isNull(), "not a .zip, .tar or .tar.gz URL")
        .otherwise(col("summary.fault"))
    )
    return summary_df.select(
        "download_id",
        "site",
        "ano_pasta",
        "url",
        "fetched_at",
        verdict.alias("verdict"),
        reason.alias("reason"),
        "summary.member_count",
        "summary.unpacked_bytes",
    )


def is_valid_download() -> Column:
    """Return a predicate matching downloads that passed validation."""
    return col("verdict") == "good"


def expand(
    downloads_df: DataFrame,
    member: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Validate and extract each download in one pass into line-aligned blocks and a `TRAILER` row.

    Each block includes its member's header line, so a large member can be parsed in parallel after
    a write or shuffle. A member's `file_path` is `<site>/<ano_pasta>/<member_name>`, and its
    `subject_name` is `other` unless that matches a subject's expected path.

    If `member` is set, only that member's content is returned. A corrupt archive may emit blocks
    before the error is detected, so only use downloads that `extract_verdicts` marks as `good`.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EXPANDED_SCHEMA))

    def expand_download(download: dict) -> Iterator[dict]:
        delivery = {name: download[name] for name in _DELIVERY_COLUMNS}
        summary = {}
        if kind := download["kind"]:
            with members.open_archive(
                download["file_bytes"], download["stored_at"]
            ) as archive:
                member_sizes = {}
                try:
                    for block in members.iter_blocks(
                        archive, kind, download["only"], block_bytes
                    ):
                        member_sizes[block.member_name] = block.byte_count
                        yield delivery | block._asdict()
                    summary = members.success_summary(member_sizes)
                except ARCHIVE_ERRORS as error:
                    summary = members.error_summary(error)
        yield delivery | {name: download[name] for name in _REQUEST_COLUMNS} | {
            "summary": summary
        }

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_slices = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        rows = itertools.chain.from_iterable(
            expand_download(*row.to_pylist()) for row in row_slices
        )
        while batch := list(itertools.islice(rows, _BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    path = format_string("%s/%d/%s", "site", "ano_pasta", "member_name")
    subject = (
        when(col("member_name").isNull(), TRAILER)
        .when(paths.is_subject_file("file_path"), paths.extract_subject("file_path"))
        .otherwise("other")
    )
    return (
        downloads_df.withColumn("stored_at", _stored_at(downloads_df))
        .withColumns(
            {"kind": _archive_kind_if_fetched(), "only": lit(member).cast("string")}
        )
        .select(
            *_DELIVERY_COLUMNS,
            *_REQUEST_COLUMNS,
            "file_bytes",
            "stored_at",
            "kind",
            "only",
        )
        .mapInArrow(expand_batches, _EXPANDED_SCHEMA)
        .withColumn("file_path", path)
        .withColumn("subject_name", subject)
    )


def unpack(
    downloads_df: DataFrame,
    valid_df: DataFrame,
    member: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the blocks from `expand` for downloads whose `download_id` is in `valid_df`."""
    selected_df = downloads_df.join(
        valid_df.select("download_id"), "download_id", "left_semi"
    )
    return expand(selected_df, member, block_bytes).where(
        col("member_name").isNotNull()
    )


def subject_member_name(subject: str) -> Column:
    """Build the expected archive member name for a subject."""
    return format_string("%d%s.txt", "ano_pasta", lit(subject))


def parse_subject_rows(files: BlockTable, subject: str) -> DataFrame:
    """Parse a subject's extracted files, prepending `site`, `ano_pasta` and `download_id`."""
    return files.by_name(
        SUBJECT_LAYOUTS[subject], **{name: col(name) for name in _DELIVERY_COLUMNS}
    )


def explode_numbered_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into lines numbered from 1 within each member, including empty lines."""
    text = col("text")
    has_bom = (col("first_line_no") == 1) & text.startswith("\N{BYTE ORDER MARK}")
    trailing_newline = when(text.endswith("\n"), 1).otherwise(0)
    return (
        blocks_df.hint("rebalance")
        .withColumn("text", delimited.decode("content"))
        .withColumn("text", when(has_bom, substr(text, lit(2))).otherwise(text))
        .withColumn("lines", when(text != "", delimited.split_lines(text)))
        .select(
            "download_id",
            "member_name",
            "first_line_no",
            posexplode(F.slice("lines", 1, array_size("lines") - trailing_newline)),
        )
        .selectExpr(
            "download_id",
            "member_name",
            "first_line_no + pos AS line_no",
            "col AS line_text",
        )
    )


def _stored_at(df: DataFrame) -> Column:
    return col("stored_at") if "stored_at" in df.columns else lit(None).cast("string")


def _archive_kind_if_fetched() -> Column:
    return when(col("http_status") == 200, archive_kind("url"))
