"""Readers for collections of delimited text files, each with its own header.

A multi-file CSV scan applies one header to all files and silently misaligns reordered columns.
These readers attach each file's header to its rows instead, so one scan can handle any number of
layouts. Files can be stored whole in a table (`FileTable`), as extracted archive blocks
(`BlockTable`) or in a folder (`folders.Folder`).

Files are filtered by path only. Regardless of how many filters are chained, file contents are
shuffled at most once, which both applies the selection and distributes large files across tasks.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from quayline.functions import delimited
from quayline.functions.paths import is_subject_file
from quayline.operators.cleaning import parse_columns, with_columns_no_pushdown
from quayline.schemas import (
    SUBJECTS,
    UNDECLARED,
    Layout,
    declared_fields,
    fields_from_headers,
)

_CHUNK_CHARACTERS = 256 * 1024
# A file stored in a binary column is under 2 GiB, so each section is at most 64 MiB.
_SECTIONS_PER_FILE = 32
_BLOCKS_PER_SECTION = 32
# Composite key distinguishing deliveries of the same path. Only stored blocks have `refresh_id`.
_STORED_FILE_KEY = ("file_path", "download_id", "refresh_id")


class TextFiles(ABC):
    """A collection of delimited files, each identified by a relative `file_path`."""

    @abstractmethod
    def where(self, condition: Column) -> Self:
        """Filter files by a condition on `file_path`."""

    @abstractmethod
    def only(self, paths_df: DataFrame) -> Self:
        """Select the files listed in the `file_path` column of `paths_df`."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row per file with `file_path` and `byte_count`."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return one row per non-empty file with `file_path` and its column names in `header`."""

    @abstractmethod
    def shapes(self) -> DataFrame:
        """Return one row per file with the statistics used for pre-load validation.

        The columns are `file_path`, `header` (null if the file is empty), `valid_encoding` (null if
        it cannot be opened), `data_rows`, and how many of those are `short_rows` and `long_rows`.
        """

    @abstractmethod
    def records(self, **file_columns: Column) -> DataFrame:
        """Return one row per record with `file_path`, `fields` and the given `file_columns`.

        `file_columns` are expressions over `file_path` and `header`, and are not evaluated per row.
        """

    def file_paths(self) -> DataFrame:
        """Return the `file_path` of each file. This may be cheaper than `listing`."""
        return self.listing().select("file_path")

    def of_subjects(self, subjects: Sequence[str] = SUBJECTS) -> Self:
        """Select files that exactly match the expected yearly path for one of `subjects`."""
        return self.where(is_subject_file("file_path", subjects))

    def by_name(self, layout: Layout, **file_columns: Column) -> DataFrame:
        """Union files by column name, ignoring case and order. Missing columns are null.

        The result has `file_columns` (see `records`) followed by the layout's columns. If the
        layout ends with `UNDECLARED`, that map holds any extra columns from the source file.
        """
        declared = declared_fields(layout)
        passthrough_columns = list(file_columns)
        headers = [field.header for field in declared]
        file_columns["positions"] = delimited.header_positions("header", headers)
        exprs = _cell_exprs(
            declared, [f"get(positions, {index})" for index in range(len(declared))]
        )
        if UNDECLARED in layout:
            file_columns["others"] = delimited.extra_column_positions("header", headers)
            exprs.append(
                f"transform_values(others, (name, at) -> {_cell_expr('at')}) AS undeclared"
            )
        return parse_columns(
            self.records(**file_columns).selectExpr(*passthrough_columns, *exprs),
            declared,
        )

    def by_position(self, layout: Layout) -> DataFrame:
        """Union files by position, skipping those whose column count differs from the layout's."""
        records_df = self.records(width=size("header"))
        matching_df = with_columns_no_pushdown(
            records_df, fits=col("width") == len(layout)
        ).where("fits")
        return parse_columns(
            matching_df.selectExpr(*_cell_exprs(layout, range(len(layout)))), layout
        )

    def undeclared_headers(self, known: Layout = ()) -> list[str]:
        """Collect headers not in `known`, ordered by position, for sinks that need every column."""
        rows = (
            undeclared_columns(self.headers(), known)
            .select("position", "header")
            .collect()
        )
        return [header for _, header in sorted(rows)]

    def full_layout(self, known: Layout = (), reserved: Layout = ()) -> Layout:
        """Extend `known` with a string field for each undeclared column, ordered by position.

        Added fields do not collide with the names or headers in `reserved`.
        """
        return (
            *known,
            *fields_from_headers(
                self.undeclared_headers(known), beside=(*known, *reserved)
            ),
        )


def undeclared_columns(
    headers_df: DataFrame, known: Layout, *group_columns: str
) -> DataFrame:
    """Return one row per group and column name in `header` that is not declared in `known`.

    Each row has the lowercase `column_name`, one original spelling as `header`, the minimum
    `position`, and the number of `files` containing the column.
    """
    extra_positions = delimited.extra_column_positions(
        "header", [field.header for field in declared_fields(known)]
    )
    return (
        headers_df.select(
            *group_columns,
            "header",
            explode(extra_positions).alias("column_name", "position"),
        )
        .groupBy(*group_columns, "column_name")
        .agg(
            F.max(get("header", "position")).alias("header"),
            F.min("position").alias("position"),
            count("*").alias("files"),
        )
    )


class _DataFrameBackedFiles(TextFiles):
    """Files whose contents are stored in `df`, optionally restricted to those in `selected_df`."""

    def __init__(self, df: DataFrame, selected_df: DataFrame | None = None):
        self._rows = df
        self._chosen = selected_df

    def where(self, condition: Column) -> Self:
        selected_df = None if self._chosen is None else self._chosen.where(condition)
        return type(self)(self._rows.where(condition), selected_df)

    def records(self, **file_columns: Column) -> DataFrame:
        # Split lines into fields before exploding. Otherwise, Spark would repeat the split for
        # every field reference in a filter.
        parsed_records = transform(delimited.records("body"), delimited.split_fields)
        return (
            self._pieces()
            .withColumn("header", delimited.split_fields("header_line"))
            .withColumns(file_columns)
            .select("file_path", *file_columns, explode(parsed_records).alias("fields"))
        )

    @abstractmethod
    def _pieces(self) -> DataFrame:
        """Return each selected file as one or more small chunks, distributed evenly across tasks.

        The columns are `file_path`, `header_line`, `valid_encoding` and a `body` of data lines.
        """


class FileTable(_DataFrameBackedFiles):
    """Files stored one per row, with `file_path` and `file_bytes` columns."""

    def only(self, paths_df: DataFrame) -> Self:
        return type(self)(
            self._rows, self._of_chosen(paths_df.select("file_path").distinct())
        )

    def listing(self) -> DataFrame:
        sizes_df = self._rows.selectExpr(
            "file_path", "bigint(length(file_bytes)) AS byte_count"
        )
        return self._of_chosen(sizes_df)

    def headers(self) -> DataFrame:
        header_line = delimited.header_line(delimited.decode("file_bytes"))
        return self._of_chosen(
            _split_headers(
                with_columns_no_pushdown(self._rows, header_line=header_line)
            )
        )

    def shapes(self) -> DataFrame:
        # Counting delimiters is cheap, so do it in the scan stage.
        return self._of_chosen(_summarise_file_structure(self._cut()))

    def _pieces(self) -> DataFrame:
        if self._chosen is None:
            return self._cut().hint("rebalance")
        sections_df = _with_sections(self._chosen, last=lit(_SECTIONS_PER_FILE - 1))
        chunks_df = self._cut().withColumn("section", col("pos") % _SECTIONS_PER_FILE)
        # Force a shuffle: a broadcast join would filter the chunks but leave each file in one task.
        return chunks_df.join(
            sections_df.hint("shuffle_hash"), ["file_path", "section"]
        )

    def _cut(self) -> DataFrame:
        # Use an outer explode so Spark does not split each file again to check for an empty array.
        chunks = delimited.split_at_record_boundaries("text", _CHUNK_CHARACTERS)
        return (
            self._rows.withColumn("text", delimited.decode("file_bytes"))
            .withColumns(
                {"valid_encoding": delimited.is_utf8("file_bytes"), "pieces": chunks}
            )
            .withColumn("header_line", delimited.header_line(get("pieces", 0)))
            .select(
                "file_path", "header_line", "valid_encoding", posexplode_outer("pieces")
            )
            .withColumn(
                "body", _extract_data_lines(col("col"), holds_header=col("pos") == 0)
            )
            .drop("col")
        )

    def _of_chosen(self, files_df: DataFrame) -> DataFrame:
        # Use an inner join: Spark would push a semi-join down to the scan and shuffle file bytes.
        return (
            files_df
            if self._chosen is None
            else files_df.join(self._chosen, "file_path")
        )


class BlockTable(_DataFrameBackedFiles):
    """Files stored as small blocks, as returned by `archives.unpack`.

    Selection uses each file's last block, which holds all file metadata, with `content` dropped.
    """

    def only(self, paths_df: DataFrame) -> Self:
        return type(self)(
            self._rows, self._last_blocks().join(paths_df, "file_path", "semi")
        )

    def of_deliveries(self, deliveries_df: DataFrame) -> Self:
        """Select files by joining on all columns of `deliveries_df`, which must be deduplicated."""
        return type(self)(
            self._rows, self._last_blocks().join(deliveries_df, deliveries_df.columns)
        )

    def of_subjects(self, subjects: Sequence[str] = SUBJECTS) -> Self:
        # Stored blocks are partitioned by subject, so this filter enables partition pruning.
        return super().of_subjects(subjects).where(col("subject_name").isin(*subjects))

    def listing(self) -> DataFrame:
        return self._last_blocks().select("file_path", "byte_count")

    def headers(self) -> DataFrame:
        return _split_headers(self._last_blocks())

    def shapes(self) -> DataFrame:
        return _summarise_file_structure(self._pieces())

    def _last_blocks(self) -> DataFrame:
        if self._chosen is not None:
            return self._chosen
        return self._rows.where(col("byte_count").isNotNull()).drop("content")

    def _pieces(self) -> DataFrame:
        if self._chosen is None:
            blocks_df = self._rows.hint("rebalance")
        else:
            section = floor(col("block_no") / _BLOCKS_PER_SECTION)
            key_columns = [
                name for name in _STORED_FILE_KEY if name in self._rows.columns
            ]
            sections_df = _with_sections(self._chosen, last=section).select(
                *key_columns, "section"
            )
            blocks_df = self._rows.withColumn("section", section).join(
                sections_df, sections_df.columns
            )
        body = _extract_data_lines(
            delimited.decode("content"), holds_header=col("holds_header")
        )
        return blocks_df.withColumns(
            {"valid_encoding": delimited.is_utf8("content"), "body": body}
        )


def _with_sections(files_df: DataFrame, last: Column) -> DataFrame:
    return files_df.withColumn("section", explode(sequence(lit(0), last)))


def _summarise_file_structure(chunks_df: DataFrame) -> DataFrame:
    field_counts_df = chunks_df.select(
        "file_path",
        "header_line",
        "valid_encoding",
        delimited.field_count("header_line").alias("width"),
        transform(delimited.records("body"), delimited.field_count).alias("widths"),
    )
    return field_counts_df.groupBy("file_path").agg(
        delimited.split_fields(F.max("header_line")).alias("header"),
        bool_and("valid_encoding").alias("valid_encoding"),
        expr("sum(size(widths)) AS data_rows"),
        expr("sum(size(filter(widths, fields -> fields < width))) AS short_rows"),
        expr("sum(size(filter(widths, fields -> fields > width))) AS long_rows"),
    )


def _extract_data_lines(chunk: Column, holds_header: Column) -> Column:
    """Return a chunk's data lines, or an empty string if no header has been found yet."""
    return (
        when(col("header_line").isNull(), "")
        .when(holds_header, delimited.strip_header(chunk))
        .otherwise(chunk)
    )


def _split_headers(files_df: DataFrame) -> DataFrame:
    non_empty_df = files_df.where(col("header_line").isNotNull())
    return non_empty_df.select(
        "file_path", delimited.split_fields("header_line").alias("header")
    )


def _cell_expr(position: str | int) -> str:
    """Build a SQL expression for the field at `position` (null if empty or out of range)."""
    return f"nullif(get(fields, {position}), '')"


def _cell_exprs(layout: Layout, positions: Sequence[str | int]) -> list[str]:
    return [
        f"{_cell_expr(position)} AS `{field.name}`"
        for field, position in zip(layout, positions)
    ]
