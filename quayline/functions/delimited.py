"""Column expressions for parsing semicolon-delimited text.

Lines end in LF or CRLF and empty lines are skipped. A field may be double-quoted, with embedded
quotes escaped by doubling, and may then contain line breaks. Values are not trimmed, and an empty
field is null.

`from_csv` requires one schema for all rows and cannot distinguish too few fields from too many.
Here every file has its own header, so each line is split into an array instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    concat,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from quayline.functions.values import column

_UP_TO_HEADER = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"\G({_QUOTED}|[^;]*+);"
_WHOLE_QUOTED_FIELD = r'"(?<![^;]")(?:[^"]++|"")*+"(?![^;])'
_OPEN_QUOTE = r'"(?<![^;\n]")(?:[^"\n]++|"")*+(?:\n|\z)'
_LINE_END = r"(?:\r?\n|\z)"
_VALUE = rf"(?>{_QUOTED}(?=;|{_LINE_END})|(?:[^;\r\n]++|\r(?!\n))*+)"
_RECORD = rf"{_VALUE}(?:;{_VALUE})*+"
_CHARACTERS_PER_RECORD = 256


def decode(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(column(content).cast("string"))


def is_utf8(content: Column | str) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(column(content).cast("string"))


def header_line(text: Column | str) -> Column:
    """Return the first non-empty line after any byte-order mark, or null if there is none."""
    return nullif(regexp_extract(text, _UP_TO_HEADER, 1), lit(""))


def strip_header(text: Column | str) -> Column:
    """Return the text after the header line."""
    return substr(text, length(regexp_extract(text, _UP_TO_HEADER, 0)) + 1)


def has_unclosed_quote(text: Column | str) -> Column:
    """Check whether any line appears to end inside quotes. If not, no record is multiline."""
    return column(text).rlike(_OPEN_QUOTE)


def split_at_record_boundaries(text: Column | str, chunk_size: int) -> Column:
    """Split text at record boundaries into an array of chunks of about `chunk_size` characters.

    The first chunk always contains the header, regardless of leading empty lines.
    """
    prefix = r"(?s)(?:\A[\uFEFF\r\n]++)?"
    lines_pattern = rf"{prefix}.{{1,{chunk_size}}}+[^\n]*+\n?"
    records_per_chunk = max(chunk_size // _CHARACTERS_PER_RECORD, 1)
    records_pattern = (
        rf"(?!\z){prefix}(?:{_RECORD}{_LINE_END}){{1,{records_per_chunk}}}+"
    )
    return (
        when(octet_length(text) <= chunk_size, array(text))
        .when(
            has_unclosed_quote(text), regexp_extract_all(text, lit(records_pattern), 0)
        )
        .otherwise(regexp_extract_all(text, lit(lines_pattern), 0))
    )


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF. A trailing newline produces an empty final element."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def records(text: Column | str) -> Column:
    """Split text into non-empty records without line endings. Quoted fields may span lines."""
    multiline_records = regexp_extract_all(text, lit(f"({_RECORD}){_LINE_END}"), 1)
    return array_remove(
        when(has_unclosed_quote(text), multiline_records).otherwise(split_lines(text)),
        "",
    )


def field_count(line: Column | str) -> Column:
    """Count the fields that `split_fields` would return, without building the array."""

    def count_delimiters(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(";")))

    line = column(line)
    unquoted = regexp_replace(line, _WHOLE_QUOTED_FIELD, "")
    return (
        when(line.contains('"'), count_delimiters(unquoted)).otherwise(
            count_delimiters(line)
        )
        + 1
    )


def split_fields(line: Column | str) -> Column:
    """Split a line into fields and unquote them. Lines without quotes skip the regex."""
    line = column(line)
    raw_fields = regexp_extract_all(concat(line, lit(";")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ";")
    )


def header_positions(header: Column | str, column_names: Sequence[str]) -> Column:
    """Return each column's first 0-based index in the header, ignoring case, or -1 if absent."""

    def find_positions(names: Column) -> Column:
        return transform(
            _lowercase_names(column_names), lambda name: array_position(names, name) - 1
        )

    return _apply_to_lowercase_header(header, find_positions).cast("array<int>")


def extra_column_positions(
    header: Column | str, known_columns: Sequence[str]
) -> Column:
    """Map each unknown, non-empty header name, lowercased, to its first 0-based index."""

    def find_positions(names: Column) -> Column:
        extra_names = array_except(names, _lowercase_names(["", *known_columns]))
        positions = transform(extra_names, lambda name: array_position(names, name) - 1)
        return map_from_arrays(extra_names, positions.cast("array<int>"))

    return _apply_to_lowercase_header(header, find_positions)


def _lowercase_names(names: Sequence[str]) -> Column:
    return split(lower(lit("\n".join(names))), "\n")


def _apply_to_lowercase_header(
    header: Column | str, function: Callable[[Column], Column]
) -> Column:
    # Bind the header to a lambda argument so it is split once rather than once per name.
    return transform(array(transform(header, lambda name: lower(name))), function)[0]


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
