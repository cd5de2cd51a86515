"""Strict parsers for string values in the source data.

Values that do not exactly match the expected format become null. Results are independent of ANSI
mode and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    try_divide,
    when,
)

# Sentinel value that the publisher substitutes for outliers.
OUTLIER_MARKER = "Valor Discrepante"

# Missing-value tokens that spreadsheet and dataframe tools write to text files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
PLACEHOLDERS = (OUTLIER_MARKER, *MISSING_TOKENS)

NUMBER_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

_YEAR = "(?!0000)[0-9]{4}"
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UNSIGNED = "[0-9]{1,12}(?:,[0-9]{1,6})?"


def column(value: Column | str) -> Column:
    """Coerce a column name or Column to a Column."""
    return col(value) if isinstance(value, str) else value


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this does not allow a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column | str) -> Column:
    """A zero-padded, real `dd/MM/yyyy HH:mm:ss` as a zone-free timestamp."""
    text = column(text)
    iso_text = concat(
        concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)),
        text.substr(11, 9),
    )
    is_well_formed = matches(text, f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR} {_CLOCK}")
    return when(is_well_formed, iso_text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM-ddTHH:mm:ss.SSS` string (the curated format) as `timestamp_ntz`."""
    pattern = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T{_CLOCK}[.][0-9]{{3}}"
    return _cast_if_matches(text, pattern, "timestamp_ntz")


def parse_month(text: Column | str) -> Column:
    """Parse a valid `yyyy-MM` string as the first day of that month."""
    return _cast_if_matches(text, f"{_YEAR}-[0-9]{{2}}", "date")


def parse_number(text: Column | str) -> Column:
    """Parse a weight or duration with a decimal comma, such as `-12,5`, as an exact decimal."""
    return _parse_decimal_if_matches(text, f"-?{_UNSIGNED}")


def parse_positive_number(text: Column | str) -> Column:
    """Like `parse_number`, but also return null for zero and negative values."""
    return _parse_decimal_if_matches(text, f"(?=[0,]*+[1-9]){_UNSIGNED}")


def parse_id(text: Column | str) -> Column:
    """Parse 1 to 18 digits as a bigint."""
    return _cast_if_matches(text, "[0-9]{1,18}", "bigint")


def parse_year(text: Column | str) -> Column:
    """Parse exactly four digits as an int."""
    return _cast_if_matches(text, "[0-9]{4}", "int")


def parse_flag(text: Column | str) -> Column:
    """Parse exactly `true` or `false` as a boolean."""
    return _cast_if_matches(text, "true|false", "boolean")


def parse_as(text: Column | str, field_type: str) -> Column:
    """Parse a raw string with the parser for the given `Field` type."""
    parsers = {
        "string": column,
        "bigint": parse_id,
        "int": parse_year,
        "boolean": parse_flag,
        "timestamp_ntz": parse_iso_time,
    }
    return parsers[field_type](text)


def is_missing_token(name: str) -> Column:
    """Check whether the named column exactly equals a missing-value token."""
    return _is_in(name, MISSING_TOKENS)


def is_placeholder(name: str) -> Column:
    """Check whether the named column equals a missing-value token or the outlier marker."""
    return _is_in(name, PLACEHOLDERS)


def total(value: Column | str) -> Column:
    """Sum decimals exactly and cast to `TOTAL_TYPE`, the type shared by all reports."""
    return F.sum(value).cast(TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Like `total`, but return zero when there are no non-null values."""
    return coalesce(total(value), lit(0))


def sum_where(condition: Column, count: Column | str) -> Column:
    """Sum `count` over the rows matching `condition`; other rows contribute zero."""
    return F.sum(when(condition, column(count)).otherwise(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = column(text)
    return when(matches(text, pattern), text.try_cast(data_type))


def _parse_decimal_if_matches(text: Column | str, pattern: str) -> Column:
    normalized = replace(text, lit(","), lit("."))
    return when(matches(text, pattern), normalized.try_cast(NUMBER_TYPE))


def _is_in(name: str, constants: tuple[str, ...]) -> Column:
    # `Column.isin` makes one JVM call per constant, which adds up on wide tables.
    escaped_name = name.replace("`", "``")
    literals = ", ".join(f"'{constant}'" for constant in constants)
    return expr(f"`{escaped_name}` IN ({literals})")
