"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

Spark's `unix_timestamp`, `timestampdiff` and `date_trunc` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, lpad, month, trunc, year

from quayline.functions.values import column, parse_time

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_seconds(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` or date to whole wall-clock seconds since the epoch."""
    return (column(timestamp).cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert wall-clock epoch seconds to `timestamp_ntz`; the inverse of `to_seconds`."""
    return expr(_EPOCH) + column(seconds).cast("interval second")


def parse_seconds(text: Column | str) -> Column:
    """Parse `dd/MM/yyyy HH:mm:ss` as wall-clock epoch seconds, or null if invalid."""
    return to_seconds(parse_time(text))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(column(timestamp).cast("date"), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert an index from `month_number` to the first day of that month."""
    return add_months(expr("DATE '1970-01-01'"), column(month_index) - 1970 * 12)


def month_label(timestamp: Column | str) -> Column:
    """Format the month as a zero-padded string, `01` to `12`."""
    return lpad(month(timestamp).cast("string"), 2, "0")
