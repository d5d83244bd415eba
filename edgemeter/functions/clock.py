"""Time arithmetic on epoch seconds.

Jobs group and compare times as integers and format them only for output. Formatting uses
``TIMESTAMP_NTZ`` values, so results do not depend on the session or system time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    translate,
    unix_seconds,
)

from edgemeter.functions.columns import ColumnOrName, as_column

MINUTE = 60
BUCKET = 300
HOUR = 3600
DAY = 86400
BUCKETS_PER_DAY = DAY // BUCKET

MIN_VALID_EPOCH_SECONDS = 365 * DAY
"""Start of 1971. Earlier buckets come from servers whose clocks were not set."""


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def to_millis(seconds: ColumnOrName) -> Column:
    """Convert fractional seconds to the nearest integer millisecond, rounding ties up."""
    return floor(as_column(seconds) * 1000 + 0.5)


def to_local_timestamp(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc = timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return utc if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc)


def format_timestamp(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    return to_local_timestamp(seconds, zone).cast("string")


def format_date(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd`` in UTC."""
    return date_from_unix_date(floor(as_column(seconds) / DAY)).cast("string")


def format_hour(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-ddTHH`` in UTC, safe for use as a directory name."""
    return translate(substring(format_timestamp(seconds), 1, 13), " ", "T")


def format_month(seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM`` in UTC."""
    return substring(format_date(seconds), 1, 7)


def arrival_date() -> Column:
    """Return the UTC date on which a message reached the broker."""
    return format_date(unix_seconds("arrived_at")).alias("arrival_date")


def arrival_window_start(window_seconds: int) -> Column:
    """Return the start, in epoch seconds, of the tumbling window in which a message arrived."""
    return floor_to(unix_seconds("arrived_at"), window_seconds)
