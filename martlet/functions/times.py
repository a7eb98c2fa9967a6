"""Arithmetic and formatting for timezone-naive timestamps.

All timestamps in the library are ``timestamp_ntz`` values interpreted as UTC. Several built-ins
(``date_format``, ``date_trunc``, ``unix_micros``) convert through the session time zone and shift
timestamps that fall in a daylight-saving gap; the expressions here never do.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    hour,
    lit,
    minute,
    replace,
    substring_index,
    timestamp_add,
    translate,
)

EPOCH = datetime(1970, 1, 1)
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def to_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(to_utc(value).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), time)


def hour_boundaries(start: Column, end: Column) -> Column:
    """Count the hour boundaries between ``start`` and ``end``: 00:59 to 01:01 counts as one."""
    days = datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 24 + hour(end) - hour(start)


def floor_minutes(time: Column, minutes: Column | int) -> Column:
    """Round ``time`` down to the start of its bucket of ``minutes``, aligned to midnight."""
    minute_of_day = hour(time) * 60 + minute(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def format_timestamp(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(time.cast("string"), ".", 1)


def iso_text(time: Column) -> Column:
    """Format ``time`` as ISO 8601, including fractional seconds only if they are non-zero."""
    return replace(time.cast("string"), lit(" "), lit("T"))


def stamp(time: Column) -> Column:
    """Format ``time`` as ``yyyyMMdd_HHmmss``, the format used in ids and run names."""
    return translate(format_timestamp(time), " -:", "_")


def run_stamp(time: datetime) -> str:
    """Return the name of the run at ``time``. Run names sort chronologically."""
    return to_utc(time).strftime(TIMESTAMP_FORMAT)
