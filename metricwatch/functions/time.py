"""Event-time conversions as column expressions (all zone independent)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

MS_PER_HOUR = 3_600_000
# Largest magnitude of epoch milliseconds a timestamp (microseconds in a long) holds.
MAX_EPOCH_MS = 9_223_372_036_854_775


def epoch_ms_to_timestamp(c: Column | str, source_type: DataType | None = None) -> Column:
    """Epoch milliseconds -> timestamp, exact to the millisecond.

    A column that is already a timestamp passes through unchanged, so a field
    declared as Avro ``timestamp-millis`` is not read as a number twice.  A
    value outside the range a timestamp can hold (a corrupt record) gives null
    instead of failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, TimestampType):
        return c
    ms = c.try_cast("long")
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def whole_second_ms(ms: Column) -> Column:
    """Epoch milliseconds with the sub-second part dropped, truncating toward zero."""
    ms = ms.cast("long")
    return ms - (ms % 1000)


def timestamp_to_whole_second_ms(ts: Column) -> Column:
    """Timestamp -> epoch milliseconds cut to whole seconds (toward zero)."""
    return whole_second_ms(F.unix_millis(ts))


def floor_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour in UTC whatever the session time zone."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def local_wall_clock(ms: Column, zone: str) -> Column:
    """Epoch milliseconds as wall-clock time (timestamp_ntz) in ``zone``.

    The UTC wall clock is built by interval arithmetic on a timestamp_ntz, which
    does not depend on the session zone, then shifted with ``convert_timezone``.
    """
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=(ms.cast("decimal(20,3)") / F.lit(1000)).cast("decimal(18,6)")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
