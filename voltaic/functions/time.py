"""Calendar parts of timestamps in UTC, whatever the session time zone.

Spark takes day, month, hour and date of a timestamp in the session time
zone.  The fleet's times are defined in UTC, so these helpers first turn
the instant into its UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    # Counted from the epoch: a session zone's clock shows some hours twice.
    seconds = (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    return F.to_date(utc_wall(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall(ts))


def utc_day(ts: Column) -> Column:
    """Day of month in UTC."""
    return F.dayofmonth(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall(ts))


def utc_minute(ts: Column) -> Column:
    return F.minute(utc_wall(ts))
