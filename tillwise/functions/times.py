"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `timestampdiff` and `unix_seconds` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, floor, hour, make_dt_interval

from tillwise.functions.columns import as_column


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def truncate_to_day(ts: Column | str) -> Column:
    return as_column(ts).cast("date").cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    return truncate_to_day(ts) + make_dt_interval(hours=hour(ts))


def time_bucket(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing `ts`. `duration` is truncated to whole seconds."""
    seconds = (as_column(ts) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")
    return floor(seconds / int(duration.total_seconds()))


def whole_days_until(ts: Column | str, end_date: Column | str) -> Column:
    """Count the full 24-hour days from `ts` to midnight at the start of a later `end_date`."""
    ts = as_column(ts)
    return (
        datediff(end_date, ts.cast("date")) - (ts > truncate_to_day(ts)).cast("int")
    ).cast("long")
