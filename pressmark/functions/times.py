"""Calendar arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_format, expr, lit, pmod, trunc

from pressmark.functions.columns import ColumnOrName, as_column

PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def moment(iso_timestamp: str) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO 8601 string. Invalid input fails before any job starts."""
    return lit(datetime.fromisoformat(iso_timestamp).isoformat()).cast("timestamp_ntz")


def day(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day(time), "week")


def period(time: ColumnOrName, unit: str) -> Column:
    """Format the timestamp as a day, month or year, such as 2021-03-09, 2021-03 or 2021."""
    return date_format(day(time), PERIOD_FORMATS[unit])


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return call_function(
        "div", as_column(time) - moment("1970-01-01"), expr("INTERVAL 1 MICROSECOND")
    )


def time_bucket_start(micros: Column, width_micros: int) -> Column:
    """Round epoch microseconds down to the start of their fixed-width time bucket."""
    return micros - pmod(micros, lit(width_micros))
