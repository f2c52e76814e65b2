"""Date and time helpers. Dates are always computed in UTC, regardless of the session time zone."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column; `to_date` would use the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert a `unix_micros` value to a UTC datetime. Collecting timestamps directly would lose the time zone."""
    return _EPOCH + timedelta(microseconds=micros)


def elapsed_ms(start_time: float) -> int:
    """Return the milliseconds elapsed since `start_time`, a `time.monotonic` value."""
    return int(1000 * (time.monotonic() - start_time))


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Derive the ten date dimension columns from `full_date`."""
    # Names depend only on the month and the weekday, so they are formatted from dates in 2001,
    # which began on a Monday. Formatting the date itself would fail in a time zone that skipped it.
    return dates_df.selectExpr(
        "bigint(year(full_date)) * 10000 + month(full_date) * 100 + day(full_date) AS date_key",
        "full_date",
        "smallint(day(full_date)) AS day_number",
        "smallint(month(full_date)) AS month_number",
        "date_format(make_date(2001, month(full_date), 15), 'MMMM') AS month_name",
        "smallint(quarter(full_date)) AS quarter_number",
        "smallint(year(full_date)) AS year_number",
        "smallint(weekday(full_date) + 1) AS day_of_week_number",
        "date_format(make_date(2001, 1, weekday(full_date) + 1), 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )
