"""Calendar fields in UTC.

Spark's timestamp functions depend on the session time zone. These use epoch seconds instead, so
profiles are identical on every cluster.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    elt,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
)

from bylines.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400

# Full English weekday names in ISO order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def article_time() -> Column:
    """Return an article's publication time, falling back to its crawl time."""
    return coalesce("published_time", "crawl_time")


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def utc_instant(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp literal."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def iso_weekday(time: ColumnOrName) -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(time)) + 1


def weekday_name(day_number: Column) -> Column:
    """Return the full English name of an ISO weekday number, or null for null input."""
    return elt(day_number, *map(lit, WEEKDAYS))
