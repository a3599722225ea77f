"""Date and time functions in UTC. Spark's built-in equivalents use the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing `date`."""
    return date_sub(date, weekday(date))
