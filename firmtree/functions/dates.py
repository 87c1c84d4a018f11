"""Date, time and snapshot name helpers. All use UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmtree.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def snapshot_name(feed: ColumnOrName, snapshot_date: ColumnOrName) -> Column:
    """The name of a feed's snapshot of one day, such as ``heads_2025-04-01.json``."""
    return F.concat(
        feed, F.lit("_"), F.date_format(snapshot_date, "yyyy-MM-dd"), F.lit(".json")
    )


def parse_day(text: str) -> date | None:
    """Parse a strict YYYY-MM-DD date, returning None for any other input."""
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None
