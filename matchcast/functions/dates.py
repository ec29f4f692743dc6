"""Strict date parsing and UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions.numeric import as_column
from matchcast.functions.text import trim_whitespace, parse_unsigned_int

MICROS_PER_DAY = 86_400_000_000
UNKNOWN_HOUR = -1


def iso_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date. Return null for invalid input, such as 'TBD' or 30 February."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as a timestamp. Return null for invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(date) * MICROS_PER_DAY)


def kickoff_hour(gametime: Column | str) -> Column:
    """Extract the hour from a local ``HH:MM`` string, or return ``UNKNOWN_HOUR`` if it cannot be parsed."""
    hour = trim_whitespace(F.substring_index(gametime, ":", 1))
    return F.coalesce(parse_unsigned_int(hour, max_digits=2), F.lit(UNKNOWN_HOUR))
