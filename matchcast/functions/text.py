"""Normalisation and parsing of free-text codes, names and numbers from the source feeds."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks. ``F.trim`` removes spaces only."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def code(text: Column | str) -> Column:
    """Trim and upper-case a team or position code to match the lookup tables."""
    return F.upper(trim_whitespace(text))


def name_key(name: Column | str) -> Column:
    """Normalise a team name to lower-case a-z, digits and single spaces, for use as a join key across feeds."""
    cleaned = F.regexp_replace(F.lower(name), "[^a-z0-9 ]+", "")
    return F.coalesce(F.trim(F.regexp_replace(cleaned, " {2,}", " ")), F.lit(""))


def contains_any(text: Column | str, words: Sequence[str]) -> Column:
    """Check whether the text contains any of ``words`` as a substring, ignoring case. ``words`` must be lower-case."""
    lowered = F.lower(text)
    return reduce(or_, (lowered.contains(word) for word in words))


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` digits as an integer. Return null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("int"))
