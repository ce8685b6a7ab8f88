"""Parsing the feed's day.month.year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale day as written on the till: one- or two-digit day and month, four-digit year from 0001.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}$"


def parse_day_month_year(text: Column | str) -> Column:
    """The calendar day a day.month.year text denotes, or null.

    Null when the text has any other shape (other separators, two-digit years, white
    space) or names no real day, such as 31.02.2014. The parts are turned round and cast,
    which takes far less time than a date format.
    """
    col = F.col(text) if isinstance(text, str) else text
    day_month = F.substring_index(col, ".", 2)
    iso = F.concat_ws("-", F.substring_index(col, ".", -1), F.substring_index(day_month, ".", -1), F.substring_index(col, ".", 1))
    return F.when(col.rlike(DAY_MONTH_YEAR_PATTERN), iso.try_cast("date"))


def month_number(day: Column | str, first_year: int = 2013) -> Column:
    """Month counter of a day: 0 for January of ``first_year``."""
    col = F.col(day) if isinstance(day, str) else day
    return ((F.year(col) - F.lit(first_year)) * 12 + F.month(col) - 1).cast("bigint")
