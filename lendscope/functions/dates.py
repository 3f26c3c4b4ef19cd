"""Date parsing for the application's day-month-year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.text import full_match

_DMY = r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"


def parse_day_month_year(text: Column) -> Column:
    """Parse 'd-m-yyyy' (day and month of one or two digits) into a DATE.

    Anything else, an impossible calendar date (such as 31-02-...), year 0 or null
    gives null. No white space is allowed.
    """
    ok = full_match(text, _DMY)
    day = F.regexp_extract(text, _DMY, 1)
    month = F.regexp_extract(text, _DMY, 2)
    year = F.regexp_extract(text, _DMY, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(ok & (year.cast("int") >= 1), parsed)


def age_in_years(birth_text: Column, as_of: Column) -> Column:
    """Whole years from birth date to ``as_of``: days / 365, truncated; leap days ignored."""
    days = F.datediff(as_of, parse_day_month_year(birth_text))
    return (days / F.lit(365.0)).cast("int")
