"""Text helpers: joining-date parsing and literal character handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted joining-date layout: one- or two-digit day and month, four-digit year.
DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# White space removed around text: blank, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)


def parse_day_month_year(c: Column) -> Column:
    """Day/month/year text to a date; null for blank text, other layouts and impossible days.

    The text is split into integers and checked against the calendar with plain
    arithmetic, which is about twice as fast as a pattern-based date parser and
    cannot raise on bad input.
    """
    t = strip_blanks(c)
    parts = F.split(t, "/")
    day, month, year = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    valid = t.rlike(DAY_MONTH_YEAR) & month.between(1, 12) & (day >= 1) & (day <= _days_in_month(year, month))
    return F.when(valid, F.make_date(year, month, day))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (strip_blanks(c) == "")


def remove_literal(c: Column, text: str) -> Column:
    """Remove every literal occurrence of ``text``; no pattern syntax is involved."""
    return F.replace(c, F.lit(text), F.lit(""))


def ends_with_ignoring_case(c: Column, suffix: str) -> Column:
    """Lower-cased text ends with ``suffix`` exactly; blanks and accents still count."""
    return F.endswith(F.lower(c), F.lit(suffix.lower()))
