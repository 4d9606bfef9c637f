"""Helpers for calendar months represented as ``yyyyMM`` strings or consecutive integers.

A *month index* counts months from January of year 0, so month arithmetic is integer arithmetic and
needs neither dates nor a time zone.
"""

from itertools import groupby

from pyspark.sql import Column

from coverlake.functions.columns import ColumnOrName, as_column, integer_divide


def parse_month_index(month: str) -> int:
    """Parse a ``yyyyMM`` parameter into a month index."""
    if not (len(month) == 6 and month.isdigit() and 1 <= int(month[4:]) <= 12):
        raise ValueError(f"{month!r} is not a month in the form yyyyMM")
    return int(month[:4]) * 12 + int(month[4:]) - 1


def month_index(month: ColumnOrName) -> Column:
    """Convert a column of valid ``yyyyMM`` strings to month indexes."""
    yyyymm = as_column(month).try_cast("int")
    return (integer_divide(yyyymm, 100) * 12 + yyyymm % 100 - 1).cast("int")


def month_index_to_year(index: ColumnOrName) -> Column:
    return integer_divide(index, 12).cast("int")


def format_month_index(index: ColumnOrName) -> Column:
    """Format a month index as a ``yyyyMM`` string."""
    return (month_index_to_year(index) * 100 + as_column(index) % 12 + 1).cast("string")


def is_six_digits(month: ColumnOrName) -> Column:
    # "$" would also match before a trailing newline.
    return as_column(month).rlike(r"\A[0-9]{6}\z")


def is_calendar_month(month: ColumnOrName) -> Column:
    """Return whether a string is six ASCII digits ending in 01 to 12; null for null input."""
    return as_column(month).rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")


def is_raw_month_in_years(month: ColumnOrName, years: range) -> Column:
    """Return whether ``normalise_code`` would yield a valid month in ``years``; null for null input.

    Uses a single regex on the raw string, because Spark re-evaluates the normalisation for every
    reference in a filter.
    """
    decade_patterns = (
        f"{decade:03d}[{''.join(str(year % 10) for year in decade_years)}]"
        for decade, decade_years in groupby(years, lambda year: year // 10)
    )
    return as_column(month).rlike(
        rf"\A *(?:{'|'.join(decade_patterns)})(?:0[1-9]|1[0-2])(?:\.0)? *\z"
    )
