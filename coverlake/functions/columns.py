"""Small helpers for combining column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_true(flags: Iterable[ColumnOrName]) -> Column:
    """Return whether every flag is true. Null counts as false, so the result is never null."""
    return coalesce(reduce(operator.and_, map(as_column, flags)), lit(False))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic."""
    return call_function("div", as_column(dividend), lit(divisor))
