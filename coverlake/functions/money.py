"""Exact decimal arithmetic on salaries."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

from coverlake.functions.columns import ColumnOrName, as_column

SALARY_TYPE = "decimal(18,2)"
PAYROLL_TYPE = "decimal(38,2)"
MEAN_SALARY_TYPE = "decimal(22,6)"


def as_payroll(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal wide enough for any sum, replacing null with 0.00."""
    return coalesce(as_column(amount), lit(0)).cast(PAYROLL_TYPE)


def mean_salary(payroll: ColumnOrName, paid_count: ColumnOrName) -> Column:
    """Divide payroll by the count of positive salaries, rounding half up; null if there are none.

    Valid salaries are never negative, so the payroll is also the sum of the positive salaries.
    """
    return try_divide(as_payroll(payroll), as_column(paid_count)).cast(MEAN_SALARY_TYPE)


def to_cents(salary: ColumnOrName) -> Column:
    return (as_column(salary) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(18,0)") / 100).cast(SALARY_TYPE)
