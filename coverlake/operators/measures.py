"""The five participation measures, aggregated by month or over longer intervals.

``so_nguoi_tham_gia``  distinct people
``so_don_vi``          distinct employers
``tong_quy_luong``     payroll: the sum of salaries, once per period and covered month
``luong_binh_quan``    mean of positive salaries
``so_nguoi_luong_0``   distinct people with a zero-salary period, even if they also have paid ones
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, count, grouping, when

from coverlake.functions.columns import sum_or_zero
from coverlake.functions.money import as_payroll, mean_salary
from coverlake.operators.calendar import split_into_years, with_span
from coverlake.operators.tally import aggregate_by_month

MEASURES = (
    "so_nguoi_tham_gia",
    "so_don_vi",
    "tong_quy_luong",
    "luong_binh_quan",
    "so_nguoi_luong_0",
)


def distinct_count_inputs() -> dict[str, Column]:
    """Return the input expression for each of the three distinct-count measures."""
    return {
        "so_nguoi_tham_gia": col("so_so_bhxh"),
        "so_don_vi": col("ma_don_vi"),
        "so_nguoi_luong_0": when(col("muc_luong") == 0, col("so_so_bhxh")),
    }


def payroll_sum_inputs() -> dict[str, Column]:
    """Return the expressions summed to get monthly payroll and the count of ``paid`` periods."""
    return {
        "tong_quy_luong": as_payroll("muc_luong"),
        "paid": (col("muc_luong") > 0).cast("int"),
    }


def with_mean_salary(totals: DataFrame) -> DataFrame:
    """Replace the ``paid`` count with the mean salary."""
    return totals.withColumn(
        "luong_binh_quan", mean_salary("tong_quy_luong", "paid")
    ).drop("paid")


def monthly_measures(periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the measures per ``by`` group and covered month.

    The employer count is omitted when grouping by employer.
    """
    measure_names = [
        name for name in MEASURES if name != "so_don_vi" or "ma_don_vi" not in by
    ]
    distinct_inputs = {
        name: expr
        for name, expr in distinct_count_inputs().items()
        if name in measure_names
    }
    totals = aggregate_by_month(
        with_span(periods), by, distinct=distinct_inputs, sums=payroll_sum_inputs()
    )
    return with_mean_salary(totals).select("thang_id", *by, *measure_names)


def aggregate_yearly_employment(periods: DataFrame) -> DataFrame:
    """Aggregate by year, ``employer`` and ``person``, the base grain for longer-term rollups."""
    month_count = bit_count("months")
    salary = col("muc_luong")
    employer = col("ma_don_vi").alias("employer")
    person = col("so_so_bhxh").alias("person")
    return (
        split_into_years(periods)
        .groupBy("report_year", employer, person)
        .agg(
            F.sum(salary * month_count).alias("payroll"),
            F.sum(when(salary > 0, month_count)).alias("paid"),
            bool_or(salary == 0).alias("unpaid"),
            bit_or("months").alias("covered"),
        )
    )


def roll_up_employment(employment: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the measures per ``by`` group. ``person_months`` is valid only for single-year groups.

    Grouping sets produce one row per person and one per employer of each group in a single pass, so
    exact distinct counts become plain counts and large groups are spread across partitions.
    """
    entity_totals = employment.groupingSets(
        [[*by, "person"], [*by, "employer"]], *by, "person", "employer"
    ).agg(
        when(grouping("person") == 1, F.sum("payroll")).alias("payroll"),
        when(grouping("person") == 1, F.sum("paid")).alias("paid"),
        bool_or("unpaid").alias("unpaid"),
        bit_count(bit_or("covered")).alias("covered"),
    )
    totals = entity_totals.groupBy(*by).agg(
        count("person").alias("so_nguoi_tham_gia"),
        count("employer").alias("so_don_vi"),
        as_payroll(F.sum("payroll")).alias("tong_quy_luong"),
        F.sum("paid").alias("paid"),
        count(when(col("unpaid"), col("person"))).alias("so_nguoi_luong_0"),
        sum_or_zero(when(col("person").isNotNull(), col("covered"))).alias(
            "person_months"
        ),
    )
    return with_mean_salary(totals).select(*by, *MEASURES, "person_months")


def yearly_measures(periods: DataFrame) -> DataFrame:
    """Compute the measures and distinct ``person_months`` for each calendar year."""
    return roll_up_employment(aggregate_yearly_employment(periods), ["report_year"])
