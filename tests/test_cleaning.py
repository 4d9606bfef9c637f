"""Tests for parsing and cleaning individual values, using synthetic malformed strings."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from coverlake.functions import money, months, parsing
from coverlake.operators import cleaning
from coverlake.schema import AMOUNT, COUNT, FLAG, RATIO
from tests.support import evaluate, make_df, make_period, collect_sorted_rows, settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_timestamps_parse_as_utc_and_require_exact_format(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    cases = {
        "2024-02-29 12:00:00": noon,
        "2024-02-29T12:00:00.5": noon.replace(microsecond=500_000),
        "2024-02-29 12:00:00.000001": noon.replace(microsecond=1),
        "2024-02-29 12:00:00.1234567": None,
        "2023-02-29 12:00:00": None,
        "2024-02-29 24:00:00": None,
        "2024-02-29 12:00:60": None,
        "2024-02-29 12:00:00Z": None,
        "2024-02-29 12:00:00\n": None,
        "2024-02-29": None,
        "########": None,
        None: None,
    }
    assert evaluate(spark, parsing.readable_time, cases) == list(cases.values())


def test_date_is_extracted_from_timestamp_in_utc(spark):
    raw_values = ["2026-01-01 23:59:59", "2026-01-01 25:00:00"]
    assert evaluate(spark, parsing.readable_day, raw_values) == [date(2026, 1, 1), None]


@pytest.mark.parametrize(
    ("declared", "cases"),
    [
        (
            FLAG,
            {
                "1": 1,
                " 1.0 ": 1,
                "0.5": 1,
                "-0.5": -1,
                "9.5": None,
                "Y": None,
                "1\t": None,
            },
        ),
        (
            COUNT,
            {
                "0" * 50 + "7": 7,
                "99999.4": 99999,
                "100000": None,
                "1,000": None,
                "": None,
            },
        ),
        (
            RATIO,
            {
                "2.34565": Decimal("2.3457"),
                "0." + "9" * 60: 1,
                "2,34": None,
                "3%": None,
            },
        ),
        (
            AMOUNT,
            {"1,234.5": Decimal("1234.5"), "1e3": None, "+1": None, "9" * 16: None},
        ),
    ],
)
def test_numbers_are_rounded_and_must_fit_declared_type(spark, declared, cases):
    values = evaluate(
        spark, lambda column: parsing.parse_number(column, declared), cases
    )
    assert values == list(cases.values())


def test_null_placeholders_become_null(spark):
    raw_values = [" n/a ", "NULL", "", "  ", None, " a  b ", "\t", "0"]
    assert evaluate(spark, parsing.normalise_null, raw_values) == [None] * 5 + [
        "a  b",
        "\t",
        "0",
    ]


def test_months_are_normalised_and_validated(spark):
    cases = {
        "196001": ("196001", True),
        " 202612.0 ": ("202612", True),
        "195912": ("195912", False),
        "202701": ("202701", False),
        "202000": ("202000", False),
        "202013": ("202013", False),
        "202001.0.0": ("202001.0", False),
        "202001 .0": ("202001 ", False),
        "202001.0\n": ("202001.0\n", False),
        "\t202001": ("\t202001", False),
        "２０２００１": ("２０２００１", False),
        " ": ("", False),
        None: (None, None),
    }
    detail = make_df(
        spark, "detail", [make_period(n, 1, text) for n, text in enumerate(cases)]
    )
    cleaned = collect_sorted_rows(
        cleaning.clean_months(detail), "id", "tu_thang", "valid_tu_thang"
    )
    assert [row[1:] for row in cleaned] == list(cases.values())


@pytest.mark.parametrize("last_year", [1960, 1999, 2030])
def test_last_valid_year_is_configurable(spark, last_year):
    detail = make_df(
        spark,
        "detail",
        [make_period(year, 1, f"{year}06") for year in range(1940, 2050)],
    )
    valid_df = cleaning.clean_months(detail, last_year).filter("valid_tu_thang")
    assert collect_sorted_rows(valid_df, "id") == [
        (year,) for year in range(1960, last_year + 1)
    ]


def test_last_year_before_first_valid_year_is_rejected(spark):
    with pytest.raises(ValueError, match="last year"):
        cleaning.clean_months(make_df(spark, "detail", []), 26)


def test_salaries_are_parsed_as_decimal_or_flagged_invalid(spark):
    valid = {
        "1,234.005": Decimal("1234.01"),
        " 0 ": Decimal(0),
        ",5,": Decimal(5),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        None: None,
    }
    invalid = [
        "",
        " ",
        "N/A",
        "-5",
        "+5",
        ".5",
        "5.",
        "1e3",
        "5\n",
        "9999999999999999.995",
    ]
    raw_values = [*valid, *invalid]
    detail = make_df(
        spark,
        "detail",
        [make_period(n, 1, salary=text) for n, text in enumerate(raw_values)],
    )
    cleaned_df = cleaning.clean_salary(detail)
    assert collect_sorted_rows(
        cleaned_df, "id", "raw_muc_luong", "muc_luong", "valid_muc_luong"
    ) == [
        (n, text, valid.get(text), text in valid) for n, text in enumerate(raw_values)
    ]


def test_month_indexes_are_consecutive_across_years(spark):
    def next_month(month):
        return months.format_month_index(months.month_index(month) + 1)

    assert evaluate(spark, next_month, ["199912", "202001"]) == ["200001", "202002"]
    assert months.parse_month_index("202001") - months.parse_month_index("201912") == 1
    with pytest.raises(ValueError, match="yyyyMM"):
        months.parse_month_index("202013")


def test_mean_salary_rounds_half_up_without_double_rounding(spark):
    def make_mean_fn(paid_count):
        return lambda column: money.mean_salary(
            col(column).cast(money.PAYROLL_TYPE), lit(paid_count)
        )

    assert evaluate(spark, make_mean_fn(20_000), ["0.01"]) == [Decimal("0.000001")]
    assert evaluate(spark, make_mean_fn(20_001), ["0.01"]) == [Decimal("0.000000")]
    assert evaluate(spark, make_mean_fn(0), ["0"]) == [None]
