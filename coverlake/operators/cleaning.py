"""Row-level cleaning of months, salaries and declared types. Rows are never dropped."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from coverlake.functions.columns import all_true
from coverlake.functions.money import SALARY_TYPE
from coverlake.functions.months import is_raw_month_in_years
from coverlake.functions.parsing import (
    UNSIGNED_NUMBER_PATTERN,
    parse_number,
    normalise_null,
    normalise_number_text,
    readable_time,
    normalise_code,
)
from coverlake.schema import FIRST_YEAR, LAST_YEAR, DeclaredType, NumberType, TimeType

MONTH_FLAGS = ("valid_tu_thang", "valid_den_thang", "valid_period_range")
VALUE_FLAGS = (*MONTH_FLAGS, "valid_muc_luong")


def clean_months(detail: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Normalise start and end months and add ``MONTH_FLAGS``, which are null for a null month."""
    if not FIRST_YEAR <= last_year <= 9999:
        raise ValueError(f"the last year must lie between {FIRST_YEAR} and 9999")
    valid_years = range(FIRST_YEAR, last_year + 1)
    normalised = detail.withColumns(
        {
            "valid_tu_thang": is_raw_month_in_years("tu_thang", valid_years),
            "valid_den_thang": is_raw_month_in_years("den_thang", valid_years),
            "tu_thang": normalise_code("tu_thang"),
            "den_thang": normalise_code("den_thang"),
        }
    )
    return normalised.withColumn(
        "valid_period_range", col("tu_thang") <= col("den_thang")
    )


def parse_salary(raw: Column) -> Column:
    """Parse a salary string to an exact amount, or null if it is invalid."""
    text = normalise_number_text(raw, grouped=True)
    return when(text.rlike(UNSIGNED_NUMBER_PATTERN), text.try_cast(SALARY_TYPE))


def clean_salary(detail: DataFrame) -> DataFrame:
    """Parse ``muc_luong`` to an exact amount, keeping the original string in ``raw_muc_luong``.

    ``valid_muc_luong`` is true if the input is null or an unsigned number that fits ``SALARY_TYPE``.
    """
    parsed = detail.withColumns(
        {"raw_muc_luong": col("muc_luong"), "muc_luong": parse_salary(col("muc_luong"))}
    )
    return parsed.withColumn(
        "valid_muc_luong", col("raw_muc_luong").isNull() | col("muc_luong").isNotNull()
    )


def clean_values(detail: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Clean months and salary, adding all ``VALUE_FLAGS``."""
    return clean_salary(clean_months(detail, last_year))


def has_valid_values() -> Column:
    """Check if a row from ``clean_values`` passed every validation."""
    return all_true(VALUE_FLAGS)


def normalise_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim ``columns`` and set blanks and null placeholders to null, counted in ``nulled_values``."""
    return _convert_columns(
        df, {name: normalise_null(name) for name in columns}, "nulled_values"
    )


def apply_declared_types(
    df: DataFrame, declared_types: Mapping[str, DeclaredType]
) -> DataFrame:
    """Parse declared number and time columns. ``bad_values`` counts the values that became null."""
    conversions = {}
    for name in df.columns:
        match declared_types.get(name):
            case NumberType() as number_type:
                conversions[name] = parse_number(name, number_type)
            case TimeType():
                conversions[name] = readable_time(name)
    return _convert_columns(df, conversions, "bad_values")


def _convert_columns(
    df: DataFrame, conversions: Mapping[str, Column], count_column: str
) -> DataFrame:
    """Apply ``conversions`` and count each row's values that became null in ``count_column``."""
    non_null_count = expr(
        " + ".join(f"int(`{name}` IS NOT NULL)" for name in conversions) or "0"
    )
    converted = df.withColumns({**conversions, count_column: non_null_count})
    return converted.withColumn(count_column, col(count_column) - non_null_count)
