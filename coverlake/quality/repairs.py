"""Repair suggestions for quarantined periods.

Suggestions are never applied to Silver. They are meant for the source, so that it can resend
corrected rows; ``plans.silver.replay_quarantine`` then releases them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    translate,
    when,
)

from coverlake.functions.money import SALARY_TYPE
from coverlake.functions.months import month_index, format_month_index
from coverlake.functions.parsing import parse_number, normalise_null
from coverlake.operators.cleaning import clean_months, clean_values, has_valid_values
from coverlake.operators.routing import INVALID_VALUE
from coverlake.schema import COUNT, LAST_YEAR

# Patterns for alternative month formats, mapped to replacements that produce yyyyMM.
MONTH_FORMAT_REPLACEMENTS = {
    r"\A([0-9]{4})[-/]([0-9]{2})\z": "$1$2",
    r"\A([0-9]{2})[-/]([0-9]{4})\z": "$2$1",
    r"\A([0-9]{6})(?:[0-3][0-9]|\.0+)\z": "$1",
}
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# A leading plus, trailing dot, currency suffix or whitespace does not affect the amount.
SALARY_STRIP_PATTERN = r"(?iu)\A\+|(?:\.|đ|vnd)\z|\s"
CURRENCY_SUFFIX_PATTERN = r"(?iu)(?:đ|vnd)\s*\z"
DOT_THOUSANDS_PATTERN = r"\A[1-9][0-9]{0,2}(\.[0-9]{3})+\z"
SCIENTIFIC_NOTATION_PATTERN = r"\A[0-9]+(\.[0-9]+)?[eE]\+?[0-9]{1,2}\z"


def suggest_repairs(quarantine: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Return one row of suggested corrections per id quarantined for invalid values.

    The three suggestions are null unless all of them are valid, as flagged by ``is_repairable``.
    """
    column_renames = {
        "tu_thang": "held_tu_thang",
        "den_thang": "held_den_thang",
        "raw_muc_luong": "held_muc_luong",
    }
    invalid = quarantine.filter(col("quarantine_reason") == INVALID_VALUE)
    candidates = (
        invalid.select("id", "ma_don_vi", "so_thang", *column_renames)
        .distinct()
        .withColumnsRenamed(column_renames)
    )
    normalised = candidates.withColumns(
        {
            "tu_thang": _normalise_month_format("held_tu_thang"),
            "den_thang": _normalise_month_format("held_den_thang"),
            "muc_luong": _normalise_salary_format("held_muc_luong"),
        }
    )
    validated = clean_values(
        _repair_month_range(clean_months(normalised, last_year)), last_year
    )
    suggestions = (
        when(has_valid_values(), col(name)).alias(f"suggested_{name}")
        for name in ("tu_thang", "den_thang", "muc_luong")
    )
    return validated.select(
        "id",
        "ma_don_vi",
        *column_renames.values(),
        has_valid_values().alias("is_repairable"),
        *suggestions,
    )


def _normalise_month_format(column: str) -> Column:
    month = regexp_replace(
        translate(column, FULL_WIDTH_DIGITS, "0123456789"), r"\s", ""
    )
    for pattern, replacement in MONTH_FORMAT_REPLACEMENTS.items():
        month = regexp_replace(month, pattern, replacement)
    return month


def _normalise_salary_format(column: str) -> Column:
    text = regexp_replace(normalise_null(column), SALARY_STRIP_PATTERN, "")
    decimal_text = coalesce(text.try_cast(SALARY_TYPE).cast("string"), text)
    # VND has no fractional unit, so with a currency suffix even one dot is a thousands separator.
    # Without the suffix, 500.000 is ambiguous and is left unchanged.
    has_separators = (regexp_count(text, lit(r"\.")) > 1) | col(column).rlike(
        CURRENCY_SUFFIX_PATTERN
    )
    without_separators = when(has_separators, replace(text, lit("."))).otherwise(
        col(column)
    )
    return (
        when(text.rlike(DOT_THOUSANDS_PATTERN), without_separators)
        .when(text.rlike(SCIENTIFIC_NOTATION_PATTERN), decimal_text)
        .otherwise(text)
    )


def _repair_month_range(periods: DataFrame) -> DataFrame:
    """Infer a missing or invalid month from the stated duration, and swap reversed months.

    Months are not swapped if the resulting range would conflict with the stated duration.
    """
    start = when(col("valid_tu_thang"), month_index("tu_thang"))
    end = when(col("valid_den_thang"), month_index("den_thang"))
    duration = parse_number("so_thang", COUNT)
    month_offset = when(duration > 0, duration - 1)
    is_swapped = (start > end) & coalesce(start - end == month_offset, lit(True))
    new_start = when(is_swapped, end).otherwise(coalesce(start, end - month_offset))
    new_end = when(is_swapped, start).otherwise(coalesce(end, start + month_offset))
    return periods.withColumns(
        {
            "tu_thang": format_month_index(new_start),
            "den_thang": format_month_index(new_end),
        }
    )
