"""Strict parsers for exported strings. Unparseable values become null.

Spark's own casts are lenient (``1e3``, a date without a time, a trailing tab), so each parser
validates the format first. None depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    substring,
    trim,
    upper,
    when,
)

from coverlake.functions.columns import ColumnOrName, as_column
from coverlake.schema import NumberType

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,%d}(\.[0-9]+)?\z"

# Manually entered placeholders for a missing value, matched case-insensitively.
NULL_STRINGS = ("", "NULL", "N/A")


def readable_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, allowing a ``T`` separator and fractional seconds."""
    text = as_column(text)
    return when(
        text.rlike(TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def readable_day(text: ColumnOrName) -> Column:
    """Return the UTC date of a valid timestamp string."""
    return when(
        readable_time(text).isNotNull(), substring(text, 1, 10).try_cast("date")
    )


def normalise_number_text(text: ColumnOrName, grouped: bool) -> Column:
    """Trim spaces and, if ``grouped``, remove comma separators."""
    trimmed = trim(text)
    return replace(trimmed, lit(",")) if grouped else trimmed


def matches_number_pattern(text: ColumnOrName, number_type: NumberType) -> Column:
    return normalise_number_text(text, number_type.grouped).rlike(NUMBER_PATTERN)


def parse_number(text: ColumnOrName, number_type: NumberType) -> Column:
    """Parse text as ``number_type``, rounding half away from zero; null if it does not fit."""
    decimal_type = f"decimal({number_type.precision},{number_type.scale})"
    value = normalise_number_text(text, number_type.grouped).try_cast(decimal_type)
    if number_type.scale == 0 and number_type.precision < 10:
        value = value.cast("int")
    return when(matches_number_pattern(text, number_type), value)


def is_plain_number(text: ColumnOrName, number_type: NumberType) -> Column:
    """Fast-path check that most valid numbers pass: no sign, no comma, no overflow on rounding."""
    text = as_column(text)
    digits = number_type.precision - number_type.scale
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    return (
        is_digit
        if digits == 1
        else is_digit | text.rlike(PLAIN_NUMBER_PATTERN % (digits - 1))
    )


def normalise_code(text: ColumnOrName) -> Column:
    """Trim a month or key and strip the single trailing ``.0`` that spreadsheets append."""
    return regexp_replace(trim(text), r"\.0\z", "")


def normalise_null(text: ColumnOrName) -> Column:
    """Trim spaces and convert blanks and missing-value placeholders to null."""
    trimmed = trim(text)
    # Case conversion is slow, and most values are too long to be a placeholder.
    is_long = octet_length(trimmed) > max(map(len, NULL_STRINGS))
    return when(is_long | ~upper(trimmed).isin(*NULL_STRINGS), trimmed)


def normalise_label(text: ColumnOrName) -> Column:
    """Normalise a label's case and whitespace so that equivalent labels compare equal."""
    return lower(regexp_replace(normalise_null(text), r"\s+", " "))


def numeric_sort_keys(text: ColumnOrName) -> list[Column]:
    """Return sort keys that order string ids numerically, regardless of their length.

    Strings that are not all digits sort first: negative numbers by value, the rest by code point.
    """
    text = as_column(text)
    digits = when(text.rlike(r"\A[0-9]+\z"), ltrim(text, lit("0")))
    return [length(digits), digits, text.try_cast("bigint"), text]
