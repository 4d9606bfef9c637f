"""Pack string columns into a single column to reduce shuffle size.

A shuffled row uses eight bytes per column, even for nulls, and pads each string to a multiple of
eight bytes. For a period with dozens of short codes, this overhead is several times the data size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, is_valid_utf8, isnull, split, when

SEPARATOR = "\x1f"
NULL_SENTINEL = "\x1e"


def pack_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack string columns into one delimited string, or an array where that would be ambiguous."""
    quoted_columns = [f"`{name}`" for name in columns]
    coalesced_sql = ", ".join(
        f"coalesce({column}, '{NULL_SENTINEL}')" for column in quoted_columns
    )
    concatenated = df.selectExpr(
        "*",
        f"concat_ws('{SEPARATOR}', {coalesced_sql}) AS _joined",
        f"concat_ws('', {', '.join(quoted_columns)}) AS _bare",
    )
    raw_text = col("_bare")
    can_delimit = (
        is_valid_utf8("_joined")
        & ~raw_text.contains(SEPARATOR)
        & ~raw_text.contains(NULL_SENTINEL)
    )
    with_fallback = concatenated.withColumn(
        "_listed", when(~can_delimit, expr(f"array({', '.join(quoted_columns)})"))
    )
    packed = with_fallback.withColumn(
        "_joined", when(isnull("_listed"), col("_joined"))
    )
    return packed.drop("_bare", *columns)


def unpack_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Losslessly restore the columns packed by ``pack_text_columns``, appending them at the end."""
    with_fields = df.withColumn("_fields", split("_joined", SEPARATOR))
    column_exprs = (
        f"if(_listed IS NULL, if(_fields[{i}] = '{NULL_SENTINEL}', NULL, _fields[{i}]), _listed[{i}])"
        f" AS `{name}`"
        for i, name in enumerate(columns)
    )
    return with_fields.selectExpr("*", *column_exprs).drop(
        "_joined", "_listed", "_fields"
    )
