"""Transformations from periods to the months, years and continuous spells they cover.

All functions expect valid periods, where ``tu_thang <= den_thang``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from coverlake.functions.months import month_index, format_month_index

# A five-year month bitmask fits in a bigint, with a spare bit for the following month.
BLOCK_MONTHS = 60


def with_span(periods: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``, the month indexes of the first and last covered month."""
    return periods.withColumns(
        {"start": month_index("tu_thang"), "end": month_index("den_thang")}
    )


def clip_periods(periods: DataFrame, first: str, last: str) -> DataFrame:
    """Clip periods to the months ``first`` through ``last``, dropping those outside the range."""
    overlapping = periods.filter(
        (col("den_thang") >= first) & (col("tu_thang") <= last)
    )
    return overlapping.withColumns(
        {
            "tu_thang": greatest("tu_thang", lit(first)),
            "den_thang": least("den_thang", lit(last)),
        }
    )


def month_dimension(
    rows: DataFrame, first: str = "tu_thang", last: str = "den_thang"
) -> DataFrame:
    """Generate every ``thang_id`` from the earliest ``first`` to the latest ``last``."""
    month_range = sequence(month_index(F.min(first)), month_index(F.max(last)))
    months = rows.agg(month_range.alias("months")).select(
        explode("months").alias("month")
    )
    return months.select(format_month_index("month").alias("thang_id"))


def fill_missing_months(totals: DataFrame, last: Column) -> DataFrame:
    """Zero-fill missing totals from the earliest ``month`` to the aggregate expression ``last``.

    ``totals`` has at most one row per calendar month, so it fits in a map and is computed once.
    """
    value_columns = totals.drop("month").columns
    entries = collect_list(struct("month", struct(*value_columns)))
    packed = totals.agg(
        sequence(F.min("month"), last).alias("months"),
        map_from_entries(entries).alias("totals"),
    )
    return packed.withColumn("month", explode("months")).selectExpr(
        "month",
        *(f"coalesce(totals[month].{name}, 0) AS {name}" for name in value_columns),
    )


def expand_months(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per covered ``thang_id``.

    Equivalent to joining the month dimension, but linear in the output size and with no shuffle.
    """
    covered_month = explode(sequence(month_index("tu_thang"), month_index("den_thang")))
    return periods.withColumn("thang_id", covered_month).withColumn(
        "thang_id", format_month_index("thang_id")
    )


def split_into_blocks(spans: DataFrame, block_size: int = BLOCK_MONTHS) -> DataFrame:
    """Explode each span into one row per ``block`` of ``block_size`` months that it overlaps.

    ``months`` is a bitmask: bit ``i`` is set if the span covers month ``block * block_size + i``.
    Masks merge with ``bit_or``, so a group's coverage needs only an eight-byte aggregation buffer,
    and Spark can partially aggregate it before the shuffle regardless of group size.
    """
    blocks = spans.selectExpr(
        "*",
        f"explode(sequence(int(start div {block_size}), int(`end` div {block_size}))) AS block",
    )
    low_bit = f"greatest(start - block * {block_size}, 0)"
    high_bit = f"least(`end` - block * {block_size}, {block_size - 1})"
    return blocks.selectExpr(
        "*", f"shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit}) AS months"
    )


def split_into_years(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``report_year``, with that year's ``months`` bitmask."""
    return split_into_blocks(with_span(periods), 12).withColumnRenamed(
        "block", "report_year"
    )


def last_month_in(mask: Column) -> Column:
    """Return the month index of the highest set bit in a non-zero mask for the row's ``block``."""
    return col("block") * BLOCK_MONTHS + length(F.bin(mask)) - 1


def first_month_in(mask: Column) -> Column:
    """Return the month index of the lowest set bit in a non-zero mask for the row's ``block``."""
    return last_month_in(mask.bitwiseAND(-mask))


def count_covered_months(spans: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct months covered by each key's spans."""
    masks = (
        split_into_blocks(spans)
        .groupBy(*keys, "block")
        .agg(bit_or("months").alias("months"))
    )
    month_count = F.sum(bit_count("months")).cast("int")
    return masks.groupBy(*keys).agg(month_count.alias("covered_months"))


def merge_into_spells(spans: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping and adjacent spans (gaps and islands).

    Returns ``spell_no``, ``start``, ``end``, the number of merged ``periods`` and ``gap_before``
    in months. Spans are pre-aggregated to one row per start month, so a window partition has at
    most one row per calendar month.
    """
    spans_by_start = spans.groupBy(key, "start").agg(
        F.max("end").alias("end"), count("*").alias("periods")
    )
    window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans_by_start.withColumn("gap", col("start") - previous_max_end - 1)
    has_gap = col("gap") > 0
    numbered = gaps.withColumn(
        "spell_no", (count_if(has_gap).over(window) + 1).cast("int")
    )
    return numbered.groupBy(key, "spell_no").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("periods").alias("periods"),
        F.max(when(has_gap, col("gap"))).alias("gap_before"),
    )
