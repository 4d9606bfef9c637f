"""Exact monthly sums and distinct counts over periods, without exploding periods into months.

Exploding periods into months grows the largest table about tenfold, and each distinct count
multiplies it again. Instead, every measure is computed as a sum of weighted month bitmasks:

1. Each distinct value (a person, an employer) gets the bitwise OR of its masks, with weight 1.
   Amounts are summed per mask. One aggregation does both, and it is the only large shuffle.
2. Each mask is converted to deltas: plus its weight where coverage starts, minus where it ends.
3. Running totals of the deltas give each month's value. The window is partitioned by block, so a
   partition holds at most one row per month of a block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, lead, lit, sequence

from coverlake.functions.months import format_month_index
from coverlake.operators.calendar import BLOCK_MONTHS, split_into_blocks


def aggregate_by_month(
    spans: DataFrame,
    by: Sequence[str] = (),
    *,
    distinct: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``by`` group and covered ``thang_id``, with the named measures.

    ``distinct`` measures count distinct non-null values across the spans that cover the month.
    ``sums`` measures sum their values, or are zero if all are null. Spans run from ``start`` to
    ``end``.
    """
    distinct, sums = distinct or {}, sums or {}
    masks = _build_weighted_masks(spans, by, distinct, {**sums, "_spans": lit(1)})
    measures = [*distinct, *sums]
    deltas = _compute_deltas(masks, by, [*measures, "_spans"])

    block_window = Window.partitionBy(*by, "block").orderBy("offset")
    running_totals = deltas.select(
        *by,
        (col("block") * BLOCK_MONTHS + col("offset")).alias("start"),
        (col("block") * BLOCK_MONTHS + lead("offset").over(block_window) - 1).alias(
            "end"
        ),
        *(F.sum(name).over(block_window).alias(name) for name in [*measures, "_spans"]),
    )
    monthly_df = running_totals.filter("_spans > 0").withColumn(
        "month", explode(sequence("start", "end"))
    )
    return monthly_df.select(
        format_month_index("month").alias("thang_id"), *by, *measures
    )


def _build_weighted_masks(
    spans: DataFrame,
    by: Sequence[str],
    distinct: Mapping[str, Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Build bitmasks with a weight per measure: kind 0 for sums, n for the nth distinct count."""
    values_df = spans.select(
        *by,
        "start",
        "end",
        *(value.cast("string").alias(name) for name, value in distinct.items()),
        *(value.alias(name) for name, value in sums.items()),
    )
    measure_by_kind = dict(enumerate(distinct, start=1))
    when_clauses = "".join(
        f" WHEN {kind} THEN {name}" for kind, name in measure_by_kind.items()
    )
    exploded_df = (
        split_into_blocks(values_df)
        .selectExpr("*", f"explode(sequence(0, {len(measure_by_kind)})) AS kind")
        .selectExpr(
            "*", f"CASE kind WHEN 0 THEN hex(months){when_clauses} END AS member"
        )
        .filter("member IS NOT NULL")
    )
    masks = exploded_df.groupBy(*by, "block", "kind", "member").agg(
        bit_or("months").alias("months"),
        *(expr(f"sum({name}) FILTER (WHERE kind = 0) AS {name}") for name in sums),
    )
    return masks.selectExpr(
        *by,
        "block",
        "months",
        *(f"int(kind = {kind}) AS {name}" for kind, name in measure_by_kind.items()),
        *sums,
    )


def _compute_deltas(
    masks: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the net change in each measure at each ``offset`` of a block."""
    # Nearly every mask is one contiguous month range, so its boundaries need no bit-by-bit scan.
    start_expr = "bit_count((months & -months) - 1)"
    offsets_expr = (
        f"if(bit_count(months ^ shiftleft(months, 1)) = 2,"
        f" array({start_expr}, {start_expr} + bit_count(months)), sequence(0, {BLOCK_MONTHS}))"
    )
    boundaries = (
        masks.selectExpr("*", f"explode({offsets_expr}) AS offset")
        .filter("getbit(months ^ shiftleft(months, 1), offset) = 1")
        .selectExpr("*", "getbit(months, offset) = 1 AS begins")
    )
    return boundaries.groupBy(*by, "block", "offset").agg(
        *(
            expr(f"coalesce(sum(if(begins, {name}, -{name})), 0) AS {name}")
            for name in measures
        )
    )
