"""Column-level audits: profiling, declared type validation and drift detection."""

import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    translate,
    trim,
    when,
)

from coverlake.functions.columns import safe_divide, sum_or_zero
from coverlake.functions.months import is_raw_month_in_years
from coverlake.functions.parsing import (
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    parse_number,
    matches_number_pattern,
    is_plain_number,
    normalise_null,
    readable_time,
)
from coverlake.operators.cleaning import parse_salary
from coverlake.operators.joins import union_by_name
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.schema import (
    FIRST_YEAR,
    LAST_YEAR,
    DeclaredType,
    NumberType,
    TextType,
    TimeType,
)
from coverlake.sources.scratch import materialise

# A share may change between exports by MAX_DRIFT or DRIFT_Z_THRESHOLD standard errors, whichever
# is larger.
MAX_DRIFT = 0.05
DRIFT_Z_THRESHOLD = 4
# Longer values are treated as free text; their length and shape are both reported as "LONG".
MAX_FORMAT_LENGTH = 32


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and blank counts, exact cardinality, maximum length and mode."""
    # Most values are null, so derive null counts from the row count instead of counting them.
    frequencies = (
        _unpivot_non_null_values(df, df.columns).groupBy("place", "value").count()
    )
    column_indices = explode(sequence(lit(0), lit(len(df.columns) - 1)))
    row_counts = df.agg(F.count("*").alias("row_count")).withColumn(
        "place", column_indices
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    column_stats = (
        union_by_name(frequencies, row_counts)
        .groupBy("place")
        .agg(
            F.max("row_count").alias("row_count"),
            (F.max("row_count") - sum_or_zero(count)).alias("null_rows"),
            sum_or_zero(when(trim(value) == "", count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(F.max(count), lit(0)).alias("top_rows"),
        )
    )
    return column_stats.select(_column_name_at_index(df.columns), "*").drop("place")


def find_type_violations(
    df: DataFrame, declared_types: Mapping[str, DeclaredType]
) -> DataFrame:
    """Return the row count and lowest-id example for each column and ``violation`` type."""
    columns_by_type = defaultdict(list)
    for name in df.columns:
        columns_by_type[declared_types.get(name)].append(name)

    findings = []
    for declared_type, columns in columns_by_type.items():
        if (violation := _classify_type_violation(declared_type)) is not None:
            unpivoted = _unpivot_non_null_values(df, columns, "id").withColumn(
                "violation", violation
            )
            invalid = unpivoted.filter("violation IS NOT NULL")
            findings.append(
                invalid.select(
                    _column_name_at_index(columns), "violation", "id", "value"
                )
            )
    return (
        union_by_name(*findings)
        .groupBy("column_name", "violation")
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("id").alias("example_id"),
            min_by("value", "id").alias("example_value"),
        )
    )


def detect_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the value distributions of two exports by column, ``aspect`` and ``kind``.

    Validation checks do not catch a source that stops populating a column or changes its format.
    The ``FILL`` aspect is the share of rows where a column is not null. The others are shares of
    the non-null values, however few: ``TYPE``, ``LENGTH``, ``SHAPE`` (``9/9`` for ``11/2019``)
    and, for months and salaries, the ``CLEANING`` result. Lengths and shapes apply only to string
    columns, and those that are rare in both exports are grouped as ``OTHER``.

    ``has_drifted`` flags a change that exceeds both ``MAX_DRIFT`` and the sampling error margin.
    Fill rate changes are relative to the larger rate, so sparse columns can drift too. If a column
    is all null in one export, its kinds have a share of 0 and drift only if its fill rate does.
    Every version repeats a worker's values, so the sample size is the number of workers. Each row
    without an ``nld_id`` counts as a separate worker.
    """
    combined = union_by_name(
        old.withColumn("_is_new", lit(False)), new.withColumn("_is_new", lit(True))
    )
    columns = combined.drop("_is_new").columns
    unpivoted = _unpivot_non_null_values(
        repartition_for_parallelism(combined), columns, "_is_new"
    ).select("*", _column_name_at_index(columns))
    format_counts = unpivoted.groupBy(
        "column_name", "_is_new", *_classify_value_formats()
    ).count()

    mask = when(
        col("column_name").isin(_get_string_columns(old) & _get_string_columns(new)),
        col("mask"),
    )
    aspects = {
        "TYPE": col("type"),
        "CLEANING": col("cleaning"),
        "LENGTH": when(mask == "LONG", mask).otherwise(F.length(mask).cast("string")),
        "SHAPE": regexp_replace(mask, r"([9a])\1+", "$1"),
    }
    exploded_aspects = explode(
        create_map(*(lit(part) for pair in aspects.items() for part in pair))
    )
    counts = (
        format_counts.select("*", exploded_aspects.alias("aspect", "kind"))
        .filter("kind IS NOT NULL")
        .groupBy("column_name", "aspect", "kind")
        .agg(
            expr("sum(if(_is_new, 0, count))").alias("old_cells"),
            expr("sum(if(_is_new, count, 0))").alias("new_cells"),
        )
    )
    fill_rates = materialise(_compute_fill_rates(combined, columns), "fill-rates")
    fill_drift = fill_rates.selectExpr(
        *["column_name", "'FILL' AS aspect", "'FILLED' AS kind"],
        *[
            "old_rate AS old_share",
            "new_rate AS new_share",
            "fill_moved AS has_drifted",
        ],
    )
    return union_by_name(_compare_value_distributions(counts, fill_rates), fill_drift)


def _compute_fill_rates(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's fill rate in both exports and flag drift.

    Also returns counts of rows, workers, non-null values and workers with any non-null value.
    """
    worker_id = col("nld_id") if "nld_id" in columns else lit(None)
    per_worker = combined.groupBy("_is_new", worker_id.alias("worker")).agg(
        F.count("*").alias("rows"),
        array(*(F.count(f"`{name}`") for name in columns)).alias("cells"),
    )

    def count_once_per_worker(count_column: str) -> Column:
        return when(isnull("worker"), col(count_column)).otherwise(
            least(count_column, lit(1))
        )

    count_exprs = {
        "rows": col("rows"),
        "workers": count_once_per_worker("rows"),
        "filled": col("filled"),
        "owners": count_once_per_worker("filled"),
    }
    aggregations = (
        sum_or_zero(when(col("_is_new") == (side == "new"), count_expr)).alias(
            f"{side}_{name}"
        )
        for side in ("old", "new")
        for name, count_expr in count_exprs.items()
    )
    unpivoted = per_worker.select("*", posexplode("cells").alias("place", "filled"))
    totals = (
        unpivoted.groupBy("place")
        .agg(*aggregations)
        .select(_column_name_at_index(columns), "*")
        .drop("place")
    )

    old_rate = safe_divide("old_filled", "old_rows")
    new_rate = safe_divide("new_filled", "new_rows")
    pooled_rate = expr("(old_filled + new_filled) / (old_rows + new_rows)")
    worker_fill_rate = expr("(old_owners + new_owners) / (old_workers + new_workers)")
    # Effective sample size: the number of independent rows whose non-null count would equal the
    # export's expected number of workers with a non-null value.
    sample_sizes = (
        col(name) * safe_divide(worker_fill_rate, pooled_rate)
        for name in ("old_workers", "new_workers")
    )
    threshold = greatest(
        MAX_DRIFT * greatest(old_rate, new_rate),
        _sampling_error_margin(pooled_rate, *sample_sizes),
    )
    has_drifted = coalesce(F.abs(new_rate - old_rate) > threshold, lit(False))
    return totals.withColumns(
        {"old_rate": old_rate, "new_rate": new_rate, "fill_moved": has_drifted}
    )


def _compare_value_distributions(counts: DataFrame, fill_rates: DataFrame) -> DataFrame:
    """Compute each kind's share of its column's non-null values and flag drift."""
    old_share = coalesce(safe_divide("old_cells", "old_filled"), lit(0.0))
    new_share = coalesce(safe_divide("new_cells", "new_filled"), lit(0.0))
    is_rare = col("aspect").isin("LENGTH", "SHAPE") & (
        greatest(old_share, new_share) <= MAX_DRIFT
    )
    kind_counts = (
        counts.join(fill_rates, "column_name")
        .withColumn("kind", when(is_rare, "OTHER").otherwise(col("kind")))
        .groupBy(*fill_rates.columns, "aspect", "kind")
        .agg(
            F.sum("old_cells").alias("old_cells"), F.sum("new_cells").alias("new_cells")
        )
    )
    # Use 0.5 as the worst case: it maximises the standard error of a difference in proportions.
    error_margin = _sampling_error_margin(
        lit(0.5), col("old_owners"), col("new_owners")
    )
    share_diff = F.abs(new_share - old_share)
    is_empty = least("old_filled", "new_filled") == 0
    is_significant = when(is_empty, col("fill_moved")).otherwise(
        share_diff > error_margin
    )
    return kind_counts.select(
        *[
            "column_name",
            "aspect",
            "kind",
            old_share.alias("old_share"),
            new_share.alias("new_share"),
        ],
        ((share_diff > MAX_DRIFT) & is_significant).alias("has_drifted"),
    )


def _sampling_error_margin(share: Column, old_size: Column, new_size: Column) -> Column:
    """Return the margin of error for a difference in ``share`` between samples of these sizes."""
    weight = 1 / greatest(old_size, lit(1)) + 1 / greatest(new_size, lit(1))
    return DRIFT_Z_THRESHOLD * sqrt(share * (1 - share) * weight)


def _get_string_columns(df: DataFrame) -> set[str]:
    return {name for name, dtype in df.dtypes if dtype == "string"}


def _classify_value_formats() -> list[Column]:
    """Return expressions for a value's ``type``, ``cleaning`` result and digit/letter ``mask``."""
    value = col("value")
    column_name = col("column_name")
    value_type = (
        when(normalise_null(value).isNull(), "NO_VALUE")
        .when(value.rlike(NUMBER_PATTERN), "NUMBER")
        .when(value.rlike(TIMESTAMP_PATTERN), "TIME")
        .otherwise("TEXT")
    )
    is_month = is_raw_month_in_years(value, range(FIRST_YEAR, LAST_YEAR + 1))
    is_valid = when(column_name.isin("tu_thang", "den_thang"), is_month).when(
        column_name == "muc_luong", parse_salary(value).isNotNull()
    )
    masked = translate(value, string.digits + string.ascii_letters, "9" * 10 + "a" * 52)
    return [
        value_type.alias("type"),
        when(is_valid, "VALID").when(~is_valid, "INVALID").alias("cleaning"),
        when(F.length(value) <= MAX_FORMAT_LENGTH, masked)
        .otherwise("LONG")
        .alias("mask"),
    ]


def _classify_type_violation(declared_type: DeclaredType | None) -> Column | None:
    """Return the violation expression for ``value``, or ``None`` if the type accepts any value."""
    match declared_type:
        case TextType(length=int(length)):
            exceeds_byte_length = octet_length("value") > length
            return when(exceeds_byte_length & (F.length("value") > length), "TOO_LONG")
        case TimeType():
            return when(readable_time("value").isNull(), "NOT_A_TIME")
        case NumberType():
            return (
                when(is_plain_number("value", declared_type), None)
                .when(~matches_number_pattern("value", declared_type), "NOT_A_NUMBER")
                .when(parse_number("value", declared_type).isNull(), "TOO_LARGE")
            )
    return None


def _unpivot_non_null_values(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` to rows of non-null string ``value`` and column index ``place``."""
    values = ", ".join(f"string(`{name}`)" for name in columns)
    unpivoted = df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (place, value)"
    )
    return unpivoted.filter("value IS NOT NULL")


def _column_name_at_index(columns: Sequence[str]) -> Column:
    names = split(lit(",".join(columns).lower()), ",")
    return get(names, "place").alias("column_name")
