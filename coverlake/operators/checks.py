"""Key, referential integrity and raw month checks shared by quality gates, validation and audits."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from coverlake.errors import DataQualityError, MissingColumnsError
from coverlake.functions.columns import sum_or_zero
from coverlake.functions.months import is_calendar_month, is_six_digits
from coverlake.operators.joins import union_by_name
from coverlake.sources.export import Export


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``df``."""
    columns = df.columns
    missing = [name for name in sorted(required) if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null keys are treated as equal."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def is_period_reversed() -> Column:
    """Check by string comparison if a period starts after it ends; false if a month is null."""
    return coalesce(col("tu_thang") > col("den_thang"), lit(False))


def raw_month_violations() -> dict[str, Column]:
    """Return named predicates that flag invalid raw months. Null months are not violations."""
    start_format_ok = is_six_digits("tu_thang")
    end_format_ok = is_six_digits("den_thang")
    bad_month = (start_format_ok & ~is_calendar_month("tu_thang")) | (
        end_format_ok & ~is_calendar_month("den_thang")
    )
    return {
        "bad_format": coalesce(~start_format_ok | ~end_format_ok, lit(False)),
        "bad_month": coalesce(bad_month, lit(False)),
        "is_reversed": is_period_reversed(),
    }


def has_raw_month_violation() -> Column:
    """Check if any of ``raw_month_violations`` applies, using a third as many regex matches."""
    is_malformed = ~is_calendar_month("tu_thang") | ~is_calendar_month("den_thang")
    return coalesce(is_malformed, lit(False)) | is_period_reversed()


def compute_integrity_counts(
    export: Export,
    by: Sequence[str] = (),
    violations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows and referential integrity violations per ``by`` group, scanning each table once.

    Returns ``master_rows``, ``detail_rows``, ``orphans`` (details without a master), ``mismatches``
    (details whose worker ID differs from their master's, both non-null) and a count of the details
    matching each predicate in ``violations``. Both tables are aggregated by version and worker
    instead of joined, which avoids fan-out from duplicate masters and skew from versions with many
    periods.
    """
    violations = violations or {}
    masters = export.master.selectExpr(
        *by, "id AS master_id", "nld_id", "1 AS master_rows"
    )
    details = export.detail.select(
        *by,
        "master_id",
        "nld_id",
        lit(1).alias("detail_rows"),
        *(predicate.cast("int").alias(name) for name, predicate in violations.items()),
    )
    count_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("master_rows", "detail_rows", *violations)
    ]
    by_worker = (
        union_by_name(masters, details)
        .groupBy(*by, "master_id", "nld_id")
        .agg(*count_exprs)
    )

    has_worker_id = col("nld_id").isNotNull()
    is_master_worker = has_worker_id & (col("master_rows") > 0)
    by_version = by_worker.groupBy(*by, "master_id").agg(
        *count_exprs,
        count_if(is_master_worker).alias("owners"),
        sum_or_zero(when(has_worker_id, col("detail_rows"))).alias("known"),
        sum_or_zero(when(is_master_worker, col("detail_rows"))).alias("owned"),
    )

    is_orphan = col("master_id").isNull() | (col("master_rows") == 0)
    mismatches = (
        when(is_orphan | (col("owners") == 0), 0)
        .when(col("owners") == 1, col("known") - col("owned"))
        .otherwise(col("known"))
    )
    return by_version.groupBy(*by).agg(
        *count_exprs,
        sum_or_zero(when(is_orphan, col("detail_rows"))).alias("orphans"),
        sum_or_zero(mismatches).alias("mismatches"),
    )
