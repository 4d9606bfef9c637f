"""Gold layer: the monthly report, its month dimension, and the yearly and employer marts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, substring, when

from coverlake.actions import run_concurrently
from coverlake.functions.money import as_payroll
from coverlake.operators.calendar import clip_periods, month_dimension
from coverlake.operators.checks import (
    is_period_reversed,
    find_duplicate_keys,
    require_no_violations,
)
from coverlake.operators.measures import MEASURES, monthly_measures, yearly_measures
from coverlake.plans.run_log import Metrics, log, logged_stage
from coverlake.sources.lake import Dataset, Lake, Update
from coverlake.sources.scratch import materialise

PREVIEW_ROWS = 20

EMPLOYER_MART_COLUMNS = (
    "thang_id string, ma_don_vi string, so_nguoi_tham_gia bigint, tong_quy_luong decimal(38,2), "
    "luong_binh_quan decimal(22,6), so_nguoi_luong_0 bigint, report_year int"
)


def build_gold(periods: DataFrame, lake: Lake) -> Metrics:
    """Rebuild the monthly report and the month dimension from stored Silver ``periods``."""
    with logged_stage("GOLD") as metrics, lake.update() as update:
        metrics.update(stage_report(update, _materialise_monthly_report(periods)))
    return metrics


def refresh_gold(periods: DataFrame, lake: Lake) -> Metrics:
    """Merge the months restated by ``periods`` into the stored report, and write the diff."""
    with logged_stage("GOLD") as metrics, lake.update() as update:
        published_df = lake.read(Dataset.GOLD_REPORT)
        _require_unique_months(published_df)
        changes_df = update.write(
            Dataset.RESTATEMENTS,
            diff_monthly_reports(published_df, _materialise_monthly_report(periods)),
        )
        restated_df = changes_df.filter("change_type != 'unchanged'")
        merged_df = published_df.join(restated_df, "thang_id", "anti").unionByName(
            restated_df.filter("change_type != 'removed'").select(published_df.columns)
        )
        metrics.update(stage_report(update, merged_df))
        metrics["RESTATED_MONTHS"] = restated_df.count()
    return metrics


def diff_monthly_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return every month in either report with its new measures, change type and deltas."""

    def pack_measures(report: DataFrame, name: str) -> DataFrame:
        return report.select("thang_id", struct(*MEASURES).alias(name))

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    people_change = expr(
        "coalesce(new.so_nguoi_tham_gia, 0) - coalesce(old.so_nguoi_tham_gia, 0)"
    )
    payroll_change = as_payroll("new.tong_quy_luong") - as_payroll("old.tong_quy_luong")
    joined_df = pack_measures(old_report, "old").join(
        pack_measures(new_report, "new"), "thang_id", "full"
    )
    return joined_df.select(
        "thang_id",
        "new.*",
        change_type.alias("change_type"),
        people_change.alias("people_change"),
        payroll_change.alias("payroll_change"),
    )


def stage_report(update: Update, report: DataFrame) -> Metrics:
    """Stage a monthly report and its dimension as one month-sorted file each, and log a preview."""
    _require_unique_months(report)

    def write_sorted(folder: str, df: DataFrame) -> int:
        return update.write(
            folder, df.coalesce(1).sortWithinPartitions("thang_id")
        ).count()

    report_row_count, month_count, preview = run_concurrently(
        report.sparkSession,
        lambda: write_sorted(Dataset.GOLD_REPORT, report),
        lambda: write_sorted(
            Dataset.GOLD_MONTHS, month_dimension(report, "thang_id", "thang_id")
        ),
        lambda: report.orderBy("thang_id").take(PREVIEW_ROWS),
    )
    lines = (
        " ".join(f"{value!s:>20}" for value in row)
        for row in [report.columns, *preview]
    )
    log.info("First months of the report:\n%s", "\n".join(lines))
    return {"REPORT_ROWS": report_row_count, "DIM_MONTH_ROWS": month_count}


def stage_gold(update: Update, lake: Lake, periods: DataFrame) -> Metrics:
    """Stage the report for ``periods``, its dimension, and any marts that already exist."""
    metrics = stage_report(update, _materialise_monthly_report(periods))
    if lake.exists(Dataset.YEARLY_MART):
        update.write(Dataset.YEARLY_MART, yearly_measures(periods))
    if lake.exists(Dataset.EMPLOYER_MART):
        update.write_partitioned(
            Dataset.EMPLOYER_MART, _build_employer_month_rows(periods), "report_year"
        )
    return metrics


def require_valid_period_ranges(periods: DataFrame) -> None:
    """Raise if any period starts after it ends."""
    reversed_periods = periods.filter(is_period_reversed()).select(
        "tu_thang", "den_thang"
    )
    require_no_violations(
        reversed_periods, "Silver has periods that start after their end"
    )


def build_yearly_mart(periods: DataFrame, lake: Lake) -> Metrics:
    """Overwrite the yearly mart, which has one row per calendar year."""
    with logged_stage("GOLD") as metrics, lake.update() as update:
        metrics["YEAR_ROWS"] = update.write(
            Dataset.YEARLY_MART, yearly_measures(periods)
        ).count()
    return metrics


def build_employer_mart(periods: DataFrame, lake: Lake) -> None:
    """Overwrite the employer mart: one row per employer and month, partitioned by year."""
    with logged_stage("GOLD"), lake.update() as update:
        update.write_partitioned(
            Dataset.EMPLOYER_MART, _build_employer_month_rows(periods), "report_year"
        )


def backfill_employer_mart(
    periods: DataFrame, lake: Lake, years: Iterable[int]
) -> None:
    """Overwrite the partitions for ``years``, leaving all other partitions untouched."""
    years = sorted(set(years))
    if not years:
        return
    with logged_stage("GOLD") as metrics, lake.update() as update:
        monthly_df = _build_employer_month_rows(
            clip_periods(periods, f"{years[0]}01", f"{years[-1]}12")
        )
        backfill_df = monthly_df.filter(col("report_year").isin(years))
        update.write_partitioned(
            Dataset.EMPLOYER_MART, backfill_df, "report_year", only=years
        )
        metrics["REBUILT_YEARS"] = len(years)


def read_employer_mart(lake: Lake) -> DataFrame:
    """Read the mart with an explicit schema, as an empty mart has no files to infer it from."""
    return lake.spark.read.schema(EMPLOYER_MART_COLUMNS).parquet(
        lake.path(Dataset.EMPLOYER_MART)
    )


def _materialise_monthly_report(periods: DataFrame) -> DataFrame:
    require_valid_period_ranges(periods)
    return materialise(monthly_measures(periods), "monthly-report")


def _require_unique_months(report: DataFrame) -> None:
    require_no_violations(
        find_duplicate_keys(report, "thang_id"), "the report has a month more than once"
    )


def _build_employer_month_rows(periods: DataFrame) -> DataFrame:
    monthly_df = monthly_measures(periods, by=["ma_don_vi"])
    with_year_df = monthly_df.withColumn(
        "report_year", substring("thang_id", 1, 4).cast("int")
    )
    # Rebalancing coalesces a small year into one file and splits a large one across tasks.
    return with_year_df.hint("rebalance", "report_year")
