"""Single-call entry points that run the lake jobs on an export folder.

Each runs its job, writes to ``lake_dir`` and returns the stored result. If ``lake_dir`` is omitted,
the lake is a new folder under ``spark.checkpoint.dir`` that lasts for the application's lifetime.
"""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.actions import create_summary_df
from coverlake.inputs import (
    read_periods,
    read_routed_periods,
    read_updated_export,
    materialise_periods,
)
from coverlake.operators.calendar import month_dimension
from coverlake.operators.cleaning import VALUE_FLAGS
from coverlake.operators.joins import lookup_join, union_by_name, union_with_label
from coverlake.operators.measures import MEASURES
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.operators.routing import get_silver_periods
from coverlake.plans import gold, silver
from coverlake.plans.archive import archive_versions, count_rows_by_location
from coverlake.plans.comparison import compare_lakes
from coverlake.plans.marts import publish_marts
from coverlake.sources.export import (
    Export,
    read_deliveries,
    read_export,
    read_master,
    read_next_export,
)
from coverlake.sources.lake import Dataset, Lake, open_lake
from coverlake.sources.scratch import materialise

# The next export covers October 2026 and is applied after that month closes.
REFRESH_TIME = datetime(2026, 11, 1, tzinfo=UTC)
OPEN_YEARS = (2025, 2026)
# Superseded versions from the last quarter of the full export are retained in the lake.
ARCHIVE_CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)
TRIAL_LAST_YEAR = 2027

ID_COLUMNS = ("id", "master_id", "nld_id")
VALUE_COLUMNS = ("tu_thang", "den_thang", "muc_luong")


def silver_master_latest(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return each person's current version with all its columns.

    The current version has the latest parseable ``created_at``, with ties broken by highest id. All
    null book numbers count as one person.
    """
    current_df = silver.build_silver_master(read_master(spark, export_dir))
    return open_lake(spark, lake_dir).replace(Dataset.SILVER_MASTER, current_df)


def silver_build(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver and the quarantine, and return the Silver periods.

    A Silver period belongs to a current version, matches that version's worker id, and has valid
    months and a valid salary after cleaning. Duplicate periods are kept.
    """
    periods = _build_silver_lake(spark, export_dir, lake_dir).read(
        Dataset.SILVER_DETAIL
    )
    return periods.select(
        *ID_COLUMNS, "so_so_bhxh", "ma_don_vi", *VALUE_COLUMNS, "layer"
    )


def silver_quarantine(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver and the quarantine, and return the rejected periods with flags and reason.

    Each row includes the first applicable reason and the raw salary. The rejected and Silver
    periods together account for every period in the export.
    """
    quarantine_df = _build_silver_lake(spark, export_dir, lake_dir).read(
        Dataset.QUARANTINE
    )
    return quarantine_df.select(
        *ID_COLUMNS,
        *VALUE_COLUMNS,
        "raw_muc_luong",
        *VALUE_FLAGS,
        "quarantine_reason",
        "layer"
    )


def silver_incremental_merge(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver, merge the next export into it, and return the Silver periods.

    Only the people and versions affected by the next export are reprocessed, but the result matches
    a full rebuild.
    """
    lake = _build_silver_lake(spark, export_dir, lake_dir)
    next_export = read_next_export(spark, export_dir)
    silver.merge_into_silver(read_updated_export(spark, export_dir), next_export, lake)
    return lake.read(Dataset.SILVER_DETAIL).select(
        *ID_COLUMNS, "so_so_bhxh", "ma_don_vi", *VALUE_COLUMNS
    )


def silver_soft_delete_refresh(
    spark: SparkSession,
    export_dir: str,
    lake_dir: str | None = None,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Build Silver, refresh it after the next export, and return its live and soft-deleted rows.

    A row that is no longer current is kept with ``deleted_at`` set to ``run_time``, so consumers
    can see what was deleted and when.
    """
    lake = _build_silver_lake(spark, export_dir, lake_dir)
    silver.refresh_silver_with_soft_deletes(
        read_updated_export(spark, export_dir), lake, run_time
    )
    tables = lake.silver(with_deleted=True).tables()
    return union_with_label("dataset", tables).select(
        "dataset",
        "id",
        "nld_id",
        "so_so_bhxh",
        "master_id",
        *VALUE_COLUMNS,
        "is_deleted",
        "deleted_at"
    )


def quarantine_replay(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Revalidate each quarantined id after the next export and return its outcome.

    A period is ``RELEASED`` if its master has since arrived or it was ``resent`` with valid values.
    Otherwise its ``outcome`` is the reason it remains quarantined.
    """
    lake = open_lake(spark, lake_dir)
    quarantine_df = read_routed_periods(spark, export_dir).filter(
        "quarantine_reason IS NOT NULL"
    )
    silver.replay_quarantine(
        quarantine_df, read_updated_export(spark, export_dir), lake
    )

    outcomes = union_by_name(
        lake.read(Dataset.RELEASED), lake.read(Dataset.STILL_HELD)
    ).selectExpr(
        "id",
        "old_reason",
        "coalesce(quarantine_reason, 'RELEASED') AS outcome",
        "if(quarantine_reason IS NULL, so_so_bhxh, NULL) AS so_so_bhxh",
    )
    resent_ids = read_next_export(spark, export_dir).detail.selectExpr(
        "id", "true AS resent"
    )
    # Spark underestimates the size of one column of a wide table and would broadcast all these ids.
    return lookup_join(
        outcomes.distinct(), resent_ids.distinct().hint("merge"), ["id"], "left"
    ).selectExpr(
        "id", "old_reason", "outcome", "resent IS NOT NULL AS resent", "so_so_bhxh"
    )


def gold_monthly_report(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Gold and return participant, employer and salary measures for every covered month.

    A period counts in every month from its start to its end, inclusive. Overlapping and duplicate
    periods each add to the payroll, but a person is counted once.
    """
    lake = open_lake(spark, lake_dir)
    gold.build_gold(materialise_periods(read_periods(spark, export_dir)), lake)
    return lake.read(Dataset.GOLD_REPORT)


def gold_month_dimension(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return a contiguous month dimension spanning all Silver periods.

    Unlike the report, it includes months that no period covers.
    """
    months_df = month_dimension(read_periods(spark, export_dir)).sortWithinPartitions(
        "thang_id"
    )
    return open_lake(spark, lake_dir).replace(Dataset.GOLD_MONTHS, months_df)


def gold_incremental_refresh(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Gold, refresh it after the next export, and return the restatements by month.

    ``change_type`` is ``added``, ``removed``, ``changed`` or ``unchanged``. The measures hold the
    new values, and the two delta columns are new minus old.
    """
    lake = open_lake(spark, lake_dir)
    gold.build_gold(materialise_periods(read_periods(spark, export_dir)), lake)
    gold.refresh_gold(
        materialise_periods(get_silver_periods(read_updated_export(spark, export_dir))),
        lake,
    )
    return lake.read(Dataset.RESTATEMENTS)


def yearly_report(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the measures for each calendar year.

    People and employers are distinct counts over the whole year, and ``person_months`` counts
    distinct person-month pairs.
    """
    lake = open_lake(spark, lake_dir)
    gold.build_yearly_mart(read_periods(spark, export_dir), lake)
    return lake.read(Dataset.YEARLY_MART)


def employer_month_report(
    spark: SparkSession, export_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the measures for each employer and month.

    Null employers form their own group, and a person with two employers is counted under both.
    """
    lake = open_lake(spark, lake_dir)
    gold.build_employer_mart(read_periods(spark, export_dir), lake)
    return gold.read_employer_mart(lake).drop("report_year")


def gold_year_backfill(
    spark: SparkSession,
    export_dir: str,
    lake_dir: str | None = None,
    years: Iterable[int] = OPEN_YEARS,
) -> DataFrame:
    """Build the employer mart, backfill ``years`` after the next export, and return the full mart.

    Closed years keep their published figures, and their files are not rewritten.
    """
    lake = open_lake(spark, lake_dir)
    gold.build_employer_mart(read_periods(spark, export_dir), lake)
    gold.backfill_employer_mart(
        get_silver_periods(read_updated_export(spark, export_dir)), lake, years
    )
    mart = gold.read_employer_mart(lake)
    key_cols = ["thang_id", "ma_don_vi", "report_year"]
    return mart.select(*key_cols, *mart.drop(*key_cols).columns)


def lake_marts_from_silver(
    spark: SparkSession,
    export_dir: str,
    lake_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh Silver with soft deletes, publish three Silver-only marts, and return their union.

    ``mart`` is ``month``, ``year`` or ``employer_month``, and a measure that a mart lacks is null.
    Soft-deleted rows are excluded, and the refresh deduplicates Silver.
    """
    lake = _build_silver_lake(spark, export_dir, lake_dir)
    output = open_lake(spark, output_dir)
    silver.refresh_silver_with_soft_deletes(
        read_updated_export(spark, export_dir), lake, REFRESH_TIME
    )
    mart_names = ["month", "year", "employer_month"]
    publish_marts(lake.path("silver"), output, mart_names)
    marts_df = union_with_label(
        "mart", {name: output.read(name) for name in mart_names}
    )
    period_expr = "coalesce(thang_id, string(report_year)) AS report_period"
    return marts_df.selectExpr(
        "mart", period_expr, "ma_don_vi", *MEASURES, "person_months"
    )


def _build_silver_lake(
    spark: SparkSession, export_dir: str, lake_dir: str | None
) -> Lake:
    lake = open_lake(spark, lake_dir)
    silver.build_silver(read_export(spark, export_dir), lake)
    return lake
