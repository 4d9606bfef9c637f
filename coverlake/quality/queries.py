"""Entry points that run each audit or cleaning step on an export directory."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.inputs import read_current_versions, read_periods, read_routed_periods
from coverlake.operators import cleaning
from coverlake.operators.joins import union_with_label
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.operators.routing import attach_master
from coverlake.quality import columns, history, rejections, repairs
from coverlake.schema import DECLARED_COLUMNS, DETAIL_COLUMNS, LAST_YEAR, MASTER_COLUMNS
from coverlake.sources.export import (
    read_detail,
    read_export,
    read_master,
    read_next_export,
)

FREE_TEXT_COLUMNS = (
    "ma_don_vi",
    "ten_don_vi",
    "chuc_danh_cv",
    "noi_lam_viec",
    "noi_dung",
    "ghi_chu",
)


def period_cleaning(
    spark: SparkSession, export_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each period's cleaned start and end months with their validity flags.

    Surrounding spaces and one trailing ``.0`` are removed. A flag is null if its month is null.
    """
    cleaned = cleaning.clean_months(read_detail(spark, export_dir), last_year)
    return cleaned.select("id", "tu_thang", "den_thang", *cleaning.MONTH_FLAGS)


def salary_cleaning(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each period's raw salary, parsed decimal amount and validity flag.

    Commas are removed and the amount is rounded half up to two decimal places. A null salary is
    valid; a blank, signed or out-of-range one is not.
    """
    cleaned = cleaning.clean_salary(read_detail(spark, export_dir))
    return cleaned.select("id", "raw_muc_luong", "muc_luong", "valid_muc_luong")


def typed_master(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cast the master table to its declared types and count the failed casts."""
    return cleaning.apply_declared_types(read_master(spark, export_dir), MASTER_COLUMNS)


def typed_detail(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cast the detail table to its declared types and count the failed casts."""
    return cleaning.apply_declared_types(
        repartition_for_parallelism(read_detail(spark, export_dir)), DETAIL_COLUMNS
    )


def null_normalisation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Trim each period's free-text columns and convert blanks and null placeholders to null."""
    free_text = read_detail(spark, export_dir).select("id", *FREE_TEXT_COLUMNS)
    return cleaning.normalise_nulls(free_text, FREE_TEXT_COLUMNS)


def current_detail_selection(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the periods of each person's current version, without validation or cleaning."""
    current = read_current_versions(spark, export_dir)
    current_detail = attach_master(read_detail(spark, export_dir), current, how="inner")
    value_columns = ["ma_don_vi", "tu_thang", "den_thang", "muc_luong", "created_at"]
    return current_detail.select(
        "id", "master_id", "nld_id", "so_so_bhxh", *value_columns
    )


def column_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile nulls, cardinality, length and skew for every column of both tables."""
    tables = read_export(spark, export_dir).tables()
    profiles = {
        f"raw_{table_name}": columns.profile_columns(df)
        for table_name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def declared_type_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report columns in both tables with values that violate their declared type or length."""
    findings = {
        f"raw_{table_name}": columns.find_type_violations(
            df, DECLARED_COLUMNS[table_name]
        )
        for table_name, df in read_export(spark, export_dir).tables().items()
    }
    return union_with_label("table_name", findings)


def export_drift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report per-column distribution drift between the full export and the next one.

    Run this before a merge to detect changes in how the source populates or formats a column.
    """
    old = read_export(spark, export_dir)
    new = read_next_export(spark, export_dir)
    findings = {
        "raw_master": columns.detect_drift(old.master, new.master),
        "raw_detail": columns.detect_drift(old.detail, new.detail),
    }
    return union_with_label("table_name", findings)


def quarantine_repair_suggestions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest corrected months and salaries for periods quarantined for invalid values.

    Parses alternative formats, swaps reversed months and infers a missing month from the stated
    duration. Suggestions are not applied; the source must confirm them.
    """
    return repairs.suggest_repairs(read_routed_periods(spark, export_dir))


def row_conservation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the periods that reached Silver and those quarantined for each reason.

    Periods of old versions are counted separately from orphans, which have no master record. The
    query fails if the counts do not sum to the export's detail row count.
    """
    return rejections.reconcile_period_counts(
        read_export(spark, export_dir), read_routed_periods(spark, export_dir)
    )


def employer_quality_scorecard(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count rejected current periods by employer and validation rule.

    A period counts under every rule it violates, but only once as ``rejected``.
    """
    return rejections.build_employer_scorecard(read_routed_periods(spark, export_dir))


def masters_without_periods(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return people who are in Silver but missing from all reports.

    Their current version has no periods or only invalid ones. ``fallback_id`` is their latest
    other version that has any periods.
    """
    return rejections.find_people_without_periods(read_export(spark, export_dir))


def history_loss_check(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report the months lost by keeping only each person's latest version.

    Each version should repeat the full employment history. Returns one row per person with lost
    months.
    """
    return history.find_lost_months(read_export(spark, export_dir))


def version_period_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a change feed of periods between consecutive versions of each person.

    Periods are keyed by start month and employer, and are marked ``added``, ``removed`` or
    ``changed`` (different end month or salary).
    """
    return history.diff_version_periods(read_export(spark, export_dir))
