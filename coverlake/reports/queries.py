"""Entry points that run each report on an export directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverlake.inputs import read_current_versions, read_periods
from coverlake.operators.calendar import expand_months
from coverlake.operators.versions import build_version_history
from coverlake.sources.export import read_export, read_master
from coverlake.sources.lake import Dataset, open_lake

QUARTER_STARTS = (
    date(2026, 1, 1),
    date(2026, 4, 1),
    date(2026, 7, 1),
    date(2026, 10, 1),
)


def period_month_expansion(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return a fact table with one row per Silver period and covered month."""
    months = expand_months(read_periods(spark, export_dir))
    return months.select(
        "thang_id", "id", "master_id", "so_so_bhxh", "ma_don_vi", "muc_luong"
    )


def person_version_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each person's versions with their validity intervals (SCD Type 2).

    ``valid_from`` is inclusive and ``valid_to`` is exclusive, which supports point-in-time
    lookups. Versions with unparseable timestamps sort first.
    """
    return build_version_history(read_master(spark, export_dir)).drop("next_id")
