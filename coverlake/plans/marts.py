"""Publish reports from a stored Silver layer to a separate output folder.

Only Silver is read, so the job can run without access to Bronze or the exports, and the output
folder can be shared with consumers who have no access to the lake.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coverlake.actions import run_concurrently
from coverlake.errors import LakeError
from coverlake.inputs import read_lake_periods
from coverlake.models import queries as models
from coverlake.operators.calendar import month_dimension
from coverlake.operators.checks import find_duplicate_keys, require_no_violations
from coverlake.operators.measures import monthly_measures, yearly_measures
from coverlake.plans.gold import require_valid_period_ranges
from coverlake.plans.run_log import Metrics, logged_stage
from coverlake.reports import queries as reports
from coverlake.sources.lake import Dataset, Lake, Update

# Limits how many reports hold their broadcasts in memory at the same time.
MAX_CONCURRENT_MARTS = 8


class Mart(NamedTuple):
    """A function that builds a report from a lake path, and its unique key columns, if any."""

    report: Callable[[SparkSession, str], DataFrame]
    key: Sequence[str]


def _make_period_mart(
    transform: Callable[[DataFrame], DataFrame], *key_cols: str
) -> Mart:
    return Mart(
        lambda spark, lake_dir: transform(read_lake_periods(spark, lake_dir)), key_cols
    )


_QUERY_KEYS = {
    reports.period_month_expansion: [],
}

# All reports that depend only on Silver, keyed by output folder name.
MARTS = {
    "month": _make_period_mart(monthly_measures, "thang_id"),
    "month_dimension": _make_period_mart(month_dimension, "thang_id"),
    "year": _make_period_mart(yearly_measures, "report_year"),
    "employer_month": _make_period_mart(
        partial(monthly_measures, by=["ma_don_vi"]), "thang_id", "ma_don_vi"
    ),
    **{
        query.__name__: Mart(query, key_cols) for query, key_cols in _QUERY_KEYS.items()
    },
}


def publish_marts(silver_dir: str, output: Lake, names: Iterable[str]) -> Metrics:
    """Atomically overwrite the named ``MARTS`` in ``output`` and return their row counts.

    ``silver_dir`` is a lake root or its ``silver`` folder. Soft-deleted rows are excluded. Nothing
    is published if a live period starts after it ends or a mart has duplicate keys.
    """
    names = list(dict.fromkeys(names))
    if unknown_names := [name for name in names if name not in MARTS]:
        raise ValueError(f"unknown marts: {', '.join(unknown_names)}")
    with logged_stage("MARTS") as metrics:
        lake = _resolve_silver_lake(output.spark, silver_dir)
        require_valid_period_ranges(lake.live(Dataset.SILVER_DETAIL))
        with output.update() as update:
            staging_tasks = (partial(_stage_mart, update, lake, name) for name in names)
            counts = run_concurrently(
                output.spark, *staging_tasks, at_once=MAX_CONCURRENT_MARTS
            )
        metrics.update(
            (f"{name.upper()}_ROWS", row_count)
            for name, row_count in zip(names, counts)
        )
    return metrics


def _resolve_silver_lake(spark: SparkSession, folder: str) -> Lake:
    parent, _, name = str(folder).rstrip("/").rpartition("/")
    for root in [folder, parent or "."] if name == "silver" else [folder]:
        if (lake := Lake(spark, root)).exists(Dataset.SILVER_DETAIL):
            return lake
    raise LakeError(f"{folder} holds no Silver")


def _stage_mart(update: Update, lake: Lake, name: str) -> int:
    build_report, key_cols = MARTS[name]
    staged_df = update.write(name, build_report(lake.spark, lake.root))
    if key_cols:
        require_no_violations(
            find_duplicate_keys(staged_df, *key_cols),
            f"the mart {name} has a key more than once",
        )
    return staged_df.count()
