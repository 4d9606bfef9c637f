"""Tests for the Gold monthly report, month dimension and marts."""

import logging
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from coverlake.errors import DataQualityError
from coverlake.operators.routing import get_silver_periods
from coverlake.plans import gold
from coverlake.sources.lake import Dataset
from tests.support import (
    make_export,
    get_file_mtimes,
    make_period,
    collect_sorted_rows,
    make_version,
)


def make_silver_periods(spark, *periods):
    versions = [make_version(1, "P"), make_version(2, "Q"), make_version(3, None)]
    return get_silver_periods(make_export(spark, versions, list(periods)))


def test_report_matches_worked_example(spark, lake, caplog):
    caplog.set_level(logging.INFO, "coverlake")
    periods = make_silver_periods(
        spark,
        make_period(1, 1, "201912", "202001", "100", "E"),
        make_period(2, 1, "202001", "202001", "0", "F"),
        make_period(3, 2, "202001", "202001", "100", "E"),
        make_period(4, 3, "202001", "202001", "0.01", None),
        make_period(5, 2, "202003", "202003", None, None),
    )
    assert gold.build_gold(periods, lake) == {"REPORT_ROWS": 3, "DIM_MONTH_ROWS": 4}

    assert collect_sorted_rows(lake.read(Dataset.GOLD_REPORT)) == [
        ("201912", 1, 1, Decimal("100.00"), Decimal("100.000000"), 0),
        ("202001", 2, 2, Decimal("200.01"), Decimal("66.670000"), 1),
        ("202003", 1, 0, Decimal("0.00"), None, 0),
    ]
    stored_months = pq.read_table(lake.path(Dataset.GOLD_MONTHS))[
        "thang_id"
    ].to_pylist()
    assert stored_months == ["201912", "202001", "202002", "202003"]
    assert "LAYER=GOLD STATUS=SUCCESS REPORT_ROWS=3 DIM_MONTH_ROWS=4" in caplog.text
    log_offsets = [
        caplog.text.index(value) for value in ("201912", "66.670000", "202003")
    ]
    assert log_offsets == sorted(log_offsets)


def test_build_rejects_period_with_start_after_end(spark, lake):
    swapped_names = {"tu_thang": "den_thang", "den_thang": "tu_thang"}
    periods = make_silver_periods(spark, make_period(1, 1))
    inverted_periods = periods.toDF(
        *(swapped_names.get(name, name) for name in periods.columns)
    )
    with pytest.raises(DataQualityError, match="start after their end"):
        gold.build_gold(inverted_periods, lake)
    assert not get_file_mtimes(lake.root)


def test_refresh_rejects_duplicate_report_months(spark, lake):
    periods = make_silver_periods(spark, make_period(1, 1))
    gold.build_gold(periods, lake)
    report = lake.read(Dataset.GOLD_REPORT)
    lake.replace(Dataset.GOLD_REPORT, report.union(report))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(DataQualityError, match="more than once"):
        gold.refresh_gold(periods, lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_refresh_matches_full_rebuild(spark, lake):
    gold.build_gold(
        make_silver_periods(spark, make_period(1, 1, "202001", "202003")), lake
    )
    updated_periods = make_silver_periods(
        spark,
        make_period(1, 1, "202002", "202003"),
        make_period(2, 2, "202003", "202004"),
    )
    assert gold.refresh_gold(updated_periods, lake)["RESTATED_MONTHS"] == 3
    changes = collect_sorted_rows(
        lake.read(Dataset.RESTATEMENTS), "thang_id", "change_type", "people_change"
    )
    assert changes == [
        ("202001", "removed", -1),
        ("202002", "unchanged", 0),
        ("202003", "changed", 1),
        ("202004", "added", 1),
    ]

    datasets = (Dataset.GOLD_REPORT, Dataset.GOLD_MONTHS)
    refreshed = [collect_sorted_rows(lake.read(dataset)) for dataset in datasets]
    gold.build_gold(updated_periods, lake)
    assert refreshed == [
        collect_sorted_rows(lake.read(dataset)) for dataset in datasets
    ]


def test_backfill_overwrites_only_requested_year_partitions(spark, lake):
    gold.build_employer_mart(
        make_silver_periods(spark, make_period(1, 1, "201912", "202201")), lake
    )
    untouched_partition = lake.path(f"{Dataset.EMPLOYER_MART}/report_year=2021")
    mtimes_before = get_file_mtimes(untouched_partition)

    updated_periods = make_silver_periods(
        spark, make_period(1, 1, "201901", "202106", employer="F")
    )
    gold.backfill_employer_mart(updated_periods, lake, [2020, 2022])

    assert mtimes_before and get_file_mtimes(untouched_partition) == mtimes_before
    month_counts = (
        gold.read_employer_mart(lake).groupBy("report_year", "ma_don_vi").count()
    )
    assert collect_sorted_rows(month_counts) == [
        (2019, "E", 1),
        (2020, "F", 12),
        (2021, "E", 12),
    ]
