"""Tests for lake maintenance jobs: marts, comparison, archiving and erasure."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake import cli
from coverlake.errors import DataQualityError, LakeError
from coverlake.operators import joins
from coverlake.plans import erasure, marts
from coverlake.plans.archive import archive_versions, restore_months
from coverlake.plans.comparison import differences
from coverlake.plans.silver import build_silver, refresh_silver_with_soft_deletes
from coverlake.sources.export import read_export
from coverlake.sources.lake import Dataset, Lake
from tests.support import (
    make_export,
    get_file_mtimes,
    sort_rows,
    make_period,
    collect_sorted_rows,
    settings,
    make_version,
)

MARCH = datetime(2026, 3, 1, tzinfo=UTC)
JULY = datetime(2026, 7, 1, tzinfo=UTC)

VERSIONS = [
    make_version(1, "BOOK-P", "2026-01-31 23:59:59"),
    make_version(1, "BOOK-P", "2026-01-31 23:59:59"),
    make_version(2, "BOOK-P", "2026-03-01 00:00:00", nld_id=5),
    make_version(3, "BOOK-P", "unreadable"),
    make_version(4, "BOOK-P", "2026-05-01 00:00:00"),
    make_version(5, None, "2026-02-01 00:00:00", nld_id=2),
    make_version(6, None, "2026-02-02 00:00:00", nld_id=2),
]
PERIODS = [
    make_period(10, 1),
    make_period(10, 1),
    make_period(11, 2, nld_id=9),
    make_period(12, 4, "201901"),
    make_period(13, 5, nld_id=2),
    make_period(14, 6, nld_id=2),
    make_period(15, 6),
    make_period(16, 99, nld_id=5),
    make_period(17, 99, nld_id=2),
]


@pytest.fixture
def other(spark, tmp_path):
    return Lake(spark, str(tmp_path / "other"))


def read_stored_rows(lake, dataset, *columns):
    return collect_sorted_rows(pq.read_table(lake.path(dataset)), *columns)


def get_parquet_mtimes(lake, *folders):
    folder_mtimes = (
        get_file_mtimes(lake.path(folder)).items() for folder in folders or [""]
    )
    return {
        path: mtime
        for items in folder_mtimes
        for path, mtime in items
        if path.suffix == ".parquet"
    }


def make_requests_df(spark, *book_numbers):
    return spark.createDataFrame(pa.table({"so_so_bhxh": list(book_numbers)}))


def simulate_outage(*_):
    raise OSError("made-up outage")


def test_archive_rejects_source_lake_as_destination(spark, lake):
    with pytest.raises(LakeError, match="folder of its own"):
        archive_versions(lake, Lake(spark, f"file://{lake.root}/", lake.writer), JULY)


def test_filter_by_keys_handles_composite_keys_above_broadcast_threshold(
    spark, monkeypatch
):
    detail = make_export(spark, [], PERIODS).detail
    keys = joins.materialise_distinct_keys(
        detail.filter("id IN (10, 16)").select("master_id", "nld_id")
    )
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, key: spark.range(99, 100).toDF(key)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(joins.filter_by_keys(detail, keys), "id") == [
            (10,),
            (10,),
            (16,),
        ]


def test_differences_detects_swapped_nulls_and_ignores_duplicates(spark):
    def make_input_df(*rows):
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip("kba", row)) for row in rows])
        )

    common_rows = [(1, "x", None), (6, "x", "y"), (6, "y", "y")]
    live_df = make_input_df(
        *common_rows, (1, "x", None), (2, "x", None), (3, "x", "y"), (None, "x", "y")
    )
    trial_df = make_input_df(
        *common_rows, (2, None, "x"), (2, None, "x"), (4, "x", "y"), (None, "x ", "y")
    )
    assert collect_sorted_rows(
        differences(live_df, trial_df, "k", ["b", "a", "absent"])
    ) == sort_rows(
        [
            ("2", "changed", "a, b", 1, 2),
            ("3", "removed", None, 1, 0),
            ("4", "added", None, 0, 1),
            (None, "changed", "b", 1, 1),
        ]
    )


def test_marts_are_published_atomically(spark, lake, other, monkeypatch):
    periods = make_export(
        spark, [], [make_period(1, 1), make_period(2, 1, "202012")]
    ).detail.selectExpr(
        "string(id) AS id",
        "'P' AS so_so_bhxh",
        "ma_don_vi",
        "tu_thang",
        "den_thang",
        "cast(muc_luong AS decimal(18,2)) AS muc_luong",
        "id = 2 AS is_deleted",
    )
    lake.replace(Dataset.SILVER_DETAIL, periods)
    silver_mtimes = get_file_mtimes(lake.root)
    dir_args = ["--silver-dir", lake.path("silver"), "--output-dir", other.root]
    assert cli.main(["marts", "month", "year", *dir_args]) == 0
    assert read_stored_rows(other, "year", "report_year", "tong_quy_luong") == [
        (2020, 300)
    ]
    assert get_file_mtimes(lake.root) == silver_mtimes

    published_mtimes = get_file_mtimes(other.root)
    monkeypatch.setitem(
        marts.MARTS, "month", marts.MARTS["month"]._replace(key=["so_don_vi"])
    )
    with pytest.raises(DataQualityError, match="month has a key more than once"):
        marts.publish_marts(lake.root, other, ["year", "month"])
    lake.replace(Dataset.SILVER_DETAIL, periods.drop("is_deleted"))
    with pytest.raises(DataQualityError, match="start after their end"):
        marts.publish_marts(lake.root, other, ["year"])
    assert get_file_mtimes(other.root) == published_mtimes


def test_all_marts_depend_only_on_silver(spark, lake, other, exports):
    build_silver(read_export(spark, exports["generated"]), lake)
    assert all(marts.publish_marts(lake.root, other, marts.MARTS).values())
    assert {
        folder.name for folder in Path(other.root).glob("[!_]*")
    } == marts.MARTS.keys()
