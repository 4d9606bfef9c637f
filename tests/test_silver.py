"""Tests for the Silver build, merge and refresh jobs."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from coverlake.errors import DataQualityError, LakeError, MissingColumnsError
from coverlake.inputs import read_routed_periods, read_updated_export
from coverlake.plans import silver
from coverlake.quality.rejections import reconcile_period_counts
from coverlake.sources.export import Export, read_export, read_next_export
from coverlake.sources.lake import Dataset, Lake
from tests.support import (
    make_export,
    inject_task_failure,
    get_file_mtimes,
    make_period,
    collect_sorted_rows,
    settings,
    make_version,
)

DATASETS = (Dataset.SILVER_MASTER, Dataset.SILVER_DETAIL, Dataset.QUARANTINE)


def read_silver_datasets(lake):
    return [collect_sorted_rows(lake.read(dataset)) for dataset in DATASETS]


def test_build_routes_each_period_once_with_first_matching_quarantine_reason(
    spark, lake
):
    versions = [
        make_version(1, at="2025-01-01 00:00:00"),
        make_version(2),
        make_version(3, "Q", nld_id=None),
    ]
    periods = [
        make_period(1, 2, ghi_chu="kept"),
        make_period(2, 3, nld_id=None),
        make_period(3, 1, nld_id=9, salary="bad"),
        make_period(4, None),
        make_period(5, 2, nld_id=None, salary="bad"),
        make_period(6, 2, start=None, ghi_chu="kept too"),
    ]
    metrics = silver.build_silver(make_export(spark, versions, periods), lake)

    assert metrics == {"PERSON_ROWS": 2, "DETAIL_ROWS": 2, "QUARANTINE_ROWS": 4}
    assert collect_sorted_rows(lake.silver().master, "id", "layer") == [
        (2, "SILVER"),
        (3, "SILVER"),
    ]
    valid_rows = collect_sorted_rows(
        lake.read(Dataset.SILVER_DETAIL), "id", "so_so_bhxh", "ghi_chu"
    )
    assert valid_rows == [(1, "P", "kept"), (2, "Q", None)]
    quarantine_df = lake.read(Dataset.QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df, "id", "quarantine_reason", "raw_muc_luong", "ghi_chu"
    ) == [
        (3, "MASTER_NOT_CURRENT", "bad", None),
        (4, "MASTER_NOT_CURRENT", "100", None),
        (5, "NLD_ID_MISMATCH", "bad", None),
        (6, "INVALID_VALUE", "100", "kept too"),
    ]


def test_build_reports_missing_required_columns(spark, lake):
    master_df, detail_df = make_export(spark, [make_version(1)], [make_period(1, 1)])
    with pytest.raises(MissingColumnsError, match="Bronze detail .* ma_don_vi$"):
        silver.build_silver(Export(master_df, detail_df.drop("ma_don_vi")), lake)


def test_shared_master_id_does_not_duplicate_periods(spark, lake):
    export = make_export(
        spark, [make_version(1, "P"), make_version(1, "Q")], [make_period(1, 1)]
    )
    assert silver.build_silver(export, lake)["DETAIL_ROWS"] == 1


def test_merge_matches_full_rebuild_and_is_idempotent(spark, lake, exports, tmp_path):
    updated_export = read_updated_export(spark, exports["odd"])
    rebuilt_lake = Lake(spark, tmp_path / "rebuilt")
    silver.build_silver(updated_export, rebuilt_lake)

    silver.build_silver(read_export(spark, exports["odd"]), lake)
    for _ in range(2):
        silver.merge_into_silver(
            updated_export, read_next_export(spark, exports["odd"]), lake
        )
        assert read_silver_datasets(lake) == read_silver_datasets(rebuilt_lake)


def test_merge_preserves_existing_rows_of_unaffected_people(spark, lake):
    versions = [make_version(1, "P"), make_version(2, "Q")]
    silver.build_silver(
        make_export(spark, versions, [make_period(1, 1, employer="stored")]), lake
    )
    updated_export = make_export(
        spark, versions, [make_period(1, 1, employer="read again"), make_period(2, 2)]
    )
    silver.merge_into_silver(
        updated_export, make_export(spark, [], [make_period(2, 2)]), lake
    )
    assert collect_sorted_rows(lake.silver().detail, "id", "ma_don_vi") == [
        (1, "stored"),
        (2, "E"),
    ]


def test_merge_rewrites_only_affected_files(spark, lake):
    versions = [make_version(n, f"P{n // 2}") for n in range(200)]
    periods = [make_period(n, n) for n in range(200)]
    new_version = make_version(300, "P0")
    new_period = make_period(300, 300)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        silver.build_silver(make_export(spark, versions, periods), lake)
        mtimes_before = get_file_mtimes(lake.root)
        updated_export = make_export(
            spark, [*versions, new_version], [*periods, new_period]
        )
        incremental_export = make_export(spark, [new_version], [new_period])
        metrics = silver.merge_into_silver(updated_export, incremental_export, lake)
    assert metrics == {"PERSON_ROWS": 100, "DETAIL_ROWS": 100, "QUARANTINE_ROWS": 101}
    replaced_paths = [
        path for path, _ in mtimes_before.items() - get_file_mtimes(lake.root).items()
    ]
    assert sorted(
        path.parent for path in replaced_paths if path.suffix == ".parquet"
    ) == [
        Path(lake.path(Dataset.SILVER_DETAIL)),
        Path(lake.path(Dataset.SILVER_MASTER)),
    ]


def test_soft_deleted_rows_keep_original_deleted_at_and_can_be_restored(spark, lake):
    def make_single_record_export(record_id):
        return make_export(
            spark, [make_version(record_id)], [make_period(record_id, record_id)]
        )

    silver.build_silver(make_single_record_export(1), lake)
    for day, current_id in enumerate([2, 3, 2], start=1):
        silver.refresh_silver_with_soft_deletes(
            make_single_record_export(current_id),
            lake,
            datetime(2026, 11, day, tzinfo=UTC),
        )

    for dataset in (Dataset.SILVER_MASTER, Dataset.SILVER_DETAIL):
        assert collect_sorted_rows(
            lake.read(dataset), "id", "is_deleted", "deleted_at"
        ) == [
            (1, True, datetime(2026, 11, 1)),
            (2, False, None),
            (3, True, datetime(2026, 11, 3)),
        ]
    assert [collect_sorted_rows(active_df, "id") for active_df in lake.silver()] == [
        [(2,)],
        [(2,)],
    ]
    with pytest.raises(LakeError, match="deleted rows"):
        silver.merge_into_silver(
            make_single_record_export(2), make_single_record_export(2), lake
        )


@pytest.mark.parametrize(
    "job",
    [
        silver.build_silver,
        lambda export, lake: silver.merge_into_silver(export, export, lake),
        lambda export, lake: silver.refresh_silver_with_soft_deletes(
            export, lake, datetime.now(UTC)
        ),
    ],
    ids=["build", "merge", "soft refresh"],
)
def test_failed_job_leaves_silver_unchanged(spark, lake, job):
    export = make_export(spark, [make_version(1)], [make_period(1, 1)])
    silver.build_silver(export, lake)
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(PySparkException, match="outage"):
        job(Export(export.master, inject_task_failure(export.detail)), lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_count_reconciliation_fails_if_periods_are_missing(spark, exports):
    routed_df = read_routed_periods(spark, exports["odd"]).filter("id != 1")
    with pytest.raises(DataQualityError, match="Bronze periods"):
        reconcile_period_counts(read_export(spark, exports["odd"]), routed_df)
