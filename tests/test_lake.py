"""Tests for dataset publishing, locking and scratch tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from coverlake.actions import run_concurrently
from coverlake.errors import LakeLockedError
from coverlake.sources.lake import READY_MARKER, STAGING_DIR, Lake, Update
from coverlake.sources.scratch import materialise, release, stores_result
from coverlake.sources.storage import Storage, join_path


def get_row_counts(lake, *datasets):
    return [lake.read(dataset).count() for dataset in datasets]


@pytest.fixture
def filled(spark, lake):
    with lake.update() as update:
        update.write("a", spark.range(1))
        update.write("b", spark.range(2))
    return lake


def test_update_is_visible_only_after_commit(spark, filled):
    with filled.update() as update:
        update.write("a", spark.range(5))
        update.write("b", spark.range(0))
        assert get_row_counts(filled, "a", "b") == [1, 2]
    assert get_row_counts(filled, "a", "b") == [5, 0]


def test_failed_update_publishes_nothing_and_cleans_up_staging(spark, filled):
    with pytest.raises(ZeroDivisionError), filled.update() as update:
        update.write("a", spark.range(5))
        raise ZeroDivisionError
    assert get_row_counts(filled, "a", "b") == [1, 2]
    assert filled.storage.names(filled.path(STAGING_DIR)) == []


def test_failed_swap_is_rolled_back(spark, filled, monkeypatch):
    original_move = Storage.move

    def fail_on_staged_b(storage, source, target):
        if STAGING_DIR in source and source.endswith("/b"):
            raise OSError("made-up outage")
        original_move(storage, source, target)

    monkeypatch.setattr(Storage, "move", fail_on_staged_b)
    with pytest.raises(OSError, match="outage"), filled.update() as update:
        update.write("a", spark.range(5))
        update.write("b", spark.range(5))
    assert get_row_counts(filled, "a", "b") == [1, 2]


def test_next_writer_completes_interrupted_swap(spark, filled):
    interrupted_update = Update(filled, "killed")
    interrupted_update.write("a", spark.range(5))
    interrupted_update.write("b", spark.range(6))
    filled.storage.write_text(interrupted_update.path(READY_MARKER), "a\nb")
    interrupted_update.swap_in(["a"])
    with filled.locked():
        assert get_row_counts(filled, "a", "b") == [5, 6]


def test_replaced_files_from_same_run_are_deleted(spark, filled):
    filled.replace("a", spark.range(5))
    assert (
        spark.read.parquet(*map(str, Path(filled.root).rglob("*.parquet"))).count()
        == 5 + 2
    )
    assert not list(Path(filled.root).glob("_replaced/*"))


def test_replaced_datasets_with_shared_file_names_are_deleted(spark, lake):
    df = spark.range(2, numPartitions=1).selectExpr(
        "if(id = 0, 'left', 'right') AS side"
    )
    for _ in range(2):
        with lake.update() as update:
            update.write_split(df, "side", {"left": "a", "right": "b"})
    assert not list(Path(lake.root).glob("_replaced/*"))


@pytest.mark.parametrize("reason", ["another run's", "asked to", "a foreign file"])
def test_replaced_data_is_retained_when_requested_or_not_owned_by_run(
    spark, filled, reason
):
    lake = Lake(spark, filled.root) if reason == "another run's" else filled
    lake.keep_replaced = reason == "asked to"
    if reason == "a foreign file":
        Path(lake.path("a/_notes")).touch()
    assert lake.replace("a", spark.range(5)).count() == 5
    (retained_path,) = Path(lake.root).glob("_replaced/*/a")
    assert spark.read.parquet(str(retained_path)).count() == 1


def test_lock_rejects_concurrent_writer(spark, lake):
    other_lake = Lake(spark, lake.root)
    with lake.locked(), pytest.raises(LakeLockedError, match=lake.writer):
        other_lake.replace("a", spark.range(1))
    assert other_lake.replace("a", spark.range(1)).count() == 1


def test_retry_with_same_writer_id_reclaims_stale_lock(spark, lake):
    lake.storage.write_text(lake.path("_lock"), "nightly")
    assert Lake(spark, lake.root, "nightly").replace("a", spark.range(1)).count() == 1


def test_split_write_creates_every_dataset_even_if_empty(spark, lake):
    df = spark.range(3).withColumn("side", lit("left"))
    with lake.update() as update:
        update.write_split(df, "side", {"left": "a", "right": "b"})
    assert get_row_counts(lake, "a", "b") == [3, 0]
    assert lake.read("a").columns == lake.read("b").columns == ["id", "side"]


def test_lake_root_accepts_uri(spark, tmp_path):
    assert (
        Lake(spark, f"{tmp_path.as_uri()}/").replace("a", spark.range(2)).count() == 2
    )
    assert join_path("s3a://bucket/lake/", "silver") == "s3a://bucket/lake/silver"


def test_scratch_tables_are_stored_in_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_update_releases_only_its_own_scratch_tables(spark, lake):
    existing_df = materialise(spark.range(3), "earlier")
    with lake.update() as update:
        (update_df,) = run_concurrently(spark, lambda: materialise(existing_df, "own"))
        update.write("a", update_df)
    assert not any(Storage(spark, file).exists(file) for file in update_df.inputFiles())
    assert [existing_df.count()] == get_row_counts(lake, "a") == [3]


def test_job_retains_only_its_result_and_release_skips_lake_tables(spark, filled):
    intermediate_dfs = []

    @stores_result
    def job(df):
        intermediate_dfs.append(materialise(df, "step"))
        return intermediate_dfs[0]

    def files_exist(df):
        return all(Storage(spark, file).exists(file) for file in df.inputFiles())

    result_df = job(stored_df := filled.read("b"))
    assert [files_exist(df) for df in (*intermediate_dfs, result_df)] == [False, True]
    release(result_df, stored_df)
    assert [files_exist(df) for df in (result_df, stored_df)] == [False, True]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
