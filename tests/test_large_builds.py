"""Tests for building Silver from large tables without sorting or shuffling full rows."""

from pyspark.sql import DataFrameWriter
from coverlake.plans import silver
from coverlake.session import MAX_FILE_WRITERS_KEY, unsorted_splits
from coverlake.sources.export import read_export
from coverlake.sources.lake import Dataset, Lake
from tests.shuffles import NO_BROADCASTS, shuffled_rows
from tests.support import make_df, collect_sorted_rows, settings, make_version


def test_version_ranking_avoids_shuffling_payloads(spark):
    versions = [make_version(n, f"P{n // 3}", raw_response=str(n)) for n in range(900)]
    edge_cases = [
        versions[2],
        versions[3],
        make_version(900, None),
        make_version(None, None),
        make_version(1, "Q", None),
    ]
    master = make_df(spark, "master", versions + edge_cases)
    with settings(spark, NO_BROADCASTS):
        current_master = silver.build_silver_master(master)
        assert shuffled_rows(current_master, "raw_response") < 40
    assert collect_sorted_rows(current_master) == collect_sorted_rows(
        silver.build_silver_master(master)
    )


def test_silver_is_identical_with_and_without_broadcast_joins(
    spark, lake, exports, tmp_path
):
    export = read_export(spark, exports["odd"])
    baseline_lake = Lake(spark, tmp_path / "plain")
    with settings(spark, NO_BROADCASTS):
        metrics = silver.build_silver(export, lake)
    assert metrics == silver.build_silver(export, baseline_lake)
    for dataset in (Dataset.SILVER_MASTER, Dataset.SILVER_DETAIL, Dataset.QUARANTINE):
        assert lake.read(dataset).dtypes == baseline_lake.read(dataset).dtypes
        assert collect_sorted_rows(lake.read(dataset)) == collect_sorted_rows(
            baseline_lake.read(dataset)
        )


def test_last_overlapping_split_write_restores_session_config(spark):
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        first_context = unsorted_splits(spark)
        first_context.__enter__()
        with unsorted_splits(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "4"
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_split_write_uses_concurrent_writers_regardless_of_session_config(
    spark, lake, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        writer_limits.append(spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = spark.range(4, numPartitions=1).selectExpr("id", "string(id % 2) AS side")
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}), lake.update() as update:
        update.write_split(df, "side", {"0": "even", "1": "odd"})
    assert writer_limits == ["4"]
    assert collect_sorted_rows(lake.read("odd"), "id") == [(1,), (3,)]
