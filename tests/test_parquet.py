"""Tests for column statistics in the lake's Parquet files."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import collect_sorted_rows


def test_only_lookup_columns_have_statistics_but_all_are_filterable(spark, lake):
    columns = ["id", "hex(id) AS so_so_bhxh", "nullif(hex(id), '7') AS ghi_chu"]
    stored_df = lake.replace(
        "a", spark.range(50_000, numPartitions=1).selectExpr(*columns)
    )
    [file] = Path(lake.path("a")).glob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).is_stats_set for index in range(3)] == [
        True,
        True,
        False,
    ]
    assert collect_sorted_rows(stored_df.filter("ghi_chu = 'ABCD'"), "id") == [
        (0xABCD,)
    ]
    assert collect_sorted_rows(stored_df.filter("ghi_chu IS NULL"), "id") == [(7,)]
    assert stored_df.filter("ghi_chu IS NOT NULL").count() == 49_999
