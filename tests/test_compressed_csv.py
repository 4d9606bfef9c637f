"""Tests for CSV exports written as compressed part files."""

from coverlake.sources.csv_files import read_text_csv, write_text_csv
from tests.support import collect_sorted_rows


def test_compressed_part_files_are_small_and_round_trip(spark, tmp_path):
    text_expr = r"""concat(' "lương",\r\n', repeat('0', 200)) AS text"""
    df = spark.range(1_000, numPartitions=3).selectExpr("string(id) AS id", text_expr)
    write_text_csv(df, str(tmp_path / "rows.csv"), "lz4")
    assert (
        sum(part.stat().st_size for part in tmp_path.glob("rows.csv/part-*")) < 50_000
    )
    assert collect_sorted_rows(
        read_text_csv(spark, str(tmp_path / "rows.csv"))
    ) == collect_sorted_rows(df)
