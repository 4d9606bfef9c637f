"""Readers for an export directory. A lake's Bronze layer can also serve as the full export."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coverlake.schema import DECLARED_COLUMNS, KEY
from coverlake.sources.storage import Storage, join_path


class Export(NamedTuple):
    """Versioned person records (``master``) and the periods of each version (``detail``)."""

    master: DataFrame
    detail: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return self._asdict()

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Export":
        return Export(transform(self.master), transform(self.detail))


def read_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(export_dir, f"{name}.parquet"))


def conform_to_export_schema(df: DataFrame, kind: str) -> DataFrame:
    """Cast the keys of a master or detail table to bigint and add missing columns as nulls."""
    existing_columns = df.columns
    declared_columns = DECLARED_COLUMNS[kind]

    def build_column_expr(name: str) -> str:
        expr = f"`{name}`" if name in existing_columns else "string(NULL)"
        return (
            f"try_cast({expr} AS bigint)" if declared_columns.get(name) == KEY else expr
        )

    names = dict.fromkeys([*declared_columns, *existing_columns])
    return df.selectExpr(*(f"{build_column_expr(name)} AS `{name}`" for name in names))


def read_master(spark: SparkSession, export_dir: str) -> DataFrame:
    return _read_raw(spark, export_dir, "master")


def read_detail(spark: SparkSession, export_dir: str) -> DataFrame:
    return _read_raw(spark, export_dir, "detail")


def _read_raw(spark: SparkSession, export_dir: str, kind: str) -> DataFrame:
    bronze_path = join_path(export_dir, "bronze", kind)
    if Storage(spark, bronze_path).exists(bronze_path):
        return conform_to_export_schema(spark.read.parquet(bronze_path), kind).select(
            *DECLARED_COLUMNS[kind]
        )
    return read_table(spark, export_dir, f"raw_{kind}")


def read_export(spark: SparkSession, export_dir: str) -> Export:
    """Read the full export."""
    return Export(read_master(spark, export_dir), read_detail(spark, export_dir))


def read_next_export(spark: SparkSession, export_dir: str) -> Export:
    """Read the increment after the full export: new rows, late-arriving rows and resent ids."""
    return Export(
        read_table(spark, export_dir, "next_master"),
        read_table(spark, export_dir, "next_detail"),
    )


def read_deliveries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read one row per branch office delivery, with the full text of its two CSV files."""
    return read_table(spark, export_dir, "csv_deliveries")
