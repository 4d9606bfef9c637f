"""Input readers shared across queries.

Any query that takes an export directory also accepts a built lake. In that case the stored Silver
layer is read instead of being recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from coverlake.operators.joins import shuffled_lookup, union_by_name
from coverlake.operators.merge import upsert
from coverlake.operators.routing import route_periods, get_silver_periods
from coverlake.operators.versions import current_versions
from coverlake.sources.export import (
    Export,
    conform_to_export_schema,
    read_export,
    read_master,
    read_next_export,
)
from coverlake.sources.lake import Dataset, Lake
from coverlake.sources.scratch import materialise

REPORTED_COLUMNS = ("so_so_bhxh", "ma_don_vi", "tu_thang", "den_thang", "muc_luong")


def read_periods(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the Silver periods. For an export, they are computed in the caller's query plan."""
    if Lake(spark, export_dir).exists(Dataset.SILVER_DETAIL):
        return read_lake_periods(spark, export_dir)
    return get_silver_periods(read_export(spark, export_dir))


def read_lake_periods(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the Silver periods of a built lake, conformed to the schema that reports expect."""
    return conform_to_export_schema(
        Lake(spark, lake_dir).live(Dataset.SILVER_DETAIL), "detail"
    )


def read_current_versions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current version of each person's record."""
    if (lake := Lake(spark, export_dir)).exists(Dataset.SILVER_MASTER):
        return conform_to_export_schema(lake.live(Dataset.SILVER_MASTER), "master")
    return current_versions(read_master(spark, export_dir))


def read_routed_periods(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all cleaned periods, each with its quarantine reason, if any."""
    if (lake := Lake(spark, export_dir)).exists(Dataset.QUARANTINE):
        periods = union_by_name(
            lake.live(Dataset.SILVER_DETAIL), lake.read(Dataset.QUARANTINE)
        )
        return conform_to_export_schema(periods, "detail")
    master, detail = read_export(spark, export_dir)
    return route_periods(detail, current_versions(master), join=shuffled_lookup)


def materialise_periods(periods: DataFrame) -> DataFrame:
    """Materialise the report columns of Silver periods for a job that reads them repeatedly."""
    return materialise(periods.select(*REPORTED_COLUMNS), "silver-periods")


def read_updated_export(spark: SparkSession, export_dir: str) -> Export:
    """Read the full export and upsert the next export into it by id."""
    return Export(
        *map(
            upsert, read_export(spark, export_dir), read_next_export(spark, export_dir)
        )
    )
