"""Parquet writer configuration for the lake's tables."""

from pyspark.sql import DataFrame, DataFrameWriter

from coverlake.schema import DECLARED_COLUMNS

# Source columns that readers filter on, whose statistics enable data skipping.
STATISTICS_COLUMNS = frozenset(
    {
        "id",
        "master_id",
        "nld_id",
        "so_so_bhxh",
        "ma_don_vi",
        "tu_thang",
        "den_thang",
        "created_at",
    }
)
NO_STATISTICS_COLUMNS = (
    frozenset().union(*DECLARED_COLUMNS.values()) - STATISTICS_COLUMNS
)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that avoids the cost of min/max statistics for dozens of code columns."""
    no_stats_columns = NO_STATISTICS_COLUMNS.intersection(df.columns)
    options = {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in no_stats_columns
    }
    return df.write.option("parquet.size.statistics.enabled", "false").options(
        **options
    )
