"""Window operations that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from coverlake.functions.columns import ColumnOrName, as_column
from coverlake.operators.joins import lookup_join
from coverlake.operators.partitioning import HOT_KEY_ROWS, get_shuffle_partitions
from coverlake.sources.scratch import materialise


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as oldest.

    Spark also applies the top-row filter before the shuffle, so each input partition emits only one
    row per key, and unused columns are still pruned from the scan.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(as_column(column).desc() for column in order_by)
    )
    ranked = df.withColumn("_recency", row_number().over(window))
    return ranked.filter("_recency = 1").drop("_recency")


def deduplicate_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key``, assuming rows with the same key are exact duplicates."""
    return get_latest_per_key(df, [key], [key])


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str],
    rows_per_task: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add each row's ``position`` in its group and its ``previous`` and ``following`` rows.

    The neighbours are structs of ``value_columns``, null at group boundaries. ``order_by`` must be
    unique within a group. Groups larger than ``rows_per_task`` are range-partitioned into slices
    that are sorted in separate tasks.
    """
    df = materialise(df, "groups")
    hot_keys = df.groupBy(*keys).count().filter(col("count") > rows_per_task)
    hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if not hot_row_count:
        return _neighbours_in_window(df, keys, order_by, value_columns)

    hot_keys = materialise(hot_keys.select(*keys), "hot-keys")
    num_slices = (
        min(math.ceil(hot_row_count / rows_per_task), get_shuffle_partitions(df)) * 4
    )
    non_skewed = _neighbours_in_window(
        lookup_join(df, hot_keys, keys, "anti"), keys, order_by, value_columns
    )
    skewed = _neighbours_by_slice(
        lookup_join(df, hot_keys, keys, "semi"),
        keys,
        order_by,
        value_columns,
        num_slices,
    )
    return non_skewed.unionByName(skewed)


def _neighbours_in_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(struct(*value_columns)).over(window),
            "following": lead(struct(*value_columns)).over(window),
        }
    )


def _neighbours_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Compute positions and neighbours per range partition, then correct them across boundaries."""
    # Range bounds are sampled, so materialise the slices to give both consumers the same bounds.
    partitioned = df.repartitionByRange(num_slices, *keys, *order_by)
    sliced = materialise(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]

    slice_stats = sliced.groupBy(*slice_keys).agg(
        count("*").alias("_rows"),
        min_by(struct(*value_columns), struct(*order_by)).alias("_first"),
        max_by(struct(*value_columns), struct(*order_by)).alias("_last"),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = slice_stats.select(
        *slice_keys,
        (F.sum("_rows").over(slice_window) - col("_rows")).alias("_rows_before"),
        lag("_last").over(slice_window).alias("_before"),
        lead("_first").over(slice_window).alias("_after"),
    )
    slice_neighbours = _neighbours_in_window(
        sliced, slice_keys, order_by, value_columns
    )
    return lookup_join(slice_neighbours, boundaries, slice_keys).select(
        *df.columns,
        (col("position") + col("_rows_before")).alias("position"),
        coalesce("previous", "_before").alias("previous"),
        coalesce("following", "_after").alias("following"),
    )
