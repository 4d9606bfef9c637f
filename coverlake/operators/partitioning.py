"""Input size estimation, repartitioning and hot key detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverlake.sources.scratch import materialise
from coverlake.sources.storage import estimate_input_bytes, get_input_file_sizes

# Minimum compressed input per task. Below this, task overhead outweighs the added parallelism.
MIN_TASK_BYTES = 128 * 1024
# Spark's default size of a Parquet row group and of an input split.
SPLIT_BYTES = 128 * 1024 * 1024
# Limit tasks per split to avoid writing small files.
MAX_TASKS_PER_SPLIT = 8
# Up to this compressed size, extra jobs cost more than the shuffle they would avoid.
SMALL_TABLE_BYTES = 10 * 1024 * 1024

# Row count above which a key is considered hot and is distributed across multiple tasks.
HOT_KEY_ROWS = 20_000
# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.01
# A key with less than this fraction of an average task's rows cannot skew a shuffle.
MIN_HOT_TASK_FRACTION = 0.1


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to use more cores before expensive per-row work, such as parsing or a wide write.

    One task reads a whole row group, so a few medium-sized files leave most cores idle. Input that
    already has enough parallelism, such as any large table, is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * estimate_input_bytes(df) > num_cores * SPLIT_BYTES:
        return df
    file_sizes = get_input_file_sizes(df, max_files=num_cores // 2)
    if not file_sizes:
        return df
    num_splits = sum(size // SPLIT_BYTES + 1 for size in file_sizes)
    num_tasks = min(
        num_cores, num_splits * MAX_TASKS_PER_SPLIT, sum(file_sizes) // MIN_TASK_BYTES
    )
    return df.repartition(num_tasks) if num_tasks >= 2 * num_splits else df


def hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the values of ``key`` that would skew a shuffle, or ``None`` if there are none.

    The threshold allows fewer than ten hot keys per shuffle partition, so they can be broadcast.
    Detection is based on a sample, but it only affects partitioning, never query results.
    """
    key_counts = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    max_count, sample_size = key_counts.agg(F.max("count"), F.sum("count")).first()
    samples_per_task = (sample_size or 0) / get_shuffle_partitions(df)
    skew_threshold = max(
        HOT_KEY_ROWS * SAMPLE_FRACTION, samples_per_task * MIN_HOT_TASK_FRACTION
    )
    if (max_count or 0) <= skew_threshold:
        return None
    return materialise(
        key_counts.filter(col("count") > skew_threshold).select(key), "hot-keys"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def are_inputs_small(*dfs: DataFrame) -> bool:
    """Return whether all source tables are small enough that the query plan does not matter."""
    broadcast_threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(
        estimate_input_bytes(df) <= min(broadcast_threshold, SMALL_TABLE_BYTES)
        for df in dfs
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
