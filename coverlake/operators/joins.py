"""Joins that handle skewed keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from coverlake.operators.folding import pack_text_columns, unpack_text_columns
from coverlake.operators.partitioning import (
    are_inputs_small,
    hot_keys,
    get_shuffle_partitions,
    fits_broadcast_threshold,
)
from coverlake.operators.sieve import KeyBloomFilter
from coverlake.sources.scratch import materialise

# Target number of right-side rows per tile for a skewed key.
TILE_ROWS = 256
# Maximum estimated memory for a broadcast key set, and the overhead per key.
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
BYTES_PER_ENTRY = 48
# Maximum rows of a narrow table held in memory per task. Above this, use a sort-merge join.
HASH_JOIN_ROWS_PER_TASK = 2_000_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` on the shared ``keys`` columns using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A plain equi-join loses this next
    to an aggregation on the same key. A null-safe join uses different partitioning expressions, so
    a hot key can still be split. No hint is applied: Spark broadcasts a side only if it is small.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    subkeys: Sequence[str] = (),
) -> DataFrame:
    """Run ``lookup_join`` with salted hot keys, for stored tables that may have many duplicates.

    AQE detects skew from compressed partition sizes, and duplicates compress to almost nothing, so
    hot keys are detected up front. Their rows are salted with the input partition ID, which is
    stable across task retries, and the few matching ``table`` rows are replicated for each salt.
    ``subkeys`` are additional join keys.
    """
    skewed_keys = None if fits_broadcast_threshold(table) else hot_keys(rows, key)
    return _salted_join(rows, table, [key, *subkeys], how, skewed_keys)


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``salted_lookup``, but never broadcast a ``table`` derived from a large input.

    Spark would estimate its size as a fraction of the compressed files, far below its memory use.
    """
    if are_inputs_small(table):
        return salted_lookup(rows, table, key, how)
    return _salted_join(rows, table, [key], how, hot_keys(rows, key), "merge")


def wide_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow ``table`` to wide rows like ``shuffled_lookup``, keeping all columns.

    Supports inner and left joins. Only rows that pass a Bloom filter on the join key are shuffled,
    with their string columns packed into one.
    """
    if are_inputs_small(rows, table):
        return salted_lookup(rows, table, key, how)
    table = materialise(table, "lookup-table")
    bloom_filter = KeyBloomFilter(table.select(key))
    strategy = (
        "merge"
        if table.count() > HASH_JOIN_ROWS_PER_TASK * get_shuffle_partitions(rows)
        else "shuffle_hash"
    )
    text_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != key
    ]

    def join(df: DataFrame) -> DataFrame:
        return _salted_join(df, table, [key], how, hot_keys(rows, key), strategy)

    candidates = bloom_filter.candidates(rows)
    joined = (
        unpack_text_columns(
            join(pack_text_columns(candidates, text_columns)), text_columns
        )
        if text_columns
        else join(candidates)
    )
    joined = joined.selectExpr(
        *(f"`{name}`" for name in [*rows.columns, *table.drop(key).columns])
    )
    return union_by_name(joined, bloom_filter.others(rows)) if how == "left" else joined


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_keys: DataFrame | None,
    strategy: str | None = None,
) -> DataFrame:
    """Join with an optional ``strategy`` hint, salting rows whose first key is in ``skewed_keys``."""

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    if skewed_keys is None:
        return lookup_join(rows, apply_hint(table), keys, how)

    salt_counts = broadcast(
        skewed_keys.withColumn("_salts", lit(get_shuffle_partitions(rows)))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, salt_counts, keys[:1], "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(
        salted_rows, apply_hint(replicated_table), [*keys, "_salt"], how
    ).drop("_salt")


def materialise_distinct_keys(*dfs: DataFrame) -> DataFrame:
    """Union, deduplicate and materialise key columns for use with ``filter_by_keys``."""
    return materialise(union_by_name(*dfs).distinct(), "keys")


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Semi-join or anti-join ``rows`` against distinct, materialised ``keys``.

    Keys that fit in ``BROADCAST_KEY_BYTES`` are broadcast to avoid a shuffle. Larger key sets are
    never broadcast, however well they compress, and only rows that pass a Bloom filter are shuffled.
    """
    if (keys.agg(estimate_key_bytes(keys)).first()[0] or 0) <= BROADCAST_KEY_BYTES:
        return lookup_join(rows, broadcast(keys), keys.columns, how)
    bloom_filter = KeyBloomFilter(keys)
    skewed_keys = hot_keys(rows, keys.columns[0])
    filtered = _salted_join(
        bloom_filter.candidates(rows), keys, keys.columns, how, skewed_keys, "merge"
    )
    return (
        union_by_name(filtered, bloom_filter.others(rows))
        if how == "anti"
        else filtered
    )


def estimate_key_bytes(keys: DataFrame) -> Column:
    """Return an aggregate expression estimating the memory needed to broadcast ``keys``."""
    return F.sum(octet_length(concat_ws("", *keys.columns)) + BYTES_PER_ENTRY)


def tiled_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = TILE_ROWS,
) -> DataFrame:
    """Inner-join on skewed many-to-many keys. ``right`` must be distinct and materialised.

    These keys have a small input but a huge output, so AQE does not split them. Each key's ``right``
    rows are hashed into buckets (tiles) and its ``rows`` are replicated to every tile, so the tiles
    can be joined in separate tasks.
    """
    keys = list(keys)
    tile_counts = right.groupBy(keys).agg(
        ceil(count("*") / rows_per_tile).alias("_tiles")
    )
    skewed_keys = tile_counts.filter("_tiles > 1")
    if skewed_keys.isEmpty():
        return lookup_join(rows, right, keys)

    num_tiles = coalesce("_tiles", lit(1))

    def repartition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        tiled = lookup_join(df, skewed_keys, keys, "left").withColumn("_tile", tile)
        with_join_key = tiled.select(
            *df.columns, struct(*keys, "_tile").alias("_place")
        )
        return with_join_key.repartition(get_shuffle_partitions(rows), "_place")

    replicated_left = repartition_by_tile(
        rows, explode(sequence(lit(0), num_tiles - 1))
    )
    tiled_right = repartition_by_tile(right, pmod(xxhash64(*right.columns), num_tiles))
    return replicated_left.join(tiled_right.drop(*keys), "_place").drop("_place")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label`` column naming each row's source."""
    return union_by_name(
        *(df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    )
