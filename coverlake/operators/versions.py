"""Order each person's versions and select the current one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StringType

from coverlake.functions.parsing import numeric_sort_keys, readable_time
from coverlake.operators.joins import lookup_join, union_by_name
from coverlake.operators.ordering import get_latest_per_key, with_neighbours
from coverlake.operators.partitioning import are_inputs_small
from coverlake.operators.sieve import KeyBloomFilter
from coverlake.sources.scratch import materialise


def id_sort_keys(df: DataFrame) -> list[Column]:
    """Return sort keys that order ``id`` numerically, even when Bronze stores it as a string."""
    is_string = isinstance(df.schema["id"].dataType, StringType)
    return numeric_sort_keys("id") if is_string else [col("id")]


def version_sort_keys(master: DataFrame) -> list[Column]:
    """Return oldest-to-newest sort keys: unparseable timestamps first, then by timestamp and id."""
    return [readable_time("created_at"), *id_sort_keys(master)]


def current_versions(master: DataFrame) -> DataFrame:
    """Return each person's latest version, unchanged. All null book numbers count as one person."""
    return get_latest_per_key(master, ["so_so_bhxh"], version_sort_keys(master))


def get_full_current_versions(master: DataFrame) -> DataFrame:
    """Return ``current_versions``, optimised for keeping every column including the large payload.

    Ranking reads only three columns. A full row is sorted and shuffled only if its key matches both
    the current and the superseded Bloom filter, as duplicates of a current version do.
    """
    if are_inputs_small(master):
        return current_versions(master)
    ranking_cols = ["so_so_bhxh", "created_at", "id"]
    newest_first = Window.partitionBy("so_so_bhxh").orderBy(
        *map(desc, version_sort_keys(master))
    )
    ranked_df = master.select(
        *ranking_cols, (row_number().over(newest_first) == 1).alias("is_current")
    )
    ranked_df = materialise(ranked_df, "ranked-versions")
    current_keys = ranked_df.filter("is_current").select(ranking_cols)
    superseded_filter = KeyBloomFilter(
        ranked_df.filter("NOT is_current").select(ranking_cols)
    )

    ambiguous_df = KeyBloomFilter(current_keys).candidates(
        superseded_filter.candidates(master)
    )
    confirmed_df = lookup_join(
        get_latest_per_key(ambiguous_df, ranking_cols, ["id"]),
        current_keys.hint("merge"),
        ranking_cols,
        "semi",
    )
    return union_by_name(superseded_filter.others(master), confirmed_df)


def build_version_history(master: DataFrame) -> DataFrame:
    """Return each distinct version with its number, previous and next ids, and validity range."""
    versions = master.select(
        "id", "so_so_bhxh", "nld_id", readable_time("created_at").alias("valid_from")
    ).distinct()
    ordered_df = with_neighbours(
        versions,
        ["so_so_bhxh"],
        ["valid_from", *id_sort_keys(versions)],
        ["id", "valid_from"],
    )
    return ordered_df.select(
        "id",
        "so_so_bhxh",
        "nld_id",
        col("position").cast("int").alias("version_no"),
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        col("previous.id").alias("previous_id"),
        col("following.id").alias("next_id"),
        col("following").isNull().alias("is_current"),
    )
