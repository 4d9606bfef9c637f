"""Diff the Silver, quarantine and Gold datasets of two lakes.

For full datasets, only a key and a hash per row are shuffled. Column values are compared for the
few keys that exist in both lakes with different hashes. Neither step joins the two lakes, so
duplicate rows are aggregated before the shuffle and never fan out.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    expr,
    sort_array,
    when,
    xxhash64,
)

from coverlake.actions import run_concurrently
from coverlake.operators.cleaning import VALUE_FLAGS
from coverlake.operators.joins import filter_by_keys, union_by_name, union_with_label
from coverlake.operators.measures import MEASURES
from coverlake.schema import MASTER_COLUMNS
from coverlake.sources.lake import Dataset, Lake
from coverlake.sources.scratch import materialise, stores_result

_PERIOD_COLUMNS = ("master_id", "nld_id", "tu_thang", "den_thang", "muc_luong", "layer")

# Key and compared columns per dataset. Load times and file names are excluded as they vary by run.
COMPARISON_SPECS = {
    Dataset.SILVER_MASTER: ("id", [*MASTER_COLUMNS, "layer"]),
    Dataset.SILVER_DETAIL: ("id", [*_PERIOD_COLUMNS, "so_so_bhxh", "ma_don_vi"]),
    Dataset.QUARANTINE: (
        "id",
        [*_PERIOD_COLUMNS, "raw_muc_luong", *VALUE_FLAGS, "quarantine_reason"],
    ),
    Dataset.GOLD_MONTHS: ("thang_id", []),
    Dataset.GOLD_REPORT: ("thang_id", MEASURES),
}


def compare_lakes(live: Lake, trial: Lake) -> DataFrame:
    """Return the ``differences`` for each ``dataset``. Soft-deleted rows are treated as absent."""

    def compare_dataset(dataset: Dataset) -> DataFrame:
        return differences(
            live.live(dataset), trial.live(dataset), *COMPARISON_SPECS[dataset]
        )

    diffs = run_concurrently(
        live.spark, *(partial(compare_dataset, dataset) for dataset in COMPARISON_SPECS)
    )
    dataset_names = (dataset.name.lower() for dataset in COMPARISON_SPECS)
    return union_with_label("dataset", dict(zip(dataset_names, diffs)))


@stores_result
def differences(
    live: DataFrame, trial: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``row_key`` that was ``added``, ``removed`` or ``changed`` in ``trial``.

    ``changed_columns`` lists the differing columns, sorted by name. Values are compared as exact
    strings with null-safe equality, and a missing column is treated as null. ``live_rows`` and
    ``trial_rows`` include duplicates, but a count mismatch alone is not reported. For a key with
    several distinct rows, a column differs if any of its values appears on only one side.
    """
    col_names = sorted({key, *columns})
    combined_df = union_by_name(
        _cast_to_strings(live, key, col_names, False),
        _cast_to_strings(trial, key, col_names, True),
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*col_names, *(col(name).isNull() for name in col_names))
    grouped = combined_df.withColumn("digest", row_hash).groupBy("row_key")
    key_stats = grouped.agg(
        count_if(~col("in_trial")).alias("live_rows"),
        count_if("in_trial").alias("trial_rows"),
        (F.min("digest") != F.max("digest")).alias("is_mixed"),
    )
    is_unmatched = (col("live_rows") == 0) | (col("trial_rows") == 0)
    candidates_df = materialise(
        key_stats.filter(is_unmatched | col("is_mixed")), "suspect-keys"
    )

    changed_df = _diff_columns(
        filter_by_keys(
            combined_df, candidates_df.filter(~is_unmatched).select("row_key")
        ),
        col_names,
    )
    change_type = (
        when(col("live_rows") == 0, "added")
        .when(col("trial_rows") == 0, "removed")
        .otherwise("changed")
    )
    return union_by_name(candidates_df.filter(is_unmatched), changed_df).select(
        "row_key",
        change_type.alias("change_type"),
        "changed_columns",
        "live_rows",
        "trial_rows",
    )


def _cast_to_strings(
    df: DataFrame, key: str, col_names: Sequence[str], in_trial: bool
) -> DataFrame:
    existing_cols = set(df.columns)
    cast_exprs = (
        f"string({f'`{name}`' if name in existing_cols else 'NULL'}) AS `{name}`"
        for name in col_names
    )
    return df.selectExpr(
        f"string(`{key}`) AS row_key", f"{in_trial} AS in_trial", *cast_exprs
    )


def _diff_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot(["row_key", "in_trial"], list(col_names), "name", "value")
    value_counts = unpivoted_df.groupBy("row_key", "name", "value").agg(
        count_if(~col("in_trial")).alias("live"), count_if("in_trial").alias("trial")
    )
    changed_cols = collect_set(
        when((col("live") == 0) | (col("trial") == 0), col("name"))
    )
    return (
        value_counts.groupBy("row_key")
        .agg(
            array_join(sort_array(changed_cols), ", ").alias("changed_columns"),
            expr(f"sum(live) div {len(col_names)} AS live_rows"),
            expr(f"sum(trial) div {len(col_names)} AS trial_rows"),
        )
        .filter("changed_columns != ''")
    )
