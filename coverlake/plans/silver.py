"""Silver layer: each person's current version and its valid periods; other periods are quarantined.

Silver detail and the quarantine share one schema: all source columns, the person key, the raw
salary, the four validity flags and the quarantine reason. This allows both to be written in a
single pass over the largest table, and saves Gold a join to look up the person.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from coverlake.actions import count_rows, run_concurrently
from coverlake.errors import DataQualityError, LakeError
from coverlake.operators.checks import require_columns
from coverlake.operators.cleaning import clean_values
from coverlake.operators.joins import (
    filter_by_keys,
    lookup_join,
    union_by_name,
    wide_lookup,
)
from coverlake.operators.merge import soft_delete
from coverlake.operators.ordering import get_latest_per_key
from coverlake.operators.partitioning import repartition_for_parallelism
from coverlake.operators.routing import route_cleaned_periods, route_periods
from coverlake.operators.versions import current_versions, get_full_current_versions
from coverlake.plans.run_log import Metrics, logged_stage
from coverlake.schema import LAST_YEAR, REPORTING_COLUMNS
from coverlake.sources.export import Export
from coverlake.sources.lake import Dataset, Lake, Update
from coverlake.sources.patch import Patch
from coverlake.sources.scratch import materialise

DETAIL_FOLDERS = {"SILVER": Dataset.SILVER_DETAIL, "QUARANTINE": Dataset.QUARANTINE}


def build_silver_master(master: DataFrame) -> DataFrame:
    return get_full_current_versions(master).withColumn("layer", lit("SILVER"))


def build_silver(bronze: Export, lake: Lake, last_year: int = LAST_YEAR) -> Metrics:
    """Rebuild and overwrite Silver master, Silver detail and the quarantine from ``bronze``."""
    with logged_stage("SILVER") as metrics, lake.update() as update:
        for table_name, df in bronze.tables().items():
            require_columns(df, REPORTING_COLUMNS[table_name], f"Bronze {table_name}")
        master = update.write(Dataset.SILVER_MASTER, build_silver_master(bronze.master))
        routed = _route_detail(
            repartition_for_parallelism(bronze.detail), master, last_year
        )
        written = update.write_split(routed, "layer", DETAIL_FOLDERS)
        metrics.update(_reconcile_row_counts(master, written.values(), bronze))
    return metrics


def merge_into_silver(
    bronze: Export, incoming: Export, lake: Lake, last_year: int = LAST_YEAR
) -> Metrics:
    """Incrementally update Silver after ``incoming`` has been merged into ``bronze``.

    The result matches a full rebuild, but versions are re-ranked only for affected people and
    periods are revalidated only for affected versions. For all other rows only key columns are
    read, unless they share a file with an affected row and are rewritten with it.
    """
    with logged_stage("SILVER") as metrics, lake.update() as update:
        if "is_deleted" in lake.read(Dataset.SILVER_MASTER).columns:
            raise LakeError(
                "a merge would lose Silver's deleted rows; refresh it softly instead"
            )
        incoming = Export(
            *(
                union_by_name(bronze_df.limit(0), df)
                for bronze_df, df in zip(bronze, incoming)
            )
        )
        master, changed_ids = _merge_master(
            update, lake, bronze.master, incoming.master
        )
        periods = _merge_periods(
            update, lake, master, changed_ids, incoming.detail, last_year
        )
        metrics.update(_reconcile_row_counts(master, periods, bronze))
    return metrics


def refresh_silver_with_soft_deletes(
    bronze: Export, lake: Lake, run_time: datetime, last_year: int = LAST_YEAR
) -> Metrics:
    """Refresh Silver from ``bronze``, soft-deleting rows missing from the new snapshot.

    Afterwards Silver has one row per id, with ``is_deleted`` and ``deleted_at`` columns.
    """
    with logged_stage("SILVER") as metrics, lake.update() as update:
        master = materialise(build_silver_master(bronze.master), "current-versions")
        routed = _route_detail(
            repartition_for_parallelism(bronze.detail), master, last_year
        )
        detail = update.write_split(
            routed, "layer", {**DETAIL_FOLDERS, "SILVER": None}
        )["SILVER"]

        def refresh_table(folder: str, snapshot: DataFrame) -> list[int]:
            written = update.write(
                folder, soft_delete(lake.read(folder), snapshot, run_time)
            )
            return written.selectExpr(
                "count_if(NOT is_deleted)", "count_if(is_deleted)"
            ).first()

        master_counts, detail_counts = run_concurrently(
            lake.spark,
            lambda: refresh_table(Dataset.SILVER_MASTER, master),
            lambda: refresh_table(Dataset.SILVER_DETAIL, detail),
        )
        metrics["PERSON_ROWS"], metrics["DELETED_MASTER_ROWS"] = master_counts
        metrics["DETAIL_ROWS"], metrics["DELETED_DETAIL_ROWS"] = detail_counts
    return metrics


def replay_quarantine(
    quarantine: DataFrame, bronze: Export, lake: Lake, last_year: int = LAST_YEAR
) -> Metrics:
    """Revalidate quarantined ids against a newer ``bronze``; write the released and held rows."""
    with logged_stage("REPLAY") as metrics, lake.update() as update:
        quarantined_ids = quarantine.groupBy("id").agg(
            F.min("quarantine_reason").alias("old_reason")
        )
        routed = _route_detail(
            repartition_for_parallelism(bronze.detail),
            current_versions(bronze.master),
            last_year,
        )
        matched = wide_lookup(routed, materialise(quarantined_ids, "held-ids"), "id")
        output_columns = dict.fromkeys(
            [*bronze.detail.columns, "old_reason", *routed.columns]
        )
        revalidated = matched.selectExpr(*(f"`{name}`" for name in output_columns))
        folders = {"SILVER": Dataset.RELEASED, "QUARANTINE": Dataset.STILL_HELD}
        written = update.write_split(revalidated, "layer", folders)
        metrics["RELEASED_ROWS"], metrics["HELD_ROWS"] = count_rows(*written.values())
    return metrics


def _merge_master(
    update: Update, lake: Lake, bronze: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stage Silver master and return it with the old and new version ids of affected people."""
    incoming_ids = _materialise_distinct_keys("id", incoming)
    # A resent version may now belong to another person, so the previous person is affected too.
    replaced = filter_by_keys(lake.read(Dataset.SILVER_MASTER), incoming_ids)
    person_keys = _materialise_distinct_keys("so_so_bhxh", replaced, incoming)
    patch, current_ids = run_concurrently(
        lake.spark,
        lambda: Patch(lake, Dataset.SILVER_MASTER, person_keys),
        lambda: _materialise_distinct_keys(
            "id", current_versions(filter_by_keys(bronze, person_keys))
        ),
    )
    existing = patch.taken_rows()
    candidates = union_by_name(filter_by_keys(existing, incoming_ids, "anti"), incoming)
    # Read full rows from Bronze only in the rare case that an old version becomes current again.
    restored_ids = _materialise_distinct_keys(
        "id", lookup_join(current_ids, candidates.select("id"), ["id"], "anti")
    )
    if not restored_ids.isEmpty():
        candidates = union_by_name(
            candidates,
            filter_by_keys(filter_by_keys(bronze, restored_ids), person_keys),
        )
    return patch.stage(update, build_silver_master(candidates)), union_by_name(
        existing.select("id"), current_ids
    )


def _merge_periods(
    update: Update,
    lake: Lake,
    master: DataFrame,
    changed_ids: DataFrame,
    incoming: DataFrame,
    last_year: int,
) -> list[DataFrame]:
    """Stage and return Silver detail and the quarantine.

    Incoming periods are upserted, and periods of the versions in ``changed_ids`` are revalidated.
    No other validation result can change, even for a period in the same version as a resent one.
    """
    stored_keys = union_by_name(
        *(lake.read(name).select("id", "master_id") for name in DETAIL_FOLDERS.values())
    )
    master_ids = _materialise_distinct_keys(
        "master_id", changed_ids.selectExpr("id AS master_id")
    )
    ids_to_revalidate = filter_by_keys(stored_keys, master_ids).selectExpr(
        "id", "false AS _arrives"
    )
    ids = union_by_name(
        ids_to_revalidate, incoming.selectExpr("id", "true AS _arrives")
    )
    affected_ids = materialise(
        ids.groupBy("id").agg(bool_or("_arrives").alias("_arrives")), "ids"
    )
    create_patch = partial(Patch, lake, keys=affected_ids, labels=["_arrives"])
    patches = run_concurrently(
        lake.spark,
        *(partial(create_patch, folder) for folder in DETAIL_FOLDERS.values()),
    )
    existing = union_by_name(
        *run_concurrently(lake.spark, *(patch.taken_rows for patch in patches))
    )
    retained = existing.filter("NOT _arrives").drop("_arrives")
    cleaned = union_by_name(
        retained, clean_values(repartition_for_parallelism(incoming), last_year)
    )
    routed = route_cleaned_periods(cleaned, _deduplicate_by_id(master)).select(
        cleaned.columns
    )
    layers = update.write_split(routed, "layer", dict.fromkeys(DETAIL_FOLDERS)).values()
    staging_tasks = (
        partial(patch.stage, update, df) for patch, df in zip(patches, layers)
    )
    return run_concurrently(lake.spark, *staging_tasks)


def _materialise_distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    return materialise(
        union_by_name(*(df.select(key) for df in dfs)).distinct(), "touched-keys"
    )


def _deduplicate_by_id(current: DataFrame) -> DataFrame:
    """Keep one version per id, so periods join to one person even if two people share an id."""
    return get_latest_per_key(
        current.select("id", "nld_id", "so_so_bhxh"), ["id"], ["so_so_bhxh"]
    )


def _route_detail(detail: DataFrame, current: DataFrame, last_year: int) -> DataFrame:
    return route_periods(
        detail, _deduplicate_by_id(current), last_year=last_year, join=wide_lookup
    )


def _reconcile_row_counts(
    master: DataFrame, periods: Iterable[DataFrame], bronze: Export
) -> Metrics:
    """Return row counts, checking that Silver and quarantined periods sum to the Bronze count."""
    person_count, valid_count, quarantine_count, bronze_count = count_rows(
        master, *periods, bronze.detail
    )
    if valid_count + quarantine_count != bronze_count:
        raise DataQualityError(
            f"{valid_count} Silver and {quarantine_count} quarantined rows are not Bronze's {bronze_count}"
        )
    return {
        "PERSON_ROWS": person_count,
        "DETAIL_ROWS": valid_count,
        "QUARANTINE_ROWS": quarantine_count,
    }
