"""Archive and restore superseded versions and their periods.

Most of Bronze and the quarantine belongs to versions that no report reads. An archive has the same
three folders as a lake, and each row is tagged with its version's ``archive_month``. Rows are
always committed to the target before they are deleted from the source, so a failure can leave them
in both places but never loses them, and a rerun completes the move. Only files that contain an
affected row are rewritten, and Silver and Gold are never modified.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, year

from coverlake.actions import run_concurrently, create_summary_df
from coverlake.errors import DataQualityError, LakeError
from coverlake.functions.parsing import readable_day, readable_time
from coverlake.operators.joins import (
    filter_by_keys,
    union_by_name,
    materialise_distinct_keys,
)
from coverlake.operators.versions import current_versions
from coverlake.plans.run import mark_behind, require_built
from coverlake.plans.run_log import Metrics, log, logged_stage
from coverlake.sources.lake import Dataset, Lake, Update
from coverlake.sources.patch import Patch
from coverlake.sources.scratch import materialise

ARCHIVE_MONTH_COLUMN = "archive_month"
RANKING_COLUMNS = ("id", "so_so_bhxh", "created_at")

# Key columns of each archived dataset. The first column is the version id.
ROW_KEYS = {
    Dataset.BRONZE_MASTER: ["id"],
    Dataset.BRONZE_DETAIL: ["master_id", "id"],
    Dataset.QUARANTINE: ["master_id", "id"],
}


def archive_versions(lake: Lake, archive: Lake, cutoff: datetime) -> Metrics:
    """Move superseded versions created before ``cutoff`` to ``archive``, with their periods.

    Current versions, versions with unparseable timestamps and orphan periods are not archived. Rows
    are upserted into the archive, so they are never duplicated. Returns the number of rows moved
    per dataset.
    """
    if cutoff.tzinfo is None:
        raise ValueError("cutoff needs a time zone")
    _require_distinct_roots(lake, archive)
    with logged_stage("ARCHIVE") as metrics, lake.update() as lake_update:
        require_built(lake)
        superseded_df = materialise(
            _find_superseded_versions(lake, cutoff), "superseded"
        )

        def archive_dataset(archive_update: Update, dataset: Dataset) -> int:
            version_months = superseded_df.withColumnRenamed("id", ROW_KEYS[dataset][0])
            patch = Patch(lake, dataset, version_months, labels=[ARCHIVE_MONTH_COLUMN])
            archived_count = _stage_in_archive(archive_update, archive, dataset, patch)
            removed_count = (
                lake.read(dataset).count() - patch.stage_removal(lake_update).count()
            )
            if archived_count != removed_count:
                raise DataQualityError(
                    f"{removed_count} rows would leave {dataset}, but {archived_count} are archived"
                )
            return removed_count

        with archive.update() as archive_update:
            metrics.update(
                _for_each_dataset(lake, partial(archive_dataset, archive_update))
            )
    return metrics


def restore_months(lake: Lake, archive: Lake, months: Iterable[str]) -> Metrics:
    """Move the archived versions of ``months`` (``yyyyMM``) back to the lake, with their periods.

    If a row has been re-ingested since it was archived, the lake's row is kept. If a restored
    version is now its person's latest, Silver is marked stale for ``resume_run`` to rebuild.
    """
    _require_distinct_roots(lake, archive)
    months_df = create_summary_df(
        lake.spark,
        [{ARCHIVE_MONTH_COLUMN: month} for month in set(months)],
        f"{ARCHIVE_MONTH_COLUMN} string",
    )
    with logged_stage(
        "RESTORE"
    ) as metrics, archive.update() as archive_update, lake.locked():
        require_built(lake)
        if not all(map(archive.exists, ROW_KEYS)):
            raise LakeError(f"{archive.root} holds no archive")
        patches = {dataset: Patch(archive, dataset, months_df) for dataset in ROW_KEYS}

        def restore_dataset(lake_update: Update, dataset: Dataset) -> int:
            if (patch := patches[dataset]).takes_nothing:
                return 0
            patch.stage_removal(archive_update)
            return _stage_in_lake(
                lake_update,
                lake,
                dataset,
                patch.taken_rows().drop(ARCHIVE_MONTH_COLUMN),
            )

        invalidates_silver = _has_current_version(
            patches[Dataset.BRONZE_MASTER].taken_rows(), lake
        )
        with lake.update() as lake_update:
            metrics.update(
                _for_each_dataset(lake, partial(restore_dataset, lake_update))
            )
            if invalidates_silver:
                mark_behind(lake, "silver")
                log.warning(
                    "a restored version is current again; resume the run to update Silver"
                )
    return metrics


def count_rows_by_location(lake: Lake, archive: Lake) -> DataFrame:
    """Return each id's ``row_count`` by ``dataset``, location (``stored_in``) and archive month."""

    def read_ids(
        store: Lake, location: str, month_expr: str, dataset: Dataset
    ) -> DataFrame:
        return store.read(dataset).selectExpr(
            f"'{dataset.name.lower()}' AS dataset",
            "id",
            f"'{location}' AS stored_in",
            month_expr,
        )

    locations = [
        (lake, "lake", f"string(NULL) AS {ARCHIVE_MONTH_COLUMN}"),
        (archive, "archive", ARCHIVE_MONTH_COLUMN),
    ]
    ids_df = union_by_name(
        *(
            read_ids(*location, dataset)
            for location in locations
            for dataset in ROW_KEYS
        )
    )
    return ids_df.groupBy(ids_df.columns).agg(count("*").alias("row_count"))


def _find_superseded_versions(lake: Lake, cutoff: datetime) -> DataFrame:
    """Return the id and month of pre-cutoff versions that are not current in Bronze or Silver."""
    versions = lake.read(Dataset.BRONZE_MASTER).select(*RANKING_COLUMNS)
    current_dfs = (current_versions(versions), lake.live(Dataset.SILVER_MASTER))
    before_cutoff_df = versions.filter(
        col("id").isNotNull() & (readable_time("created_at") < lit(cutoff))
    )
    superseded_df = filter_by_keys(
        before_cutoff_df,
        materialise_distinct_keys(*(df.select("id") for df in current_dfs)),
        "anti",
    )
    created_date = readable_day("created_at")
    archive_month = format_string(
        "%06d", F.min(year(created_date) * 100 + F.month(created_date))
    )
    return superseded_df.groupBy("id").agg(archive_month.alias(ARCHIVE_MONTH_COLUMN))


def _has_current_version(restored_df: DataFrame, lake: Lake) -> bool:
    silver_df = lake.live(Dataset.SILVER_MASTER).select(*RANKING_COLUMNS)
    latest_df = current_versions(
        union_by_name(silver_df, restored_df.select(*RANKING_COLUMNS))
    )
    return not latest_df.select("id").subtract(silver_df.select("id")).isEmpty()


def _stage_in_archive(
    update: Update, archive: Lake, dataset: Dataset, patch: Patch
) -> int:
    """Stage an upsert of the patch's matched rows and return their count in the staged output."""
    if not archive.exists(dataset):
        return update.write(dataset, *patch.taken_parts()).count()
    matched_df = patch.taken_rows()
    keys = materialise_distinct_keys(matched_df.select(ROW_KEYS[dataset]))
    if keys.isEmpty():
        return 0
    return filter_by_keys(
        Patch(archive, dataset, keys).stage(update, matched_df), keys
    ).count()


def _stage_in_lake(update: Update, lake: Lake, dataset: Dataset, df: DataFrame) -> int:
    """Stage the rows of ``df`` missing from Bronze and return their count in the staged output."""
    key_cols = ROW_KEYS[dataset]
    stored_df = lake.read(dataset)
    bronze_df = (
        lake.read(Dataset.BRONZE_DETAIL) if dataset == Dataset.QUARANTINE else stored_df
    )
    existing_keys = materialise_distinct_keys(
        filter_by_keys(
            bronze_df.select(key_cols), materialise_distinct_keys(df.select(key_cols))
        )
    )
    append_patch = Patch(lake, dataset, keys=existing_keys.limit(0))
    return (
        append_patch.stage(update, filter_by_keys(df, existing_keys, "anti")).count()
        - stored_df.count()
    )


def _for_each_dataset(lake: Lake, move_dataset: Callable[[Dataset], int]) -> Metrics:
    counts = run_concurrently(
        lake.spark, *(partial(move_dataset, dataset) for dataset in ROW_KEYS)
    )
    return {
        f"{dataset.name}_ROWS": row_count
        for dataset, row_count in zip(ROW_KEYS, counts)
    }


def _require_distinct_roots(lake: Lake, archive: Lake) -> None:
    if lake.storage.qualified(lake.root) == archive.storage.qualified(archive.root):
        raise LakeError("the archive needs a folder of its own")
