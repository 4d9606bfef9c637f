"""Erase people's records from every layer of a lake and from its archive.

Key columns are scanned to find the files that contain a person's rows, and only those are
rewritten. All datasets and the restated Gold are published together, so a failure leaves the lake
unchanged. Book numbers never appear in logs or errors. The merge log and the evidence samples keep
their surrogate ids, which cannot be linked to a person once the rows are deleted. Stored sketches,
and marts that were published to other folders, must be republished.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverlake.actions import run_concurrently
from coverlake.errors import DataQualityError, LakeError
from coverlake.operators.checks import require_columns
from coverlake.operators.joins import (
    filter_by_keys,
    union_by_name,
    materialise_distinct_keys,
)
from coverlake.plans.evidence import inventory, worker_counts
from coverlake.plans.gold import stage_gold
from coverlake.plans.run import require_built
from coverlake.plans.run_log import Metrics, logged_stage
from coverlake.plans.validate import validate_lake
from coverlake.sources.lake import Dataset, Lake
from coverlake.sources.patch import Patch
from coverlake.sources.scratch import materialise, scratch_scope

PERSON_KEY = "so_so_bhxh"
LINK_KEYS = ("master_id", "nld_id")

VERSION_DATASETS = (Dataset.BRONZE_MASTER, Dataset.SILVER_MASTER)
PERIOD_DATASETS = (
    Dataset.BRONZE_DETAIL,
    Dataset.DELIVERED_DETAIL,
    Dataset.SILVER_DETAIL,
    Dataset.QUARANTINE,
    Dataset.RELEASED,
    Dataset.STILL_HELD,
)


class IncompleteErasureError(DataQualityError):
    """Rows were erased from the datasets, but may remain in ``folders`` left by other runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the datasets are clean; to finish, delete {', '.join(folders)}"
        )
        self.folders = folders


def erase_people(
    lake: Lake, requests: DataFrame, archive: Lake | None = None
) -> Metrics:
    """Erase people whose ``so_so_bhxh`` is in ``requests``; return deleted row counts per dataset.

    Deletes all their versions, all periods of those versions, and orphan periods that reference one
    of their worker ids. Null, duplicate and unknown requests are ignored, so the operation is
    idempotent: erasing the same people again changes no files.

    A run cleans up only the files that it wrote itself. If older files remain under the lake root,
    invisible to readers, ``IncompleteErasureError`` is raised with their folders after all other
    steps complete.
    """
    require_columns(requests, [PERSON_KEY], "the table of requests")
    stores = [lake, archive] if archive else [lake]
    with logged_stage("ERASE") as metrics, lake.locked(), stores[-1].locked():
        require_built(lake)
        if roots_without_bronze := [
            store.root for store in stores if not store.exists(Dataset.BRONZE_MASTER)
        ]:
            raise LakeError(f"{roots_without_bronze[0]} holds no Bronze")
        with scratch_scope(lake.spark):
            person_keys = materialise_distinct_keys(
                requests.select(col(PERSON_KEY).cast("string")).dropna()
            )
            link_keys = _find_link_keys(person_keys, stores)
            # Erase from the archive last: a retry needs its versions to look up the worker ids.
            metrics.update(_erase_from_store(lake, person_keys, link_keys))
            if archive:
                archive_metrics = _erase_from_store(archive, person_keys, link_keys)
                metrics.update(
                    (f"ARCHIVED_{name}", row_count)
                    for name, row_count in archive_metrics.items()
                )
        validate_lake(lake)
        if residual_folders := [
            folder for store in stores for folder in _find_residual_data_folders(store)
        ]:
            raise IncompleteErasureError(residual_folders)
    return metrics


def erase_and_report(lake: Lake, requests: DataFrame) -> DataFrame:
    """Run ``erase_people`` and return a summary per dataset.

    The summary has row counts and salaries before and after, and the remaining worker count.
    """
    before_df = materialise(
        inventory(lake).toDF("dataset", "rows_before", "salary_before"), "before"
    )
    erase_people(lake, requests)
    after_df = inventory(lake).toDF("dataset", "rows_after", "salary_after")
    report = before_df.join(after_df, "dataset").join(
        worker_counts(lake), "dataset", "left"
    )
    metric_cols = ["rows_before", "rows_after", "salary_before", "salary_after"]
    return report.selectExpr("dataset", *metric_cols, "workers AS workers_after")


def _find_link_keys(person_keys: DataFrame, stores: Sequence[Lake]) -> DataFrame:
    """The distinct ``master_id`` and ``nld_id`` of the Bronze periods that belong to ``people``."""
    master = union_by_name(*(store.read(Dataset.BRONZE_MASTER) for store in stores))
    link_keys = union_by_name(
        *(store.read(Dataset.BRONZE_DETAIL).select(*LINK_KEYS) for store in stores)
    )
    versions = master.selectExpr("id AS master_id", "nld_id", PERSON_KEY)
    keys_to_erase = materialise_distinct_keys(
        filter_by_keys(versions, person_keys).select(*LINK_KEYS)
    )

    def find_links_by(key: str) -> DataFrame:
        return materialise_distinct_keys(
            filter_by_keys(
                link_keys, materialise_distinct_keys(keys_to_erase.select(key).dropna())
            )
        )

    lookup_tasks = (partial(find_links_by, key) for key in LINK_KEYS)
    master_matches, worker_matches = run_concurrently(
        person_keys.sparkSession, *lookup_tasks
    )
    referenced_master_ids = materialise_distinct_keys(
        worker_matches.select("master_id").dropna()
    )
    existing_master_ids = materialise_distinct_keys(
        filter_by_keys(versions.select("master_id"), referenced_master_ids)
    )
    return materialise_distinct_keys(
        master_matches, filter_by_keys(worker_matches, existing_master_ids, "anti")
    )


def _erase_from_store(
    store: Lake, person_keys: DataFrame, link_keys: DataFrame
) -> Metrics:
    datasets = list(filter(store.exists, (*VERSION_DATASETS, *PERIOD_DATASETS)))
    with store.update() as update:

        def erase_from_dataset(dataset: Dataset) -> int:
            stored_df = store.read(dataset)
            keys = (
                person_keys
                if dataset in VERSION_DATASETS
                else _find_period_keys(stored_df, person_keys, link_keys)
            )
            patch = Patch(store, dataset, keys)
            if patch.takes_nothing:
                return 0
            remaining_df = patch.stage_removal(update)
            if dataset == Dataset.SILVER_DETAIL:
                is_live = (
                    "NOT is_deleted" if "is_deleted" in remaining_df.columns else "true"
                )
                stage_gold(update, store, remaining_df.filter(is_live))
            return stored_df.count() - remaining_df.count()

        counts = run_concurrently(
            store.spark, *(partial(erase_from_dataset, dataset) for dataset in datasets)
        )
    return {
        f"{dataset.name}_ROWS": row_count
        for dataset, row_count in zip(datasets, counts)
    }


def _find_period_keys(
    periods: DataFrame, person_keys: DataFrame, link_keys: DataFrame
) -> DataFrame:
    """Return the keys of the periods to erase.

    Soft-deleted and replayed periods may no longer be in Bronze, so also match them by person key.
    """
    if not {"is_deleted", "old_reason"}.intersection(periods.columns):
        return link_keys
    period_keys = periods.select(*LINK_KEYS, PERSON_KEY)
    return materialise_distinct_keys(
        filter_by_keys(period_keys, link_keys), filter_by_keys(period_keys, person_keys)
    )


def _find_residual_data_folders(store: Lake) -> list[str]:
    """List non-layer folders with Parquet files: replaced data, staged data or streaming state."""
    layers = {dataset.partition("/")[0] for dataset in Dataset}
    non_layer_folders = (
        store.path(name)
        for name in store.storage.names(store.root)
        if name not in layers
    )
    return [
        folder
        for folder in non_layer_folders
        if any(name.endswith(".parquet") for name in store.storage.file_names(folder))
    ]
