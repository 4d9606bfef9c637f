"""Incrementally maintain the Silver master from versions that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverlake.errors import LakeError
from coverlake.operators.versions import current_versions
from coverlake.plans.silver import build_silver_master
from coverlake.sources.lake import Dataset, Lake
from coverlake.streaming.batches import StateLog, start_batches


def start_latest_master(
    versions: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep the Silver master current. ``Lake.read`` returns one row per person after each batch."""
    return start_batches(
        versions, lake, "latest-master", partial(merge_versions, lake), trigger_interval
    )


def merge_versions(lake: Lake, versions: DataFrame, batch_id: int) -> None:
    """Append the batch's latest versions. Periodic compaction removes superseded versions."""
    state_log = StateLog(lake, Dataset.SILVER_MASTER, "so_so_bhxh", current_versions)
    with lake.update() as update:
        if len(lake.batch_ids(state_log.folder)) < len(
            lake.storage.names(lake.path(state_log.folder))
        ):
            raise LakeError(
                "the stored Silver master was not written by this streaming job"
            )
        state_log.append(update, batch_id, build_silver_master(versions))
