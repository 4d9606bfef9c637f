"""Stream-stream join of periods to their master versions, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from coverlake.actions import run_concurrently
from coverlake.functions.parsing import readable_time
from coverlake.operators.joins import lookup_join, union_by_name
from coverlake.operators.ordering import deduplicate_by_key
from coverlake.operators.routing import NLD_ID_MISMATCH, attach_master
from coverlake.sources.export import Export
from coverlake.sources.lake import Lake
from coverlake.sources.scratch import materialise
from coverlake.streaming.batches import (
    BatchLog,
    StateLog,
    first_arrivals,
    interleave,
    separate,
    start_batches,
)

MASTERS_PATH = "stream/links/masters"
PERIOD_IDS_PATH = "stream/links/period_ids"
PAIRS_PATH = "stream/links/pairs"
EARLY_PERIODS_PATH = "stream/links/early_periods"

MAX_LAG_MICROS = 3_600_000_000


def start_linking(
    streams: Export, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes each period joined to its master once both have arrived."""
    keys_df = interleave(select_link_columns(streams))
    return start_batches(keys_df, lake, "links", partial(link_batch, lake), interval)


def select_link_columns(export: Export) -> Export:
    """Select the columns needed for linking, with timestamps as epoch microseconds."""
    created_micros = unix_micros(readable_time("created_at"))
    return Export(
        export.master.select(
            "id", "nld_id", "so_so_bhxh", created_micros.alias("master_micros")
        ),
        export.detail.select(
            "id", "master_id", "nld_id", created_micros.alias("detail_micros")
        ),
    )


def link_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Join new periods to all masters seen so far, and buffered early periods to new masters."""
    with lake.update() as update:
        # Materialise the batch to avoid rereading both streams and reparsing timestamps on each use.
        master, detail = separate(materialise(batch, "link-batch"))
        master_state = StateLog(lake, MASTERS_PATH, "id")
        filter_unmatched = partial(
            _find_unmatched_periods, masters=master_state.before(batch_id, master)
        )
        pending_state = StateLog(
            lake, EARLY_PERIODS_PATH, "master_id", filter_unmatched
        )
        master_ids = union_by_name(
            master.select("id"), detail.selectExpr("master_id AS id")
        )

        known_masters = master_state.near(batch_id, master, master_ids)
        unseen_masters = lookup_join(
            deduplicate_by_key(master), known_masters.select("id"), ["id"], "anti"
        )
        new_masters, new_details, pending_details = run_concurrently(
            lake.spark,
            lambda: master_state.append(update, batch_id, unseen_masters),
            lambda: first_arrivals(
                StateLog(lake, PERIOD_IDS_PATH, "id"), update, batch_id, detail
            ),
            lambda: pending_state.near(
                batch_id, detail, master.selectExpr("id AS master_id")
            ),
        )
        resolved_details = lookup_join(
            pending_details,
            new_masters.selectExpr("id AS master_id"),
            ["master_id"],
            "semi",
        )
        candidate_masters = union_by_name(known_masters, new_masters)
        matched_details = _join_to_masters(
            union_by_name(new_details, resolved_details), candidate_masters
        ).filter("has_master")
        run_concurrently(
            lake.spark,
            lambda: BatchLog(lake, PAIRS_PATH).append(
                update, batch_id, matched_details
            ),
            lambda: pending_state.append(
                update,
                batch_id,
                _find_unmatched_periods(new_details, candidate_masters),
            ),
        )


def read_links(lake: Lake) -> DataFrame:
    """Return every period seen so far with its link status, including unmatched periods."""
    unmatched_details = _find_unmatched_periods(
        lake.read(EARLY_PERIODS_PATH), lake.read(MASTERS_PATH)
    )
    return union_by_name(
        lake.read(PAIRS_PATH), unmatched_details.withColumn("status", lit("NO_MASTER"))
    ).select("id", "master_id", "so_so_bhxh", "lag_micros", "status")


def _find_unmatched_periods(detail: DataFrame, masters: DataFrame) -> DataFrame:
    return lookup_join(
        detail, masters.selectExpr("id AS master_id").dropna(), ["master_id"], "anti"
    )


def _join_to_masters(detail: DataFrame, masters: DataFrame) -> DataFrame:
    lag = col("detail_micros") - col("master_micros")
    status = (
        when(~col("nld_id").eqNullSafe(col("master_nld_id")), NLD_ID_MISMATCH)
        .when(lag.isNull(), "NO_TIME")
        .when(F.abs(lag) > MAX_LAG_MICROS, "DELAYED")
        .otherwise("LINKED")
    )
    joined_df = attach_master(detail, masters, "master_micros")
    return joined_df.withColumns({"lag_micros": lag, "status": status})
