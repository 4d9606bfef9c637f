"""Clean a stream of periods and monitor its error rates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from coverlake.functions.columns import all_true
from coverlake.functions.parsing import readable_day
from coverlake.operators.cleaning import MONTH_FLAGS, clean_values, has_valid_values
from coverlake.operators.joins import union_by_name
from coverlake.operators.routing import INVALID_VALUE
from coverlake.schema import LAST_YEAR
from coverlake.sources.lake import Lake
from coverlake.streaming.batches import (
    BatchLog,
    StateLog,
    first_arrivals,
    start_batches,
)

ROUTE_PATHS = {
    "VALID": "stream/valid_periods",
    INVALID_VALUE: "stream/rejected_periods",
}
PROCESSED_IDS_PATH = "stream/passed_ids"
DAILY_QUALITY_PATH = "stream/daily_quality"


def start_value_routing(
    periods: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
    last_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Deduplicate periods by id, then clean, flag and route them to the valid or rejected sink."""
    process_batch = partial(route_batch, lake, last_year=last_year)
    return start_batches(
        periods, lake, "value-routing", process_batch, trigger_interval
    )


def route_batch(
    lake: Lake, periods: DataFrame, batch_id: int, last_year: int = LAST_YEAR
) -> None:
    output_dirs = {
        route: BatchLog(lake, ROUTE_PATHS[route]).folder_of(batch_id)
        for route in ROUTE_PATHS
    }
    route = when(has_valid_values(), "VALID").otherwise(INVALID_VALUE)
    with lake.update() as update:
        new_periods = first_arrivals(
            StateLog(lake, PROCESSED_IDS_PATH, "id"), update, batch_id, periods
        )
        routed_periods = clean_values(new_periods, last_year).withColumn("route", route)
        update.write_split(routed_periods, "route", output_dirs)


def read_routed(lake: Lake) -> DataFrame:
    """Return the union of the valid and rejected periods."""
    return union_by_name(*map(lake.read, ROUTE_PATHS.values()))


def compute_daily_quality(periods: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Count rows and validation failures per UTC day in a batch or streaming DataFrame.

    Rows with unparseable timestamps are grouped under a null day.
    """
    by_day = clean_values(periods, last_year).groupBy(
        readable_day("created_at").alias("event_day")
    )
    return by_day.agg(
        count("*").alias("detail_rows"),
        count_if(~all_true(MONTH_FLAGS)).alias("bad_period"),
        count_if(~col("valid_muc_luong")).alias("bad_salary"),
        (count_if(~has_valid_values()) / count("*")).alias("bad_share"),
    )


def start_daily_quality(
    periods: DataFrame,
    lake: Lake,
    trigger_interval: str | None = None,
    last_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Stream ``compute_daily_quality`` to the lake. Spark's state store holds one row per day."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        lake.replace(DAILY_QUALITY_PATH, batch)

    metrics = compute_daily_quality(periods, last_year)
    return start_batches(
        metrics, lake, "daily-quality", write_batch, trigger_interval, mode="complete"
    )
