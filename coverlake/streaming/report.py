"""Incrementally maintain the monthly report from streaming versions and periods.

Each micro-batch retracts the affected people's previous contributions to each month and adds their
current ones. Headcounts and monetary measures are additive across people. Distinct employer counts
are not, so the job also stores period counts per employer and month span, and recounts the affected
employers. State lookups are pruned by key range, so work scales with the people in the batch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from coverlake.actions import run_concurrently
from coverlake.operators.calendar import with_span
from coverlake.operators.joins import lookup_join, union_by_name
from coverlake.operators.measures import (
    MEASURES,
    distinct_count_inputs,
    payroll_sum_inputs,
    with_mean_salary,
)
from coverlake.operators.ordering import get_latest_per_key
from coverlake.operators.routing import get_valid_periods
from coverlake.operators.sieve import KeyBloomFilter
from coverlake.operators.tally import aggregate_by_month
from coverlake.operators.versions import current_versions, version_sort_keys
from coverlake.plans.gold import stage_report
from coverlake.schema import LAST_YEAR
from coverlake.sources.export import Export
from coverlake.sources.lake import Lake, Update
from coverlake.sources.scratch import materialise
from coverlake.streaming.batches import StateLog, interleave, separate, start_batches

OWNERS_PATH = "stream/report/owners"
VERSIONS_PATH = "stream/report/versions"
PERIODS_PATH = "stream/report/periods"
EMPLOYER_SPANS_PATH = "stream/report/employer_spans"
MONTHLY_CHANGES_PATH = "stream/report/monthly_changes"


def start_monthly_report(
    streams: Export,
    lake: Lake,
    trigger_interval: str | None = None,
    last_year: int = LAST_YEAR,
) -> StreamingQuery:
    """Start a query that writes the cumulative Gold report and month dimension after each batch."""
    projected = Export(
        streams.master.select("id", "nld_id", "so_so_bhxh", "created_at"),
        streams.detail.select(
            "master_id", "nld_id", "ma_don_vi", "tu_thang", "den_thang", "muc_luong"
        ),
    )
    process_batch = partial(report_batch, lake, last_year=last_year)
    return start_batches(
        interleave(projected), lake, "monthly-report", process_batch, trigger_interval
    )


def report_batch(
    lake: Lake, batch: DataFrame, batch_id: int, last_year: int = LAST_YEAR
) -> None:
    spans_log = StateLog(lake, EMPLOYER_SPANS_PATH, "ma_don_vi", _aggregate_net_spans)
    monthly_log = StateLog(lake, MONTHLY_CHANGES_PATH, "thang_id", _sum_by_month)
    with lake.update() as update:
        period_changelog = _build_period_changelog(
            lake, update, batch_id, separate(batch), last_year
        )
        net_spans = _aggregate_net_spans(
            period_changelog.withColumnRenamed("sign", "net")
        )
        new_spans = spans_log.append(update, batch_id, net_spans)
        employer_changelog = _build_employer_changelog(
            new_spans, spans_log.near(batch_id, new_spans, new_spans)
        )

        deltas = _compute_monthly_deltas(period_changelog, employer_changelog)
        changes = monthly_log.append(update, batch_id, _sum_by_month(deltas))
        totals = _sum_by_month(
            union_by_name(monthly_log.before(batch_id, changes), changes)
        )
        covered_months = with_mean_salary(totals.filter("periods > 0"))
        stage_report(update, covered_months.select("thang_id", *MEASURES))


def _build_period_changelog(
    lake: Lake, update: Update, batch_id: int, batch: Export, last_year: int
) -> DataFrame:
    """Return the affected people's Silver periods before (``sign`` -1) and after (1) the batch."""
    owners_log = StateLog(lake, OWNERS_PATH, "id")
    versions_log = StateLog(lake, VERSIONS_PATH, "so_so_bhxh", current_versions)
    periods_log = StateLog(lake, PERIODS_PATH, "master_id")
    new_owners, new_versions, new_periods = run_concurrently(
        lake.spark,
        lambda: owners_log.append(
            update, batch_id, batch.master.select("id", "so_so_bhxh").distinct()
        ),
        lambda: versions_log.append(update, batch_id, current_versions(batch.master)),
        lambda: periods_log.append(update, batch_id, batch.detail),
    )
    referenced_ids = new_periods.selectExpr("master_id AS id")
    period_owners = owners_log.near(batch_id, new_owners, referenced_ids).join(
        referenced_ids, "id", "semi"
    )
    person_keys = materialise(
        union_by_name(new_owners, period_owners).select("so_so_bhxh").distinct(),
        "people",
    )

    previous = lookup_join(
        versions_log.near(batch_id, new_versions, person_keys),
        person_keys,
        ["so_so_bhxh"],
        "semi",
    )
    candidates = _build_changelog(new_versions, previous)
    latest_versions = get_latest_per_key(
        candidates, ["sign", "so_so_bhxh"], version_sort_keys(candidates)
    )
    latest_versions = materialise(latest_versions, "versions")

    master_ids = latest_versions.selectExpr("id AS master_id")
    stored = periods_log.near(batch_id, new_periods, master_ids)
    # Filter before the shuffle: most periods in these key ranges belong to superseded versions.
    filtered = KeyBloomFilter(master_ids).candidates(
        union_by_name(new_periods.withColumn("is_new", lit(True)), stored)
    )
    signed_periods = get_valid_periods(
        filtered, latest_versions, "sign", last_year=last_year
    )
    spans = with_span(signed_periods.filter("sign = 1 OR is_new IS NULL"))
    changelog = spans.select(
        "sign", "so_so_bhxh", "ma_don_vi", "start", "end", "muc_luong"
    )
    return materialise(changelog, "signed-periods")


def _build_changelog(new_rows: DataFrame, previous_rows: DataFrame) -> DataFrame:
    """Return the rows before the batch (``sign`` -1) and after it (``sign`` 1)."""
    signed_previous_rows = previous_rows.selectExpr(
        "*", "explode(array(-1, 1)) AS sign"
    )
    return union_by_name(new_rows.selectExpr("*", "1 AS sign"), signed_previous_rows)


def _aggregate_net_spans(spans: DataFrame, *by: str) -> DataFrame:
    totals = spans.groupBy(*by, "ma_don_vi", "start", "end").agg(
        F.sum("net").alias("net")
    )
    return totals.filter("net != 0")


def _build_employer_changelog(
    new_spans: DataFrame, previous_spans: DataFrame
) -> DataFrame:
    """Return the affected employers' spans with at least one period, before and after the batch."""
    affected_spans = lookup_join(
        previous_spans, new_spans.select("ma_don_vi").distinct(), ["ma_don_vi"], "semi"
    )
    return _aggregate_net_spans(
        _build_changelog(new_spans, affected_spans), "sign"
    ).drop("net")


def _sum_by_month(changes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in changes.drop("thang_id").columns)
    return changes.groupBy("thang_id").agg(*sums)


def _compute_monthly_deltas(periods: DataFrame, employers: DataFrame) -> DataFrame:
    """Return the batch's signed deltas for each month's measures."""
    spans = union_by_name(
        periods.drop("ma_don_vi").withColumn("periods", lit(1)), employers
    )
    distinct_inputs = distinct_count_inputs()
    sum_inputs = {**payroll_sum_inputs(), "periods": col("periods")}
    totals_by_sign = aggregate_by_month(
        spans, ["sign"], distinct=distinct_inputs, sums=sum_inputs
    )
    delta_exprs = (
        f"if(sign > 0, {name}, -{name}) AS {name}"
        for name in [*distinct_inputs, *sum_inputs]
    )
    return totals_by_sign.selectExpr("thang_id", *delta_exprs)
