"""Summaries of records excluded from Silver, by reason, employer and person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from coverlake.actions import run_concurrently, create_summary_df
from coverlake.errors import DataQualityError
from coverlake.functions.columns import all_true, safe_divide
from coverlake.operators.joins import lookup_join
from coverlake.operators.routing import (
    INVALID_VALUE,
    MASTER_NOT_CURRENT,
    NLD_ID_MISMATCH,
    get_valid_periods,
)
from coverlake.operators.versions import current_versions
from coverlake.schema import LAST_YEAR
from coverlake.sources.export import Export
from coverlake.sources.scratch import materialise

OUTCOMES = ("SILVER", "OLD_VERSION", "ORPHAN", NLD_ID_MISMATCH, INVALID_VALUE)


def reconcile_period_counts(export: Export, routed: DataFrame) -> DataFrame:
    """Count periods by outcome, raising if the total differs from the export's detail row count.

    ``routed`` is the union of Silver detail and the quarantine.
    """
    per_version = routed.groupBy("master_id", "quarantine_reason").count()
    versions = export.master.selectExpr(
        "id AS master_id", "true AS is_known"
    ).distinct()
    reason = col("quarantine_reason")
    outcome = (
        when(reason.isNull(), "SILVER")
        .when(reason != MASTER_NOT_CURRENT, reason)
        .when(col("is_known"), "OLD_VERSION")
        .otherwise("ORPHAN")
    )
    per_outcome = (
        per_version.join(versions, "master_id", "left")
        .groupBy(outcome)
        .agg(F.sum("count"), count("master_id"))
    )
    spark = routed.sparkSession
    outcome_rows, bronze_count = run_concurrently(
        spark, per_outcome.collect, export.detail.count
    )
    counts = dict.fromkeys(OUTCOMES, (0, 0)) | {
        name: (row_count, id_count) for name, row_count, id_count in outcome_rows
    }
    routed_count = sum(row_count for row_count, _ in counts.values())
    if routed_count != bronze_count:
        raise DataQualityError(
            f"Silver and quarantine hold {routed_count} of {bronze_count} Bronze periods"
        )

    summary = [
        {"outcome": name, "detail_rows": row_count, "master_ids": id_count}
        for name, (row_count, id_count) in counts.items()
    ]
    schema = "outcome string, detail_rows bigint, master_ids bigint"
    outcomes = create_summary_df(spark, summary, schema)
    return outcomes.withColumn(
        "row_share", safe_divide("detail_rows", lit(bronze_count))
    )


def build_employer_scorecard(routed: DataFrame) -> DataFrame:
    """Count the current-version periods that violate each validation rule, per employer."""
    months_valid = all_true(["valid_tu_thang", "valid_den_thang"])
    reason = col("quarantine_reason")
    violations = {
        "wrong_worker": reason == NLD_ID_MISMATCH,
        "bad_month": ~months_valid,
        "reversed_range": months_valid & ~col("valid_period_range"),
        "bad_salary": ~col("valid_muc_luong"),
        "rejected": reason.isNotNull(),
    }
    by_employer = routed.filter(~reason.eqNullSafe(MASTER_NOT_CURRENT)).groupBy(
        "ma_don_vi"
    )
    return by_employer.agg(
        count("*").alias("periods"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    ).withColumn("reject_rate", safe_divide("rejected", "periods"))


def find_people_without_periods(
    export: Export, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find current versions with no valid period, and the latest older version with any periods."""
    master = export.master.select("id", "nld_id", "so_so_bhxh", "created_at")
    current = materialise(current_versions(master), "current-versions")
    valid_periods = get_valid_periods(export.detail, current, last_year=last_year)
    unmatched = current.join(
        valid_periods.selectExpr("master_id AS id").distinct(), "id", "anti"
    )

    period_counts = export.detail.groupBy("master_id").agg(
        count_distinct("id").alias("listed")
    )
    period_counts = period_counts.withColumnRenamed("master_id", "id")
    older_versions = (
        master.distinct().join(current, "id", "anti").join(period_counts, "id", "semi")
    )
    fallbacks = current_versions(older_versions).selectExpr(
        "so_so_bhxh", "id AS fallback_id"
    )

    with_counts = unmatched.join(period_counts, "id", "left")
    return lookup_join(with_counts, fallbacks, ["so_so_bhxh"], "left").selectExpr(
        "id",
        "so_so_bhxh",
        "coalesce(listed, 0) AS listed_periods",
        "if(listed IS NULL, 'NO_DETAIL', 'ALL_QUARANTINED') AS cause",
        "fallback_id",
    )
