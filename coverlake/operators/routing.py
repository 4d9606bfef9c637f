"""Route periods to Silver or quarantine and record the quarantine reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from coverlake.operators.cleaning import VALUE_FLAGS, clean_values, has_valid_values
from coverlake.operators.joins import salted_lookup, wide_lookup
from coverlake.operators.versions import current_versions
from coverlake.schema import LAST_YEAR
from coverlake.sources.export import Export

# Quarantine reasons, in order of precedence.
MASTER_NOT_CURRENT = "MASTER_NOT_CURRENT"
NLD_ID_MISMATCH = "NLD_ID_MISMATCH"
INVALID_VALUE = "INVALID_VALUE"

# A single-key lookup function from ``joins``, used to join periods to their versions.
JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def attach_master(
    detail: DataFrame,
    versions: DataFrame,
    *extra_columns: str,
    how: str = "left",
    join: JoinFunction = salted_lookup,
) -> DataFrame:
    """Join detail rows to their master version.

    Adds ``has_master`` and the version's ``so_so_bhxh``, ``master_nld_id`` and ``extra_columns``.
    """
    masters = versions.filter("id IS NOT NULL").selectExpr(
        "id AS master_id",
        "so_so_bhxh",
        "nld_id AS master_nld_id",
        "true AS has_master",
        *extra_columns,
    )
    joined = join(detail, masters, "master_id", how)
    return joined.withColumn("has_master", col("has_master").isNotNull())


def route_periods(
    detail: DataFrame,
    current_masters: DataFrame,
    *extra_columns: str,
    last_year: int = LAST_YEAR,
    join: JoinFunction = salted_lookup,
) -> DataFrame:
    """Clean and validate each detail row, adding its person, ``quarantine_reason`` and ``layer``.

    Valid periods of a version in ``current_masters`` get a null reason and the ``SILVER`` layer.
    ``extra_columns`` are additional columns to select from that version.
    """
    return _with_quarantine_reason(
        clean_values(
            attach_master(detail, current_masters, *extra_columns, join=join), last_year
        )
    )


def route_cleaned_periods(periods: DataFrame, current_masters: DataFrame) -> DataFrame:
    """Route periods that already have validation flags, such as ``route_periods`` output."""
    return _with_quarantine_reason(
        attach_master(periods.drop("so_so_bhxh"), current_masters, join=wide_lookup)
    )


def _with_quarantine_reason(periods: DataFrame) -> DataFrame:
    reason = (
        when(~col("has_master"), MASTER_NOT_CURRENT)
        .when(~col("nld_id").eqNullSafe(col("master_nld_id")), NLD_ID_MISMATCH)
        .when(~has_valid_values(), INVALID_VALUE)
    )
    layer = when(col("quarantine_reason").isNull(), "SILVER").otherwise("QUARANTINE")
    routed = periods.withColumn("quarantine_reason", reason).withColumn("layer", layer)
    return routed.drop("has_master", "master_nld_id")


def get_valid_periods(
    detail: DataFrame,
    versions: DataFrame,
    *extra_columns: str,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the periods that qualify for Silver, treating ``versions`` as current.

    The quarantine filter depends on both sides of the join and cannot be pushed down, so rows of
    other versions are never cleaned.
    """
    matched = attach_master(detail, versions, *extra_columns, how="inner")
    routed = _with_quarantine_reason(clean_values(matched, last_year))
    return routed.filter("quarantine_reason IS NULL").drop(
        "quarantine_reason", *VALUE_FLAGS
    )


def get_silver_periods(export: Export, last_year: int = LAST_YEAR) -> DataFrame:
    """Return the valid periods of each person's current version, omitting quarantined rows."""
    return get_valid_periods(
        export.detail, current_versions(export.master), last_year=last_year
    )
