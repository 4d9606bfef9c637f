"""Version history audits: changes between versions and months covered only by old versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, when

from coverlake.functions.months import format_month_index
from coverlake.operators.calendar import (
    first_month_in,
    last_month_in,
    split_into_blocks,
    with_span,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.routing import get_valid_periods
from coverlake.operators.versions import current_versions, build_version_history
from coverlake.schema import LAST_YEAR
from coverlake.sources.export import Export


def find_lost_months(export: Export, last_year: int = LAST_YEAR) -> DataFrame:
    """Find people with months covered by valid periods in an old version but not the current one."""
    master = export.master.filter("so_so_bhxh IS NOT NULL")
    current = current_versions(master).selectExpr("so_so_bhxh", "id AS current_id")
    version_keys = master.select("id", "nld_id", "so_so_bhxh").distinct()
    versions = lookup_join(version_keys, current, ["so_so_bhxh"])
    periods = get_valid_periods(
        export.detail, versions, "current_id", last_year=last_year
    )

    current_mask = when(col("master_id") == col("current_id"), col("months")).otherwise(
        0
    )
    blocks = (
        split_into_blocks(with_span(periods))
        .groupBy("so_so_bhxh", "current_id", "block")
        .agg(bit_or("months").bitwiseXOR(bit_or(current_mask)).alias("lost"))
    )
    lost_mask = col("lost")
    return (
        blocks.filter(lost_mask != 0)
        .groupBy("so_so_bhxh", "current_id")
        .agg(
            F.sum(bit_count(lost_mask)).cast("int").alias("lost_months"),
            format_month_index(F.min(first_month_in(lost_mask))).alias("first_lost"),
            format_month_index(F.max(last_month_in(lost_mask))).alias("last_lost"),
        )
    )


def diff_version_periods(export: Export, last_year: int = LAST_YEAR) -> DataFrame:
    """Return the periods each version adds, removes or changes, keyed by start month and employer.

    Each period is emitted twice: as the new side of its own version's diff and the old side of
    the next version's. The detail table is therefore read and shuffled once, with no self-join.
    """
    history = build_version_history(export.master.filter("so_so_bhxh IS NOT NULL"))
    periods = get_valid_periods(
        export.detail, history, "previous_id", "next_id", last_year=last_year
    )
    stacked = periods.selectExpr(
        "id",
        "tu_thang",
        "ma_don_vi",
        "so_so_bhxh",
        "int(den_thang) AS den_thang",
        "muc_luong",
        "stack(2, 'new', master_id, previous_id, 'old', next_id, master_id)"
        " AS (side, master_id, previous_id)",
    ).filter("master_id IS NOT NULL AND previous_id IS NOT NULL")

    # Aggregating only numeric values lets Spark use hash aggregation instead of sort aggregation.
    values_at_max_id = (
        expr(f"max_by({column}, if(side = '{side}', id, NULL)) AS {side}_{column}")
        for column in ("den_thang", "muc_luong")
        for side in ("old", "new")
    )
    group_keys = ["master_id", "tu_thang", "ma_don_vi", "so_so_bhxh", "previous_id"]
    compared = stacked.groupBy(*group_keys).agg(*values_at_max_id)
    is_unchanged = "old_den_thang <=> new_den_thang AND old_muc_luong <=> new_muc_luong"
    return compared.filter(f"NOT ({is_unchanged})").selectExpr(
        *group_keys,
        "CASE WHEN old_den_thang IS NULL THEN 'added' WHEN new_den_thang IS NULL THEN 'removed'"
        " ELSE 'changed' END AS change_type",
        "string(old_den_thang) AS old_den_thang",
        "string(new_den_thang) AS new_den_thang",
        "old_muc_luong",
        "new_muc_luong",
    )
