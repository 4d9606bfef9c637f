"""Tests for repair suggestions and drift detection, using synthetic malformed values."""

from pyspark.sql.functions import concat, lit

from coverlake.inputs import read_routed_periods
from coverlake.operators.routing import route_periods
from coverlake.quality.columns import detect_drift
from coverlake.quality.queries import quarantine_repair_suggestions
from coverlake.quality.repairs import suggest_repairs
from coverlake.sources.export import read_export, read_next_export
from tests.support import (
    data_dir,
    make_export,
    make_period,
    collect_sorted_rows,
    make_version,
)

SUGGESTION_COLUMNS = (
    "suggested_tu_thang",
    "suggested_den_thang",
    "suggested_muc_luong",
)


def collect_repair_suggestions(spark, overrides: list[dict]) -> list[tuple]:
    valid_fields = {
        "start": "201911",
        "end": "202002",
        "salary": "4380000",
        "so_thang": None,
    }
    malformed = [
        make_period(n, 1, **valid_fields | override)
        for n, override in enumerate(overrides)
    ]
    master, detail = make_export(
        spark,
        [make_version(1)],
        [*malformed, *malformed, make_period(99, 1, **valid_fields)],
    )
    suggestions = collect_sorted_rows(
        suggest_repairs(route_periods(detail, master)), "id", *SUGGESTION_COLUMNS
    )
    return [row[1:] for row in suggestions]


def test_repair_suggestions_restore_original_values(spark):
    starts = [
        "2019-11",
        "11/2019",
        "20191101",
        "201911.00",
        "\t201911",
        "201911\n",
        "２０１９１１",
    ]
    salaries = [
        "+4,380,000",
        "4380000.",
        "4.380.000",
        "4.38e6",
        " 4380000  đ",
        "4380000 VND",
    ]
    overrides = [
        *({"start": start} for start in starts),
        *({"salary": salary} for salary in salaries),
        {"start": "202002", "end": "2019/11"},
        {"start": "202002", "end": "201911", "so_thang": "4"},
        {"start": None, "so_thang": "4"},
        {"end": "999912", "so_thang": " 4.0"},
    ]
    assert collect_repair_suggestions(spark, overrides) == [
        ("201911", "202002", 4_380_000)
    ] * len(overrides)
    assert collect_repair_suggestions(spark, [{"salary": "N/A"}]) == [
        ("201911", "202002", None)
    ]


def test_single_dot_with_currency_suffix_is_thousands_separator(spark):
    suggestions = collect_repair_suggestions(
        spark, [{"salary": "500.000 đ"}, {"salary": "850.000 VND"}]
    )
    assert [salary for *_, salary in suggestions] == [500_000, 850_000]


def test_no_repair_is_suggested_for_ambiguous_values(spark):
    overrides = [
        {"start": None},
        {"end": "202013", "so_thang": "0"},
        {"start": "202002", "end": "201911", "so_thang": "9"},
        {"start": None, "so_thang": "99999"},
        {"start": "2019-11", "salary": "-5"},
        {"salary": "1e30"},
        {"salary": "+500.000"},
    ]
    assert collect_repair_suggestions(spark, overrides) == [(None, None, None)] * len(
        overrides
    )


def test_repair_suggestions_have_one_row_per_invalid_value_id(spark, exports):
    quarantined_df = read_routed_periods(spark, exports["odd"]).filter(
        "quarantine_reason = 'INVALID_VALUE'"
    )
    suggestions_df = quarantine_repair_suggestions(spark, exports["odd"])
    assert collect_sorted_rows(suggestions_df, "id") == collect_sorted_rows(
        quarantined_df.select("id").distinct()
    )


def test_drift_flags_only_reformatted_and_dropped_columns(spark):
    old_df = read_export(spark, data_dir("sf0.01")).detail
    new_df = read_next_export(spark, data_dir("sf0.01")).detail
    changed_df = new_df.withColumn("muc_luong", concat("muc_luong", lit(" đ"))).drop(
        "ma_don_vi"
    )
    flagged = collect_sorted_rows(
        detect_drift(old_df, changed_df).filter("has_drifted"),
        "column_name",
        "aspect",
        "kind",
    )
    assert {column for column, *_ in flagged} == {"ma_don_vi", "muc_luong"}
    assert [(column, kind) for column, aspect, kind in flagged if aspect == "TYPE"] == [
        ("ma_don_vi", "NUMBER"),
        ("ma_don_vi", "TEXT"),
        ("muc_luong", "NUMBER"),
        ("muc_luong", "TEXT"),
    ]


def test_drift_detects_month_format_changes_that_stay_numeric(spark):
    old_df = read_export(spark, data_dir("sf0.01")).detail.select(
        "tu_thang", "den_thang"
    )
    new_df = old_df.selectExpr(
        "tu_thang || '01' AS tu_thang",
        "right(den_thang, 2) || left(den_thang, 4) AS den_thang",
    )
    increased_df = detect_drift(old_df, new_df).filter(
        "has_drifted AND new_share > old_share"
    )
    assert collect_sorted_rows(increased_df, "column_name", "aspect", "kind") == [
        ("den_thang", "CLEANING", "INVALID"),
        ("tu_thang", "CLEANING", "INVALID"),
        ("tu_thang", "LENGTH", "8"),
    ]


def make_sparse_export(spark, value_expr: str):
    """Build an export with ``bonus`` set to ``value_expr`` in every 50th row; ``unused`` is all null."""
    bonus_expr = f"string(if(id % 50 = 0, {value_expr}, NULL)) AS bonus"
    return spark.range(10_000).selectExpr(bonus_expr, "string(NULL) AS unused")


def test_drift_detects_format_change_in_sparse_column(spark):
    drift_df = detect_drift(
        make_sparse_export(spark, "900000"), make_sparse_export(spark, "900")
    )
    assert collect_sorted_rows(drift_df) == [
        ("bonus", "FILL", "FILLED", 0.02, 0.02, False),
        ("bonus", "LENGTH", "3", 0.0, 1.0, True),
        ("bonus", "LENGTH", "6", 1.0, 0.0, True),
        ("bonus", "SHAPE", "9", 1.0, 1.0, False),
        ("bonus", "TYPE", "NUMBER", 1.0, 1.0, False),
        ("unused", "FILL", "FILLED", 0.0, 0.0, False),
    ]


def test_drift_detects_fill_rate_change_between_sparse_and_all_null(spark):
    sparse_df = make_sparse_export(spark, "900000")
    null_df = make_sparse_export(spark, "NULL")
    for old_df, new_df, fill_rates in (sparse_df, null_df, (0.02, 0.0)), (
        null_df,
        sparse_df,
        (0.0, 0.02),
    ):
        flagged_df = detect_drift(old_df, new_df).filter(
            "has_drifted AND aspect = 'FILL'"
        )
        assert collect_sorted_rows(
            flagged_df, "column_name", "old_share", "new_share"
        ) == [("bonus", *fill_rates)]


def test_drift_groups_rare_lengths_as_other(spark):
    varied_lengths_df = make_sparse_export(spark, "repeat('9', int(id / 50) % 25 + 7)")
    drift_df = detect_drift(
        make_sparse_export(spark, "900000"), varied_lengths_df
    ).filter("aspect = 'LENGTH'")
    assert collect_sorted_rows(
        drift_df, "kind", "old_share", "new_share", "has_drifted"
    ) == [
        ("6", 1.0, 0.0, True),
        ("OTHER", 0.0, 1.0, True),
    ]


def test_drift_counts_each_worker_as_one_observation(spark):
    def make_bonus_df(num_workers: int, short_fifths: int):
        bonus_expr = f"if(id % 5 < {short_fifths}, '900', '900000') AS bonus"
        return spark.range(2_000).selectExpr(
            f"id % {num_workers} AS nld_id", bonus_expr
        )

    drift_counts = [
        detect_drift(make_bonus_df(n, 2), make_bonus_df(n, 3))
        .filter("has_drifted")
        .count()
        for n in (5, 2_000)
    ]
    assert drift_counts == [0, 2]
