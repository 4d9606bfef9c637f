"""Tests for rerouting large numbers of stored periods during a merge."""

from coverlake.operators.routing import route_cleaned_periods, route_periods
from coverlake.plans import silver
from tests.shuffles import NO_BROADCASTS, shuffled_rows
from tests.support import (
    make_export,
    make_period,
    collect_sorted_rows,
    settings,
    make_version,
)


def test_periods_of_superseded_versions_are_rerouted_without_shuffle(spark):
    versions = [make_version(n, f"P{n}") for n in range(500)]
    master, detail = make_export(
        spark, versions, [make_period(n, n or None) for n in range(500)]
    )
    stored_df = route_periods(detail, master).localCheckpoint()
    current_master = master.filter("id < 20")
    with settings(spark, NO_BROADCASTS):
        rerouted_df = route_cleaned_periods(stored_df, current_master)
        assert shuffled_rows(rerouted_df, "muc_luong") < 50
    assert collect_sorted_rows(rerouted_df, *stored_df.columns) == collect_sorted_rows(
        route_periods(detail, current_master)
    )
