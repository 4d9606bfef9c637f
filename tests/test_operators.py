"""Tests for shared operators against brute-force implementations on random data with a hot key."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from coverlake.operators import calendar, ordering
from coverlake.operators.checks import compute_integrity_counts
from coverlake.operators.joins import lookup_join
from coverlake.operators.tally import aggregate_by_month
from coverlake.operators.versions import current_versions
from coverlake.sources.export import Export
from tests.support import (
    make_df,
    sort_rows,
    make_period,
    collect_sorted_rows,
    make_version,
)

KEYS = ["hot", "hot", "hot", "a", "b", "", None]


def make_partitioned_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(1)
    starts = [rng.randrange(23_900, 24_300) for _ in range(150)] + [
        24_000,
        24_059,
        24_060,
    ]
    return [
        {
            "group": rng.choice(["x", None]),
            "member": rng.choice(KEYS),
            "start": start,
            "end": start + rng.choice([0, 0, 1, 5, 11, 59, 130]),
            "amount": rng.choice([None, 0, 3, 70]),
        }
        for start in starts
    ]


def months_in_span(span):
    return range(span["start"], span["end"] + 1)


def test_aggregate_by_month_matches_full_month_expansion(spark, spans):
    spans_by_month_and_group = defaultdict(list)
    for span in spans:
        for month in months_in_span(span):
            spans_by_month_and_group[
                f"{month // 12}{month % 12 + 1:02d}", span["group"]
            ].append(span)
    expected = [
        (
            *key,
            len({s["member"] for s in group_spans} - {None}),
            sum(s["amount"] or 0 for s in group_spans),
        )
        for key, group_spans in spans_by_month_and_group.items()
    ]
    totals_df = aggregate_by_month(
        make_partitioned_df(spark, spans),
        ["group"],
        distinct={"members": col("member")},
        sums={"amounts": col("amount")},
    )
    assert collect_sorted_rows(totals_df) == sort_rows(expected)


def test_spells_are_contiguous_ranges_of_covered_months(spark, spans):
    short_spans = [span for span in spans if len(months_in_span(span)) < 13]
    months_by_key = {
        key: {m for s in short_spans if s["member"] == key for m in months_in_span(s)}
        for key in KEYS
    }
    expected = []
    for key, months in months_by_key.items():
        starts = sorted(month for month in months if month - 1 not in months)
        ends = sorted(month for month in months if month + 1 not in months)
        gaps = [
            None,
            *(
                start - prev_end - 1
                for start, prev_end in zip(starts[1:], ends, strict=False)
            ),
        ]
        spells = zip(starts, ends, gaps, strict=True)
        expected += [
            (key, number, *spell) for number, spell in enumerate(spells, start=1)
        ]

    df = make_partitioned_df(spark, short_spans)
    spells_df = calendar.merge_into_spells(df, "member").drop("periods")
    assert collect_sorted_rows(spells_df) == sort_rows(expected)
    month_counts = dict(
        collect_sorted_rows(calendar.count_covered_months(df, "member"))
    )
    assert month_counts == {key: len(months) for key, months in months_by_key.items()}


def test_expand_months_matches_range_join_with_month_dimension(spark):
    period_rows = [
        make_period(1, 1, "201911", "202002"),
        make_period(2, 1, "202005", "202005"),
    ]
    periods = make_df(spark, "detail", period_rows)
    months = [
        month for (month,) in collect_sorted_rows(calendar.month_dimension(periods))
    ]
    assert months == [
        "201911",
        "201912",
        "202001",
        "202002",
        "202003",
        "202004",
        "202005",
    ]
    assert collect_sorted_rows(calendar.expand_months(periods), "id", "thang_id") == [
        (row["id"], month)
        for row in period_rows
        for month in months
        if row["tu_thang"] <= month <= row["den_thang"]
    ]


@pytest.mark.parametrize(
    "task_rows", [40, 1_000], ids=["hot groups sliced", "one window"]
)
def test_with_neighbours_matches_full_sort(spark, task_rows):
    rng = random.Random(2)
    rows = [
        {"key": rng.choice(KEYS), "at": rng.choice([None, *range(20)]), "id": n}
        for n in range(300)
    ]
    expected = []
    for key in set(KEYS):
        ids = [
            id
            for _, id in sort_rows((r["at"], r["id"]) for r in rows if r["key"] == key)
        ]
        padded = [None, *ids, None]
        expected += [(id, n + 1, padded[n], padded[n + 2]) for n, id in enumerate(ids)]

    df = make_partitioned_df(spark, rows)
    neighbours_df = ordering.with_neighbours(
        df, ["key"], ["at", "id"], ["id"], task_rows
    )
    ids = neighbours_df.selectExpr(
        "id", "position", "previous.id AS before", "following.id AS after"
    )
    assert collect_sorted_rows(ids) == sort_rows(expected)


def test_integrity_counts_match_row_by_row_check(spark):
    rng = random.Random(4)
    ids = [None, *range(12)]
    worker_ids = [None, 1, 1, 2]
    masters = [
        make_version(rng.choice(ids), nld_id=rng.choice(worker_ids)) for _ in range(14)
    ]
    details = [
        make_period(n, rng.choice(ids), nld_id=rng.choice(worker_ids))
        for n in range(200)
    ]

    def get_master_worker_ids(row):
        return {m["nld_id"] for m in masters if m["id"] == row["master_id"] is not None}

    export = Export(
        make_df(spark, "master", masters), make_df(spark, "detail", details)
    )
    assert compute_integrity_counts(export).first().asDict() == {
        "master_rows": 14,
        "detail_rows": 200,
        "orphans": sum(not get_master_worker_ids(row) for row in details),
        "mismatches": sum(
            bool(row["nld_id"] and get_master_worker_ids(row) - {None, row["nld_id"]})
            for row in details
        ),
    }


def test_lookup_join_matches_null_to_null_but_not_to_empty_string(spark):
    df = make_partitioned_df(spark, [{"key": key} for key in (None, "", "a")])
    lookup_df = make_partitioned_df(
        spark, [{"key": None, "value": 1}, {"key": "a", "value": 2}]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_string_ids_are_ranked_numerically(spark):
    ids_by_person = {
        "A": ["9", "10"],
        "B": ["0011", "9", "x"],
        "C": ["9" * 19, "1" + "0" * 40],
        "D": ["z", "0"],
    }
    rows = [
        make_version(id, person)
        for person, version_ids in ids_by_person.items()
        for id in version_ids
    ]
    current_ids = dict(
        collect_sorted_rows(
            current_versions(make_partitioned_df(spark, rows)), "so_so_bhxh", "id"
        )
    )
    assert current_ids == {"A": "10", "B": "0011", "C": "1" + "0" * 40, "D": "0"}
