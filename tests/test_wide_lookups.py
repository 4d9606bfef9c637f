"""Tests for joining wide rows with tables that are too large to broadcast."""

import pytest
from pyspark.sql.functions import array, col, explode, lit

from coverlake.operators import joins, sieve
from coverlake.operators.folding import (
    NULL_SENTINEL,
    SEPARATOR,
    pack_text_columns,
    unpack_text_columns,
)
from coverlake.operators.joins import filter_by_keys, lookup_join, wide_lookup
from coverlake.plans.queries import quarantine_replay
from tests.shuffles import NO_BROADCASTS, shuffled_rows
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def rows(spark):
    return spark.range(2_000).selectExpr(
        "nullif(id div 2, 7) AS key", "string(id) AS text"
    )


@pytest.fixture
def table(spark):
    return spark.range(50).selectExpr("nullif(id, 7) AS key", "-id AS value")


def test_pack_unpack_round_trip_preserves_bytes(spark):
    # Synthetic edge cases, including the separator, the null sentinel and invalid UTF-8 bytes.
    texts = ["", " ", "lương", SEPARATOR, NULL_SENTINEL, f"a{SEPARATOR}{NULL_SENTINEL}"]
    values = [None, b"\xff\xc3", *(text.encode() for text in texts)]
    value_col = explode(array(*(lit(value).cast("string") for value in values)))
    pairs_df = spark.range(1).select(value_col.alias("a")).withColumn("b", value_col)
    unpacked_df = unpack_text_columns(
        pack_text_columns(pairs_df, ["a", "b"]).repartition(2), ["a", "b"]
    )
    hex_exprs = ["hex(a)", "hex(b)"]
    assert collect_sorted_rows(
        unpacked_df.selectExpr(*hex_exprs)
    ) == collect_sorted_rows(pairs_df.selectExpr(*hex_exprs))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_wide_lookup_shuffles_only_candidate_matches(spark, rows, table, how):
    with settings(spark, NO_BROADCASTS):
        joined_df = wide_lookup(rows, table, "key", how)
        assert 100 <= shuffled_rows(joined_df, "_joined") < 200
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup_join(rows, table, ["key"], how)
    )


def test_wide_lookup_matches_join_keys_of_different_types(spark, rows, table):
    string_key_df = rows.withColumn("key", col("key").cast("string"))
    with settings(spark, NO_BROADCASTS):
        joined_rows = collect_sorted_rows(
            wide_lookup(string_key_df, table, "key", "left")
        )
    assert joined_rows == collect_sorted_rows(
        lookup_join(string_key_df, table, ["key"], "left")
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_saturated_bloom_filter_does_not_change_results(monkeypatch, rows, table, how):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    keys_df = table.select("key")
    assert collect_sorted_rows(
        filter_by_keys(rows, keys_df, how)
    ) == collect_sorted_rows(lookup_join(rows, keys_df, ["key"], how))
