"""Tests for streaming jobs: late data, duplicates arriving far apart, restarts and batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from coverlake.errors import LakeError
from coverlake.plans.silver import build_silver_master
from coverlake.sources.lake import Dataset
from coverlake.streaming import values, versions
from tests.support import make_df, make_period, make_arrow_table, make_version


def split_into_random_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[batch_index::num_batches] for batch_index in range(num_batches)]


def test_stream_rejects_master_table_written_by_batch_job(spark, lake):
    master_df = make_df(spark, "master", [make_version(1)])
    lake.replace(Dataset.SILVER_MASTER, master_df)
    with pytest.raises(LakeError, match="not written by"):
        versions.merge_versions(lake, master_df, 0)


def make_out_of_order_batches() -> list[tuple[list[dict], list[dict]]]:
    """Build batches with ten new versions each, early, on-time and very late periods, and duplicates."""
    rng = random.Random(5)
    masters = [
        make_version(n, f"P{rng.randrange(n + 1)}", raw_response=f"{n:x}" * 99)
        for n in range(200)
    ]
    details = [
        make_period(
            n, rng.choice([n // 2, n // 2, n // 2 + 15, n // 9]), employer=f"E{n % 7}"
        )
        for n in range(400)
    ]
    return [
        (
            [*masters[10 * n : 10 * n + 10], masters[n]],
            [*details[20 * n : 20 * n + 20], details[n]],
        )
        for n in range(20)
    ]
