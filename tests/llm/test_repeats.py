"""Test suffix sorting and substring deduplication against brute-force references."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries, repeats
from coverlake.llm.batches import find_true_runs
from coverlake.llm.difference_cover import COVER, PERIOD, SuffixSorter
from coverlake.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.support import data_dir, collect_sorted_rows


def remove_repeats_brute_force(
    texts: list[str], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes. Texts must be ordered earliest first."""
    seen, results = set(), []
    for data in (text.encode() for text in texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            duplicate_mask[start : start + min_bytes] |= window in seen
            seen.add(window)
        spans = [
            {"start": start, "end": end}
            for start, end in zip(*find_true_runs(duplicate_mask))
        ]
        results.append(
            (spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def assert_equals_brute_force(spark, rows, min_bytes, **size_options):
    actual = collect_results_by_row(
        spark,
        rows,
        remove_repeats(make_documents_df(spark, rows), min_bytes, **size_options),
    )
    sort_keys = [
        (row["doc_id"] is None, row["doc_id"] or 0, row["text_hash"]) for row in actual
    ]
    texts_by_key = dict(sorted(zip(sort_keys, (text or "" for _, text in rows))))
    expected = dict(
        zip(
            texts_by_key,
            remove_repeats_brute_force(list(texts_by_key.values()), min_bytes),
        )
    )
    assert [(row["removed"], row["kept"]) for row in actual] == [
        expected[key] for key in sort_keys
    ]
    assert any(row["removed"] for row in actual)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xffa\0"]), st.integers(1, 200)
        )
    ),
    st.sampled_from([40, 10_000]),
)
def test_buckets_form_suffix_array_with_long_common_prefixes(runs, bucket_size):
    text = b"".join(pattern * count for pattern, count in runs[:6])
    buckets = list(SuffixSorter(text).buckets(np.arange(len(text)), bucket_size))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= bucket_size


def test_handles_min_length_repeats_overlaps_and_edge_cases(spark):
    passage = generate_prose(1, 60).replace("é", "e")
    rows = [
        (1, f"<{passage}>"),
        (2, f"#{passage[:99]}#"),
        (3, f"%{passage[5:105]}%"),
        (4, passage[150:200]),
        (5, passage[200:260]),
        (6, "ab" * 51),
        (7, "é" * 300),
        (8, passage[:100] + passage[150:250]),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    assert_equals_brute_force(spark, rows, 100)


@pytest.mark.parametrize("min_bytes", [8, 30, 100])
def test_matches_brute_force_with_small_shards_and_shared_passage(spark, min_bytes):
    rng = random.Random(min_bytes)
    shared_passage = generate_prose(2, 25)
    rows = [
        (
            n,
            f"{generate_prose(n % 40, 15)}{rng.random()}{shared_passage[n % 7 :]}{'xyz'[n % 3] * (n % 130)}",
        )
        for n in rng.sample(range(1000), 150)
    ]
    assert_equals_brute_force(
        spark, rows, min_bytes, shard_bytes=4_000, bucket_suffixes=100
    )


def test_processes_all_chunks_of_long_text(spark):
    long_text = generate_prose(3, 40_000)
    assert len(long_text) > 3 * repeats.WINDOWS_PER_CHUNK
    assert_equals_brute_force(
        spark, [(2, long_text + long_text[65_000:140_000]), (1, long_text[-150:])], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    ids, texts = zip(*sorted(stored_rows("documents", "doc_id", "text")))
    sizes = [len(text.encode()) for text in texts]
    assert collect_sorted_rows(
        queries.repeated_passages(spark, data_dir("sf0.001"))
    ) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            ids, sizes, remove_repeats_brute_force(texts, 100)
        )
    ]
