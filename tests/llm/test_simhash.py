"""Test SimHash fingerprints and clustering against an all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from coverlake.llm import queries
from coverlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.support import data_dir, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(0, 50), (1, 500), (3, 10**9), (4, 10**9), (4, 12_000)],
)
def test_edge_components_match_hamming_distance_clusters(
    spark, distance, cell_variants
):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, n_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(70))]
    neighbours = [flip_random_bits(centre, n % 7) for n, centre in enumerate(centres)]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(1, 5)) for _ in range(150)
    ]
    fingerprints = sorted({*centres, *neighbours, *dense_cluster})
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges = collect_sorted_rows(
        build_fingerprint_edges(spark.createDataFrame(table), distance, cell_variants)
    )
    actual = find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    )
    assert actual == cluster_by_hamming_distance(fingerprints, distance)


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = generate_prose(1, 40_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (5, "One  TWO"),
        (6, "one two"),
    ]
    rows += EDGE_CASE_ROWS
    actual = collect_results_by_row(
        spark, rows, near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert [row["fingerprint"] % 2**64 for row in actual] == [
        reference_simhash(text) for _, text in rows
    ]
    component_ids = [row["component_id"] for row in actual]
    assert component_ids == [3, 3, 3, 5, 5, -5, -5, -5, -2, 900, 900, 900, None, -5]


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-5,),
        (-2,),
        (900,),
        (900,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    source_rows = stored_rows("documents", "doc_id", "text", scale="sf0.01")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in source_rows}
    groups = cluster_by_hamming_distance(list(fingerprints.values()))
    assert any(len(group) > 1 for group in groups.values())
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir("sf0.01"))
    ) == sorted(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    )
