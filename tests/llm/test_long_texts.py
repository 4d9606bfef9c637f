"""Test every document report against brute force on long and degenerate texts, at default sizes."""

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake.llm import queries
from tests.llm.corpus import generate_prose
from tests.llm.test_credentials import (
    HIGH_CONFIDENCE_RULES,
    expected_high_confidence_spans,
)
from tests.llm.test_decontamination import words_of
from tests.llm.test_licenses import find_base_phrase_positions
from tests.llm.test_quality import BASE_METRIC_COLUMNS, base_signals
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_simhash import cluster_by_hamming_distance, reference_simhash
from tests.llm.test_tokens import expected_pieces, library
from tests.support import collect_sorted_rows

BENCHMARK_ITEMS = {9: generate_prose(50, 14), 10: "la " * 12, 11: "日本語の文章です。"}
# All texts and credentials are synthetic. Each text exceeds the operators' chunk sizes.
TEXTS = [
    "a" * 150_000,
    "la " * 50_000,
    " " * 100_000,
    "\r\n" * 50_000,
    "日本語の文章です。 " * 8_000,
    "🙂" * 40_000,
    "0123456789abcdef0123456789abcdef token=madeup-value\n" * 2_000,
    "Under the MIT License, CC BY-NC " * 3_000,
    f"{generate_prose(1, 20_000)} {'=' * 40_000} {generate_prose(2, 20_000)}",
    f"{generate_prose(2, 20_000)} 🙂 {BENCHMARK_ITEMS[9]} Apache License, Version 2 secret: madeup-value",
]


def sha256_hex(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("long-texts")
    tables = {
        "documents": {"doc_id": range(len(TEXTS)), "text": TEXTS},
        "benchmark": {
            "item_id": list(BENCHMARK_ITEMS),
            "text": list(BENCHMARK_ITEMS.values()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def assert_reports(report, columns, compute_expected) -> None:
    expected = [(doc_id, *compute_expected(text)) for doc_id, text in enumerate(TEXTS)]
    assert collect_sorted_rows(report, "doc_id", *columns) == expected


def test_secrets(spark, corpus_dir):
    def compute_expected(text: str) -> tuple:
        spans = expected_high_confidence_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        )
        return *counts, sha256_hex(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        )

    report = queries.secret_spans(spark, corpus_dir)
    assert_reports(
        report, ["n_assign", "n_access", "n_hex", "base_sha256"], compute_expected
    )


def test_repeated_passages(spark, corpus_dir):
    reference = zip(TEXTS, remove_repeats_brute_force(TEXTS, 100))
    expected = {
        text: (len(spans), sha256_hex(deduplicated))
        for text, (spans, deduplicated) in reference
    }
    report = queries.repeated_passages(spark, corpus_dir)
    assert_reports(report, ["n_spans", "kept_sha256"], expected.get)


def test_packing(spark, corpus_dir):
    report = queries.packed_pieces(spark, corpus_dir)
    assert collect_sorted_rows(
        report, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == [
        (doc_id, start, zlib.crc32(token_ids), doc_tokens)
        for doc_id, start, token_ids, doc_tokens in expected_pieces(
            enumerate(TEXTS), 2048
        )
    ]


def test_benchmark_overlap(spark, corpus_dir):
    def compute_expected(text: str) -> tuple:
        words = words_of(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_words in zip(
            BENCHMARK_ITEMS, map(words_of, BENCHMARK_ITEMS.values())
        ):
            size = min(len(item_words), 10)
            ngrams = [
                item_words[pos : pos + size]
                for pos in range(len(item_words) - size + 1)
            ]
            for pos in (
                pos for pos in range(len(words)) if words[pos : pos + size] in ngrams
            ):
                hit_positions.update(range(pos, pos + size))
                item_ids.add(str(item_id))
        return len(words), len(hit_positions), sha256_hex(",".join(sorted(item_ids)))

    report = queries.benchmark_overlap(spark, corpus_dir)
    assert_reports(report, ["n_words", "n_hit", "items_sha256"], compute_expected)


def test_token_counts(spark, corpus_dir):
    report = queries.token_counts(spark, corpus_dir)
    assert_reports(report, ["n_tokens"], lambda text: [len(library()(text))])


def test_licenses(spark, corpus_dir):
    def compute_expected(text: str) -> tuple:
        starts = [start for start, _ in find_base_phrase_positions(text)]
        return len(starts), min(starts, default=None), max(starts, default=None)

    report = queries.license_labels(spark, corpus_dir)
    assert_reports(report, ["n_base", "first_word", "last_word"], compute_expected)


def test_near_duplicates(spark, corpus_dir):
    fingerprints = {text: reference_simhash(text) for text in TEXTS}
    clusters = cluster_by_hamming_distance(list(fingerprints.values()))

    def compute_expected(text: str) -> tuple:
        cluster = clusters[fingerprints[text]]
        return f"{fingerprints[text]:016x}", [
            fingerprints[other] in cluster for other in TEXTS
        ].index(True)

    report = queries.near_duplicates(spark, corpus_dir)
    assert_reports(report, ["fingerprint", "component_id"], compute_expected)


def test_quality_signals(spark, corpus_dir):
    assert_reports(
        queries.quality_verdicts(spark, corpus_dir), BASE_METRIC_COLUMNS, base_signals
    )
