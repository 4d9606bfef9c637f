"""Test phrase search and decontamination against a brute-force word scan."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake.llm import decontamination, queries
from coverlake.llm.decontamination import (
    find_contamination_in_index,
    find_contamination,
)
from coverlake.llm.phrase_index import build_index, find_phrases
from coverlake.specification import load_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
)
from tests.support import assert_same_table, data_dir, collect_sorted_rows, settings

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def find_shortest_matches(words, terms, slop):
    for start in (pos for pos, word in enumerate(words) if word == terms[0]):
        remaining_terms = list(terms)
        for pos in range(start, min(start + len(terms) + slop, len(words))):
            remaining_terms = remaining_terms[words[pos] == remaining_terms[0] :]
            if not remaining_terms:
                yield start, pos + 1
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrases_match_across_segments_and_blocks_but_not_documents(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randint(0, 30)) for _ in range(50)
    ]
    phrases = [rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(40)]
    phrases.append(["unseen", "a"])
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    table = pa.table({"label": [str(n) for n in range(len(phrases))], "terms": phrases})
    index = build_index(docs, segment_bytes=500).coalesce(1)
    matches = find_phrases(index, spark.createDataFrame(table), slop, block_phrases=15)
    assert collect_sorted_rows(
        matches, "doc_id", "label", "start", "end", "is_exact"
    ) == sorted(
        (doc_id, str(label), start, end, end - start == len(terms))
        for doc_id, words in enumerate(texts)
        for label, terms in enumerate(phrases)
        for start, end in find_shortest_matches(words, terms, slop)
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_hit_counts_and_item_ids_match_brute_force(spark, broadcast_limit):
    item_words = generate_prose(1, 30).split()
    items = [
        (10, " ".join(item_words)),
        *[(9, " ".join(item_words[5:]))] * 2,
        (2, "Two, WORDS"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "nameless item"),
        (5, "la " * 12),
        (6, "İ K"),
    ]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, "--".join(item_words[3:13])),
        (3, f"{generate_prose(2, 50_000)} {' '.join(item_words)}"),
        (4, "two words two_words a nameless item"),
        (5, "la " * 25),
        *EDGE_CASE_ROWS,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )

    ngrams = [
        (item_id, words[pos : pos + 10])
        for item_id, words in ((item_id, words_of(text)) for item_id, text in items)
        for pos in range(max(len(words) - 9, bool(words)))
    ]
    for (_, text), actual in zip(rows, collect_results_by_row(spark, rows, result)):
        words = words_of(text)
        hits = [
            (item_id, span)
            for item_id, terms in ngrams
            for span in find_shortest_matches(words, terms, 0)
        ]
        assert actual["n_words"] == len(words)
        assert actual["n_hit"] == len(
            {word_pos for _, span in hits for word_pos in range(*span)}
        )
        assert actual["item_ids"] == sorted(
            {str(item_id) for item_id, _ in hits if item_id is not None}
        )


def test_persisted_index_supports_search_with_slop(spark, tmp_path):
    item_words = generate_prose(1, 10).split()
    docs = make_documents_df(
        spark, [(1, " ".join([*item_words[:4], "inserted", *item_words[4:]]))]
    )
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    benchmark = make_benchmark_df(spark, [(1, " ".join(item_words))])
    hit_counts = [
        find_contamination_in_index(index, benchmark, slop=slop).first().n_hit
        for slop in (0, 1)
    ]
    assert hit_counts == [0, 11]


def test_report_counts_near_and_exact_matches_separately(spark, tmp_path):
    item_words = generate_prose(1, 10).split()
    texts = [
        " ".join([*item_words[:4], *["inserted"] * count, *item_words[4:]])
        for count in range(4)
    ]
    texts.append(f"{texts[0]} {texts[1]}")
    benchmark = pa.table({"item_id": [1], "text": texts[:1]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        pa.table({"doc_id": range(5), "text": texts}), tmp_path / "documents.parquet"
    )
    report = queries.benchmark_overlap(spark, str(tmp_path))
    assert collect_sorted_rows(report.drop("n_words", "items_sha256")) == [
        (0, 10, 1, True, 10, 1),
        (1, 0, 0, False, 11, 1),
        (2, 0, 0, False, 12, 1),
        (3, 0, 0, False, 0, 0),
        (4, 10, 1, True, 21, 1),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a few words")]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "item_ids") == [(3, 0, [])]


def test_report_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").create_view(
                name
            )
        expected = pa.table(connection.sql(load_sql("benchmark_overlap")))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, data_dir("sf0.01")), expected)


def test_ngram_shared_by_many_items_is_matched_once_per_occurrence(spark, monkeypatch):
    match_counts = []

    def find_phrases_spy(*args):
        matches = find_phrases(*args)
        match_counts.append(matches.count())
        return matches

    monkeypatch.setattr(decontamination, "find_phrases", find_phrases_spy)
    prefix = generate_prose(1, 10)
    benchmark = make_benchmark_df(spark, [(n, f"{prefix} {n}") for n in range(500)])
    (actual,) = find_contamination(
        make_documents_df(spark, [(1, f"{prefix} " * 300)]), benchmark
    ).collect()
    assert (actual.n_hit, actual.item_ids) == (3_000, sorted(map(str, range(500))))
    assert match_counts == [300]
