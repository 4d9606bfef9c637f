"""Test encoding, token counting and packing against the tokenizer libraries run on full texts."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import queries, token_counts
from coverlake.llm.encoders import DEFAULT_VOCABULARY, read_vocabulary
from coverlake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from coverlake.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.support import data_dir, sort_rows, collect_sorted_rows

# Fragments whose boundaries tokenize differently depending on the surrounding text.
FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\0",
    ],
    *[
        "a",
        "the",
        "Ré",
        "é",
        "e\u0301",
        "жук",
        "日本",
        "あ",
        "🙂",
        "𝔸",
        "12",
        "'",
        "'s",
        "'ll",
        ".",
    ],
    *["<|endoftext|>", "<|endof", "</s>", "▁"],
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name: str = DEFAULT_VOCABULARY):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return read_vocabulary().encoder()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_distinct_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library()(text) for text in texts]


@pytest.mark.parametrize(
    "name", [DEFAULT_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(1)
    fragment_rows = [(n, "".join(rng.choices(FRAGMENTS, k=400))) for n in range(60)]
    wide_overlap_rows = [
        (100, f"{generate_prose(1)} {'ab' * 900} {generate_prose(2)}"),
        (101, " " * 1500 + "end"),
    ]
    rows = [
        *fragment_rows,
        *wide_overlap_rows,
        (102, "<|endoftext|>" * 40),
        *EDGE_CASE_ROWS,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=90,
        overlap_chars=70,
    )
    assert [
        (row["n_bytes"], row["n_tokens"])
        for row in collect_results_by_row(spark, rows, counts_df)
    ] == [
        (len((text or "").encode()), len(library(name)(text or ""))) for _, text in rows
    ]


def test_counts_long_text_with_default_chunk_sizes(spark):
    text = generate_prose(3, 150_000)
    counts_df = count_tokens(make_documents_df(spark, [(1, text)]))
    assert collect_sorted_rows(counts_df, "n_tokens") == [(len(library()(text)),)]


def test_reencodes_only_chunks_around_long_word(spark, monkeypatch):
    encoded_chars = spark.sparkContext.accumulator(0)
    original_encode = token_counts._encode_chunks

    def encode_and_count_chars(batches, vocabulary):
        for batch in batches:
            encoded_chars.add(sum(map(len, batch["text"].to_pylist())))
            yield from original_encode([batch], vocabulary)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_and_count_chars)
    text = f"{generate_prose(1, 20_000)} {'ab' * 1500} {generate_prose(2, 20_000)}"
    counts_df = count_tokens(
        make_documents_df(spark, [(1, text)]), chunk_chars=2000, overlap_chars=100
    )
    assert collect_sorted_rows(counts_df, "n_tokens") == [(len(library()(text)),)]
    assert len(text) < encoded_chars.value < 1.25 * len(text)


def test_count_report_matches_reference_tokenizer(spark):
    source_rows = sorted(stored_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.token_counts(spark, data_dir("sf0.001"))) == [
        (doc_id, len(text.encode()), count := len(library()(text)), count > 512)
        for doc_id, text in source_rows
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_assigns_each_piece_to_best_fit_sequence(case):
    capacity, lengths = case
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    used_capacity = {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        best_fit_offset = max(
            (n for n in used_capacity.values() if n + lengths[piece] <= capacity),
            default=0,
        )
        assert (
            offsets[piece]
            == used_capacity.get(sequence_ids[piece], 0)
            == best_fit_offset
        )
        used_capacity[sequence_ids[piece]] = best_fit_offset + lengths[piece]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    encoded = ((doc_id, [*library()(text or ""), 1]) for doc_id, text in rows)
    return sort_rows(
        (
            doc_id,
            start,
            np.array(ids[start : start + capacity], "<u4").tobytes(),
            len(ids),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


def sequence_sizes(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        spans_by_sequence[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in spans_by_sequence.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(spans[-1]) for spans in spans_by_sequence.values()]


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rows = [
        *((n, generate_prose(n, n)) for n in range(60)),
        *[(70, generate_prose(70))] * 30,
        (80, generate_prose(8, 9000)),
    ]
    rows += EDGE_CASE_ROWS
    single_partition, multi_partition = (
        pack_documents(
            make_documents_df(spark, rows, n_partitions), 1, 100, pool_bytes=10_000
        ).toArrow()
        for n_partitions in (1, 5)
    )
    assert collect_sorted_rows(
        single_partition, "doc_id", "start", "ids", "doc_tokens"
    ) == expected_pieces(rows, 100)
    assert max(sequence_sizes(single_partition)) == 100
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_duplicate_rows_spread_across_pools_that_stay_distinct_after_coalesce(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'same text' AS text"
    )
    pieces = (
        pack_documents(duplicates_df, 1, 100, pool_bytes=100_000).coalesce(1).toArrow()
    )
    assert sum(sequence_sizes(pieces)) == 3 * 40_000
    assert (
        len({sequence_id >> 32 for sequence_id in pieces["sequence_id"].to_pylist()})
        >= 3
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, " a" * 8), (2, " a" * 7), (3, " a" * 4), (4, " a" * 2)]
    sequences_df = assemble_sequences(
        pack_documents(make_documents_df(spark, rows), 1, 10), 10, pad_id=7
    )
    (a,) = library()(" a")
    assert [
        (doc_ids, np.frombuffer(ids, "<u4").tolist())
        for doc_ids, ids in collect_sorted_rows(sequences_df, "doc_ids", "ids")
    ] == [
        ([1], [a] * 8 + [1, 7]),
        ([2], [a] * 7 + [1]),
        ([3, 4], [a, a, a, a, 1, a, a, 1]),
    ]


def test_packing_report_is_complete_with_high_utilization(spark):
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow()
    expected = expected_pieces(
        stored_rows("documents", "doc_id", "text", scale="sf0.01"), 2048
    )
    assert collect_sorted_rows(
        pieces, "doc_id", "start", "ids_crc32", "doc_tokens"
    ) == [
        (doc_id, start, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected
    ]
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 2048 < sum(sizes) / len(sizes) / 0.99


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
    assert pack_documents(make_documents_df(spark, []), end_id=1).collect() == []
