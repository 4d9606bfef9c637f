"""A positional inverted index with phrase and proximity search.

The index is partitioned by document, as in a search engine: each *segment* covers several megabytes
of text and stores one posting list per term. Building it requires no shuffle, and posting lists are
bounded by the segment size, even for the most frequent term. The index is an ordinary DataFrame,
so it can be written once and reused for any number of benchmarks.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from coverlake.llm.batches import (
    WORD_NORMALISATION_TABLE,
    TEXTS_PER_SLICE,
    lengths_to_offsets,
    rebatch,
    to_binary_array,
    text_bytes,
    find_true_runs,
    with_keys,
)
from coverlake.llm.documents import select_keyed_texts
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialise

# Sentinel term for the row that lists a segment's documents in order. No real term can equal it.
DIRECTORY_TERM = ""
INDEX_SCHEMA = (
    "segment long, term string, frequency long, gaps binary, "
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)


def extract_terms(text: Column) -> Column:
    """Tokenize text into normalised index terms."""
    lowered = translate(
        make_valid_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def build_index(docs: DataFrame, segment_bytes: int = 16 << 20) -> DataFrame:
    """Build the inverted index for all rows. Persist it first, as a search reads it twice.

    ``gaps`` holds a term's delta-encoded positions within its segment as little-endian 32-bit
    integers; the first value is absolute. A document is never split across segments.
    """
    texts = select_keyed_texts(docs).withColumns(
        {"text": make_valid_utf8("text"), "partition": spark_partition_id()}
    )
    return texts.mapInArrow(
        partial(_build_index_segments, segment_bytes=segment_bytes), INDEX_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the document key and ``n_words`` of each indexed row."""
    return index.filter(col("term") == DIRECTORY_TERM).select(inline("documents"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_phrases: int = 200_000
) -> DataFrame:
    """Find in-order matches of each phrase's ``terms``, allowing up to ``slop`` intervening words.

    Returns the document key, the phrase's ``label`` (a string), ``start`` and exclusive ``end``
    word offsets, and an ``is_exact`` flag. Only the shortest match per start offset is returned.
    Phrases without terms match nothing. Each task searches one segment for one block of phrases.
    """
    phrases = materialise(phrases.select("label", "terms").distinct(), "phrases")
    n_blocks = math.ceil(phrases.count() / block_phrases) or 1
    phrases = phrases.withColumn(
        "block", pmod(xxhash64("label", "terms"), lit(n_blocks))
    )
    term_col = explode(array_append("terms", DIRECTORY_TERM)).alias("term")
    query_terms = materialise(
        phrases.select("block", term_col).distinct(), "wanted-terms"
    )

    counts = index.join(query_terms, "term", "semi").select(
        "segment", "term", "frequency"
    )
    counts = materialise(counts, "term-counts")
    probes = lookup_join(
        _with_rarest_term(phrases, counts), counts.drop("frequency"), ["term"]
    )
    postings = index.drop("frequency").join(query_terms, "term")

    def search_group(segment_probes: pa.Table, segment_postings: pa.Table) -> pa.Table:
        return _search_segment(segment_probes, segment_postings, slop)

    # Alias the grouping keys to avoid ambiguous references, since both sides share lineage.
    probes = probes.selectExpr(
        "segment AS in_segment", "block AS in_block", "label", "terms"
    )
    grouped = probes.groupBy("in_segment", "in_block").cogroup(
        postings.groupBy("segment", "block")
    )
    return grouped.applyInArrow(
        search_group,
        "doc_id long, text_hash long, label string, start long, end long, is_exact boolean",
    )


def _with_rarest_term(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each phrase's ``term`` with the lowest corpus frequency, used to prune segments."""
    totals = counts.groupBy("term").agg(F.sum("frequency").alias("total"))
    joined = lookup_join(
        phrases.withColumn("term", explode("terms")), totals, ["term"], "left"
    )
    rarest_term = F.min(struct(coalesce("total", lit(0)), "term"))["term"]
    return joined.groupBy(*phrases.columns).agg(rarest_term.alias("term"))


def _build_index_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for idx, batch in enumerate(rebatch(batches, segment_bytes)):
        words, n_words = _dictionary_encode_words(text_bytes(batch))
        frequencies, gaps = _build_postings(words.indices.to_numpy())
        documents = with_keys(
            batch, pa.record_batch({"n_words": n_words})
        ).to_struct_array()
        directory = pa.ListArray.from_arrays([0, len(documents)], documents)
        terms = words.dictionary.cast("string")
        frequencies = np.concatenate([[0], frequencies])
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(frequencies), batch["partition"][0].as_py() << 32 | idx
                ),
                "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), terms]),
                "frequency": frequencies,
                "gaps": to_binary_array(
                    gaps, lengths_to_offsets(frequencies) * gaps.itemsize
                ),
                "documents": pa.concat_arrays(
                    [directory, pa.nulls(len(terms), directory.type)]
                ),
            }
        )


def _dictionary_encode_words(
    texts: Sequence[bytes],
) -> tuple[pa.DictionaryArray, list[int]]:
    """Return the dictionary-encoded words of all texts and the word count of each text."""
    chunks, n_words = [], []
    for text_slice in batched(texts, TEXTS_PER_SLICE):
        normalised = b" ".join(text_slice).translate(WORD_NORMALISATION_TABLE)
        starts, ends = find_true_runs(np.frombuffer(normalised, np.uint8) != ord(" "))
        chunks.append(
            to_binary_array(
                normalised.translate(None, b" "), lengths_to_offsets(ends - starts)
            )
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in text_slice])
        n_words += np.diff(np.searchsorted(starts, text_offsets)).tolist()
    return pa.concat_arrays(chunks).dictionary_encode(), n_words


def _build_postings(term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return term frequencies and concatenated delta-encoded positions, ordered by term id."""
    sort_keys = np.left_shift(term_ids, 32, dtype=np.int64)
    sort_keys |= np.arange(len(term_ids), dtype=np.uint32)
    sort_keys.sort()
    positions = sort_keys.astype("<u4")
    frequencies = np.bincount(term_ids)
    gaps = np.diff(positions, prepend=positions[:1])
    starts = lengths_to_offsets(frequencies)[:-1]
    gaps[starts] = positions[starts]
    return frequencies, gaps


def _search_segment(probes: pa.Table, segment: pa.Table, slop: int) -> pa.Table:
    postings = {
        term: np.cumsum(np.frombuffer(gaps, "<u4"), dtype=np.int64)
        for term, gaps in zip(segment["term"].to_pylist(), segment["gaps"].to_pylist())
    }
    hits = [np.empty((3, 0), np.int64)]
    for probe_idx, terms in enumerate(probes["terms"].to_pylist()):
        if all(term in postings for term in terms):
            starts, ends = _intersect_postings([postings[term] for term in terms], slop)
            if len(starts):
                hits.append(np.stack([np.full(len(starts), probe_idx), starts, ends]))
    probe_idx, starts, ends = np.concatenate(hits, axis=1)

    documents = segment["documents"].drop_null()[0].values
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    phrase_lengths = probes["terms"].combine_chunks().value_lengths().to_numpy()
    matches = pa.table(
        {
            "doc_id": documents.field("doc_id").take(doc_indices),
            "text_hash": documents.field("text_hash").take(doc_indices),
            "label": probes["label"].take(probe_idx),
            "start": starts - doc_offsets[doc_indices],
            "end": ends - doc_offsets[doc_indices],
            "is_exact": ends - starts == phrase_lengths[probe_idx],
        }
    )
    return matches.filter(ends <= doc_offsets[doc_indices + 1])


def _intersect_postings(
    postings: Sequence[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect a phrase's posting lists, shortest first; return match start and end positions."""
    rarest, *others = sorted(
        range(len(postings)), key=lambda offset: len(postings[offset])
    )
    starts = postings[rarest] - rarest
    if slop and rarest:
        starts = np.unique(starts[:, None] - np.arange(slop + 1))
    for offset in others:
        next_positions = _find_next_positions(postings[offset], starts + offset)
        starts = starts[next_positions <= starts + offset + (slop if offset else 0)]
        if not len(starts):
            return starts, starts

    ends = starts + 1
    for positions in postings[1:]:
        ends = _find_next_positions(positions, ends) + 1
    within_slop = ends - starts <= len(postings) + slop
    return starts[within_slop], ends[within_slop]


def _find_next_positions(positions: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the first position at or after each bound, or an out-of-range sentinel if none."""
    next_positions = positions.take(positions.searchsorted(lower_bounds), mode="clip")
    return np.where(next_positions >= lower_bounds, next_positions, 1 << 48)
