"""Remove substrings that occur earlier in the corpus, using suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix
array, where all but the earliest are identified as duplicates. The array is sharded so that no task
needs the whole corpus:

1. A window's *anchor* is the minimum hash of its short substrings (a minimizer), so equal windows
   have equal anchors. Consecutive windows usually share an anchor and are shuffled as one *run*.
2. A run whose anchor is unique in the corpus has no duplicates, so its bytes are not shuffled.
3. The other runs are sharded by anchor, and each shard's suffixes are sorted bucket by bucket with
   a difference cover.

Hashes only determine partitioning. Window equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from coverlake.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    rebatch,
    text_bytes,
    find_true_runs,
    with_keys,
)
from coverlake.llm.difference_cover import WORD_BYTES, SuffixSorter
from coverlake.llm.documents import select_keyed_texts
from coverlake.operators.joins import lookup_join
from coverlake.operators.partitioning import get_shuffle_partitions
from coverlake.sources.scratch import materialise, stores_result

# A document's sort key in the corpus: its id (nulls last), with its text hash as the tie-breaker.
ORIGIN_COLUMNS = ("doc_order", "text_hash")
BATCH_BYTES = 8 << 20
# Number of windows whose anchors are computed at once.
WINDOWS_PER_CHUNK = 1 << 16
# An anchor with less data than this fraction of a shard is never worth splitting.
MIN_HOT_SHARD_FRACTION = 1 / 64
# Odd multipliers that mix the bits of a hash.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
# A window range is packed into one integer: its start in the high bits, its length in these bits.
LOW_BITS_MASK = 0xFFFFFFFF


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 4 << 20,
    bucket_suffixes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Texts are
    compared as UTF-8 bytes, and matches are found in the original input and never span documents.
    Returns the document's key, ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive
    ``end``) and the ``kept`` bytes, which may begin or end inside a multi-byte character.

    Nothing is removed from null, empty or short texts, and long ones are not truncated. Duplicate
    rows count as one document and do not match each other. Null ids sort last, and different texts
    with the same id are ordered by hash. Other columns are ignored, and empty input returns no
    rows. ``shard_bytes`` and ``bucket_suffixes`` bound task memory and never change the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = select_keyed_texts(docs).withColumn(
        "doc_order", coalesce("doc_id", lit(2**63 - 1))
    )
    unique_windows = materialise(
        _find_unique_anchor_windows(texts, min_bytes), "lone-windows"
    )
    texts = lookup_join(texts, unique_windows, ORIGIN_COLUMNS, "left")
    first_occurrences = _first_windows(texts, min_bytes, shard_bytes, bucket_suffixes)
    return lookup_join(texts, first_occurrences, ORIGIN_COLUMNS, "left").mapInArrow(
        partial(_remove_repeated_bytes, min_bytes=min_bytes),
        "doc_id long, text_hash long, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_unique_anchor_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's window ranges whose anchor is unique in the corpus."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, min_bytes=min_bytes),
        "anchor long, doc_order long, text_hash long, windows long",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("batches"),
        *(F.min(name).alias(name) for name in (*ORIGIN_COLUMNS, "windows")),
    )
    unique_anchors = anchor_counts.filter("batches = 1 AND windows IS NOT NULL")
    # The shuffle on anchors scatters a document's rows, so map-side aggregation gains nothing.
    return (
        unique_anchors.repartition(*ORIGIN_COLUMNS)
        .groupBy(*ORIGIN_COLUMNS)
        .agg(collect_list("windows").alias("lone"))
    )


@stores_result
def _first_windows(
    texts: DataFrame, min_bytes: int, shard_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return each document's ranges of windows that share an anchor but are first occurrences."""
    passage_schema = "text binary, doc_order long, text_hash long, start long"
    passages = texts.mapInArrow(
        partial(_list_shared_passages, min_bytes=min_bytes), passage_schema
    )
    passages = materialise(_deduplicate_texts(passages), "shared-passages")
    runs = passages.mapInArrow(
        partial(_list_runs, min_bytes=min_bytes), f"anchor long, {passage_schema}"
    )
    runs = materialise(_deduplicate_texts(runs, "anchor"), "shared-runs")
    first_occurrences = (
        _split_hot_anchors(runs, min_bytes, shard_bytes)
        .repartition(get_shuffle_partitions(runs), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_sort_shards, min_bytes, shard_bytes, bucket_suffixes),
            "doc_order long, text_hash long, windows long",
        )
    )
    return first_occurrences.groupBy(*ORIGIN_COLUMNS).agg(
        collect_list("windows").alias("firsts")
    )


def _deduplicate_texts(texts: DataFrame, *by: str) -> DataFrame:
    """Keep the earliest copy of each text, so duplicates never accumulate in one task.

    Only the earliest copy can contain the first occurrence of a window.
    """
    earliest = texts.groupBy(*by, "text").agg(
        F.min(struct(*ORIGIN_COLUMNS, "start")).alias("place")
    )
    return earliest.select(*by, "text", "place.*")


def _split_hot_anchors(runs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Reduce skew by re-keying each window of a hot anchor with its own hash.

    An anchor is hot if its runs exceed the shard size or the average task size, which happens when
    a common substring appears in many different contexts.
    """
    bytes_per_task = (
        runs.agg(F.sum(length("text"))).first()[0] or 0
    ) / get_shuffle_partitions(runs)
    threshold_bytes = min(
        max(bytes_per_task, shard_bytes * MIN_HOT_SHARD_FRACTION), shard_bytes
    )
    sizes = runs.groupBy("anchor").agg(F.sum(length("text")).alias("size"))
    hot_anchors = materialise(
        sizes.filter(col("size") > threshold_bytes).select("anchor"), "hot-anchors"
    )
    if hot_anchors.isEmpty():
        return runs
    window = col("text").substr(col("shift") + 1, lit(min_bytes))
    hot_windows = (
        lookup_join(runs, hot_anchors, ["anchor"], "semi")
        .withColumn("shift", explode(sequence(lit(0), length("text") - min_bytes)))
        .select(
            window.alias("text"),
            *ORIGIN_COLUMNS,
            (col("start") + col("shift")).alias("start"),
        )
        .withColumn("anchor", xxhash64("text"))
    )
    unskewed_runs = lookup_join(runs, hot_anchors, ["anchor"], "anti")
    return unskewed_runs.unionByName(
        materialise(_deduplicate_texts(hot_windows, "anchor"), "hot-windows")
    )


def _iter_anchor_runs(text: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start offset, window count and anchor of each run, one chunk at a time.

    A run ends where the leftmost minimizer changes position, so equal windows never share a run.
    """
    for chunk_start in range(0, len(text) - min_bytes + 1, WINDOWS_PER_CHUNK):
        chunk = text[chunk_start : chunk_start + WINDOWS_PER_CHUNK + min_bytes - 1]
        hashes = (
            np.ndarray((len(chunk) - WORD_BYTES + 1,), "<u8", chunk, strides=(1,))
            * MIX_A
        )
        hashed_bytes = WORD_BYTES
        while 6 * hashed_bytes <= min_bytes:
            hashes ^= hashes >> 29
            hashes = hashes[:-hashed_bytes] * MIX_B + hashes[hashed_bytes:]
            hashed_bytes *= 2
        hashes = hashes.view(np.int64)

        minimizers = hashes & ~LOW_BITS_MASK | np.arange(len(hashes))
        covered = 1
        hashes_per_window = min_bytes - hashed_bytes + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        starts = bounds[:-1]
        yield chunk_start + starts, bounds[1:] - starts, hashes[
            minimizers[starts] & LOW_BITS_MASK
        ]


def _list_anchors(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct anchors, with the window range of those that have one run."""
    for batch in rebatch(batches, BATCH_BYTES):
        runs = [
            (np.full(len(starts), row), starts << 32 | lengths, anchors)
            for row, text in enumerate(text_bytes(batch))
            for starts, lengths, anchors in _iter_anchor_runs(text, min_bytes)
        ]
        if not runs:
            continue
        rows, windows, anchors = map(np.concatenate, zip(*runs))
        anchors, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        origins = _take_origin_columns(batch, rows[first_indices])
        unique_windows = pa.array(windows[first_indices], mask=counts > 1)
        yield pa.record_batch({"anchor": anchors, **origins, "windows": unique_windows})


def _find_uncovered_ranges(
    text: bytes, min_bytes: int, *packed_ranges: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of a text's window ranges that no packed range covers."""
    end_sentinel = np.array([max(len(text) - min_bytes + 1, 0) << 32])
    range_arrays = [
        ranges.values.to_numpy() for ranges in packed_ranges if ranges.is_valid
    ]
    ranges = np.sort(np.concatenate([[0], *range_arrays, end_sentinel]))
    starts = ((ranges >> 32) + (ranges & LOW_BITS_MASK))[:-1]
    ends = ranges[1:] >> 32
    return starts[starts < ends], ends[starts < ends]


def _list_shared_passages(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passages covered by windows with a non-unique anchor, split into chunks."""
    for batch in rebatch(batches, BATCH_BYTES):
        passages = [
            (
                text[start : min(start + WINDOWS_PER_CHUNK, range_end) + min_bytes - 1],
                row,
                start,
            )
            for row, (text, unique_windows) in enumerate(
                zip(text_bytes(batch), batch["lone"])
            )
            for range_start, range_end in zip(
                *_find_uncovered_ranges(text, min_bytes, unique_windows)
            )
            for start in range(range_start, range_end, WINDOWS_PER_CHUNK)
        ]
        if passages:
            texts, rows, starts = map(list, zip(*passages))
            yield pa.record_batch(
                {"text": texts, **_take_origin_columns(batch, rows), "start": starts}
            )


def _list_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into runs and yield the earliest occurrence of each run per batch."""
    # Runs overlap, so they take several times the memory of their passages.
    for batch in map(_sort_by_origin, rebatch(batches, BATCH_BYTES // 8)):
        earliest: dict[bytes, tuple[int, int, int]] = {}
        for row, text in enumerate(text_bytes(batch)):
            for starts, lengths, anchors in _iter_anchor_runs(text, min_bytes):
                ends = starts + lengths + min_bytes - 1
                for start, end, anchor in zip(
                    starts.tolist(), ends.tolist(), anchors.tolist()
                ):
                    earliest.setdefault(text[start:end], (anchor, row, start))
        anchors, rows, starts = np.array(list(earliest.values())).T
        positions = {
            **_take_origin_columns(batch, rows),
            "start": batch["start"].to_numpy()[rows] + starts,
        }
        yield pa.record_batch({"anchor": anchors, "text": list(earliest), **positions})


def _take_origin_columns(
    table: pa.RecordBatch | pa.Table, row_indices
) -> dict[str, pa.Array]:
    return {name: table[name].take(row_indices) for name in ORIGIN_COLUMNS}


def _sort_by_origin(table: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    return table.sort_by([(name, "ascending") for name in (*ORIGIN_COLUMNS, "start")])


def _sort_shards(
    min_bytes: int,
    shard_bytes: int,
    bucket_suffixes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group runs into shards and yield the first occurrences in each shard.

    The input must be sorted by anchor. An anchor is never split across shards.
    """
    shard: list[pa.RecordBatch] = []
    for batch in rebatch(batches, shard_bytes):
        anchors = batch["anchor"].to_numpy()
        split_index = (
            np.searchsorted(anchors, shard[-1]["anchor"][-1].as_py(), "right")
            if shard
            else None
        )
        if shard and split_index < len(batch):
            shard_table = pa.Table.from_batches([*shard, batch[:split_index]])
            yield from _find_first_occurrences_in_shard(
                shard_table, min_bytes, bucket_suffixes
            ).to_batches()
            shard, batch = [], batch[split_index:]
        shard.append(batch)
    if shard:
        shard_table = pa.Table.from_batches(shard)
        yield from _find_first_occurrences_in_shard(
            shard_table, min_bytes, bucket_suffixes
        ).to_batches()


def _find_first_occurrences_in_shard(
    runs: pa.Table, min_bytes: int, bucket_suffixes: int
) -> pa.Table:
    """Scan a shard's suffix array and keep the earliest of each group of equal windows."""
    runs = _sort_by_origin(runs)
    texts = text_bytes(runs)
    offsets = lengths_to_offsets([len(text) for text in texts])
    positions = concatenated_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    sorter = SuffixSorter(b"".join(texts))

    is_first = np.zeros(offsets[-1], bool)
    # Equal windows can span buckets, so the last group's earliest position is carried over.
    carry = positions[:0]
    for bucket in sorter.buckets(positions, bucket_suffixes):
        suffixes = np.concatenate([carry, bucket])
        is_group_start = ~sorter.share_prefix(suffixes[:-1], suffixes[1:], min_bytes)
        earliest = np.minimum.reduceat(
            suffixes, np.flatnonzero(np.concatenate([[True], is_group_start]))
        )
        is_first[earliest[:-1]], carry = True, earliest[-1:]
    is_first[carry] = True

    range_starts, range_ends = find_true_runs(is_first)
    rows = np.searchsorted(offsets, range_starts, side="right") - 1
    doc_offsets = runs["start"].to_numpy()[rows] + range_starts - offsets[rows]
    return pa.table(
        {
            **_take_origin_columns(runs, rows),
            "windows": doc_offsets << 32 | (range_ends - range_starts),
        }
    )


def _remove_repeated_bytes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes of every window that has a shared anchor and is not a first occurrence."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    schema = pa.schema(
        {"n_bytes": pa.int64(), "removed": pa.list_(span_type), "kept": pa.binary()}
    )
    for batch in rebatch(batches, BATCH_BYTES):
        results = []
        for text, unique_windows, first_occurrences in zip(
            text_bytes(batch), batch["lone"], batch["firsts"]
        ):
            removed_spans: list[tuple[int, int]] = []
            starts, ends = _find_uncovered_ranges(
                text, min_bytes, unique_windows, first_occurrences
            )
            for start, end in zip(starts.tolist(), (ends + min_bytes - 1).tolist()):
                should_merge = removed_spans and start <= removed_spans[-1][1]
                removed_spans.append(
                    (removed_spans.pop()[0] if should_merge else start, end)
                )
            bounds = [
                0,
                *(offset for span in removed_spans for offset in span),
                len(text),
            ]
            retained_bytes = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            results.append(
                {"n_bytes": len(text), "removed": removed_spans, "kept": retained_bytes}
            )
        yield with_keys(batch, pa.RecordBatch.from_pylist(results, schema))
