"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs about a hundred times a text's size in memory, so a long text is split into
overlapping chunks that different tasks encode. A chunk's tokens are unreliable near its ends. But
once adjacent chunks agree on a boundary where the tokenizer resets, the left one is correct up to
it and the right one after it, and their counts can be combined. An overlap with no such boundary,
such as one inside a very long word, is widened, and only the adjacent chunks are re-encoded.
A text's count is final only once all its overlaps are aligned, since each relies on the one before.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    every,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    struct,
    try_element_at,
    when,
)

from coverlake.llm.batches import rebatch, text_bytes, with_keys
from coverlake.llm.documents import DOCUMENT_KEY, select_keyed_texts
from coverlake.llm.encoders import Vocabulary, read_vocabulary
from coverlake.operators.joins import union_by_name
from coverlake.operators.partitioning import get_shuffle_partitions
from coverlake.sources.scratch import materialise, stores_result

BATCH_BYTES = 16 << 20
OVERLAP_GROWTH_FACTOR = 8
# A chunk's head overlaps the previous chunk, and its tail the next. Offsets are in code points.
CHUNK_OFFSET_COLUMNS = ("start", "head_end", "tail_start", "end")
CHUNK_SCHEMA = "row long, " + ", ".join(f"{name} long" for name in CHUNK_OFFSET_COLUMNS)

Span = tuple[int, int]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row's key, UTF-8 ``n_bytes`` and ``n_tokens``, as if encoded without chunking.

    Null and empty texts have no tokens, and invalid UTF-8 counts as replacement characters. A
    text of up to ``chunk_chars`` is a single chunk and is counted without a shuffle. Neither that
    size nor ``overlap_chars`` changes the result. Every row is counted, even with a null or
    duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    vocabulary = read_vocabulary(tokenizer_path)
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    is_long = (octet_length("text") > chunk_chars) & (length("text") > chunk_chars)
    unchunked_counts = texts.filter(~is_long).mapInArrow(
        partial(_count_unchunked, vocabulary=vocabulary),
        "doc_id long, text_hash long, n_bytes long, n_tokens long",
    )
    chunked_counts = _count_in_chunks(
        texts.filter(is_long), vocabulary, chunk_chars, overlap_chars
    )
    return unchunked_counts.unionByName(chunked_counts)


@stores_result
def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    extra_columns = {
        "row": monotonically_increasing_id(),
        "n_bytes": octet_length("text"),
    }
    indexed_texts = materialise(texts.withColumns(extra_columns), "long-texts")
    split_texts = partial(_split_into_chunks, stride=chunk_chars, overlap=overlap_chars)

    def split_and_encode(pending_texts: DataFrame) -> DataFrame:
        new_chunks = pending_texts.mapInArrow(
            split_texts, f"{CHUNK_SCHEMA}, text string"
        )
        return new_chunks.repartition(
            get_shuffle_partitions(new_chunks), "row", "start"
        ).mapInArrow(
            partial(_encode_chunks, vocabulary=vocabulary),
            f"{CHUNK_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>",
        )

    chunks = split_and_encode(indexed_texts.select("row", "text"))
    partial_counts = []
    while True:
        chunk_shares = materialise(_with_token_share(chunks), "spliced-chunks")
        partial_counts.append(chunk_shares.filter("is_settled").select("row", "share"))
        if (pending_chunks := chunk_shares.filter("NOT is_settled")).isEmpty():
            break
        overlap_status = struct(
            "tail_start", "end", isnotnull("share").alias("is_aligned")
        )
        overlaps = pending_chunks.groupBy("row").agg(
            collect_list(overlap_status).alias("overlaps")
        )
        new_chunks = split_and_encode(
            indexed_texts.select("row", "text").join(overlaps, "row")
        )
        chunks = _upsert_chunks(pending_chunks.select(new_chunks.columns), new_chunks)

    totals = (
        union_by_name(*partial_counts)
        .groupBy("row")
        .agg(F.sum("share").alias("n_tokens"))
    )
    return indexed_texts.join(totals, "row").select(
        *DOCUMENT_KEY, col("n_bytes").cast("bigint"), "n_tokens"
    )


def _with_token_share(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``share`` of its text's count, null unless it is aligned with the next."""
    text_window = Window.partitionBy("row")
    with_next_head = chunks.withColumn(
        "next_head", lead("head").over(text_window.orderBy("start"))
    )
    sync_offset = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", sync_offset) - try_element_at(
        "next_head", sync_offset
    )
    share = when(isnull("next_head"), col("n_tokens")).otherwise(net_tokens)
    with_share = with_next_head.withColumn("share", share).drop("next_head")
    return with_share.withColumn(
        "is_settled", every(isnotnull("share")).over(text_window)
    )


def _upsert_chunks(existing_chunks: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Merge in the new chunks, dropping existing chunks that start in a range they replace."""
    combined = union_by_name(
        existing_chunks, new_chunks.withColumn("fresh_until", col("tail_start"))
    )
    running_window = Window.partitionBy("row").orderBy("start")
    is_uncovered = col("start") >= coalesce(
        F.max("fresh_until").over(running_window), lit(0)
    )
    flagged = combined.withColumn("stays", isnotnull("fresh_until") | is_uncovered)
    return flagged.filter("stays").select(existing_chunks.columns)


def _count_unchunked(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch(batches, BATCH_BYTES):
        encoder = encoder or vocabulary.encoder()
        texts = text_bytes(batch)
        counts = {
            "n_bytes": [*map(len, texts)],
            "n_tokens": np.diff(encoder.encode(texts).offsets),
        }
        yield with_keys(batch, pa.record_batch(counts))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield all chunks of each text, or only the changed ones if it has previous ``overlaps``."""
    for record in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        text = record["text"]
        if "overlaps" in record:
            prev_overlaps = sorted(tuple(span.values()) for span in record["overlaps"])
            chunks = _widen_unaligned_chunks(prev_overlaps, len(text))
        else:
            initial_overlaps = (
                (offset, offset + overlap)
                for offset in range(stride, len(text), stride)
            )
            chunks = _compute_chunk_offsets(initial_overlaps, len(text))
        offsets = dict(zip(CHUNK_OFFSET_COLUMNS, map(list, zip(*chunks))))
        chunk_texts = [text[start:end] for start, *_, end in chunks]
        yield pa.record_batch(
            {"row": [record["row"]] * len(chunks), **offsets, "text": chunk_texts}
        )


def _compute_chunk_offsets(
    overlaps: Iterable[Span], text_length: int
) -> list[tuple[int, ...]]:
    """Return each chunk's ``CHUNK_OFFSET_COLUMNS`` values, given overlaps in ascending order.

    An overlap is skipped if it reaches the end of the text, or if it starts inside the previous
    one, where a chunk's two synchronisation points could cross.
    """
    disjoint_spans = [(0, 0)]
    for start, end in overlaps:
        if start >= disjoint_spans[-1][1] and end < text_length:
            disjoint_spans.append((start, end))
    return [
        (*head, *tail)
        for head, tail in pairwise([*disjoint_spans, (text_length, text_length)])
    ]


def _widen_unaligned_chunks(
    prev_overlaps: Sequence[tuple[int, int, bool]], text_length: int
) -> list[tuple[int, ...]]:
    """Widen the unaligned overlaps and return the offsets of the chunks that changed."""
    existing_chunks = set(
        _compute_chunk_offsets(
            ((start, end) for start, end, _ in prev_overlaps), text_length
        )
    )
    widened = (
        (start, end if is_aligned else start + (end - start) * OVERLAP_GROWTH_FACTOR)
        for start, end, is_aligned in prev_overlaps
    )
    return [
        chunk
        for chunk in _compute_chunk_offsets(widened, text_length)
        if chunk not in existing_chunks
    ]


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk and count the tokens before each stable boundary in its head and tail."""
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    int_fields = dict.fromkeys(("row", *CHUNK_OFFSET_COLUMNS, "n_tokens"), pa.int64())
    schema = pa.schema(
        {**int_fields, "head": boundary_map_type, "tail": boundary_map_type}
    )
    encoder = None
    for batch in rebatch(batches, BATCH_BYTES):
        encoder = encoder or vocabulary.encoder()
        chunks = batch.to_pylist()
        for chunk in chunks:
            start, size, margin = (
                chunk["start"],
                len(chunk["text"]),
                encoder.unsafe_margin,
            )
            chunk["n_tokens"], tokens_before = encoder.boundaries(chunk["text"])
            # The splitter looks ahead, so its last two boundaries may depend on the chunk's end.
            boundaries = [
                (start + pos, tokens_before[pos])
                for pos in tokens_before
                if margin <= pos <= size - margin
            ]
            chunk["head"] = [
                boundary
                for boundary in boundaries[:-2]
                if boundary[0] < chunk["head_end"]
            ]
            chunk["tail"] = [
                boundary
                for boundary in boundaries[:-2]
                if boundary[0] >= chunk["tail_start"]
            ]
        yield pa.RecordBatch.from_pylist(chunks, schema)
