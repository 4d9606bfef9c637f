"""Sequence packing for training data using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the sequence length, and chunks are assigned, longest first, to the sequence with the
least remaining capacity that fits them. Documents are hash-partitioned into *pools* of a few
thousand, each tokenized and packed in one task. The overhead is about one partially filled
sequence per pool.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from coverlake.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    rebatch,
    to_binary_array,
    text_bytes,
)
from coverlake.llm.documents import DOCUMENT_KEY, select_keyed_texts
from coverlake.llm.encoders import Vocabulary, read_vocabulary
from coverlake.operators.partitioning import hot_keys

ID_BYTES = 4


class OpenSequences:
    """A segment tree of partially filled sequences, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._is_occupied = [False] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, sequence_id: int, remaining: int) -> None:
        self._by_room[remaining].append(sequence_id)
        node = self._leaves + remaining
        while node and not self._is_occupied[node]:
            self._is_occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length``; return its id and free capacity, or None."""
        occupied = self._is_occupied
        node = self._leaves + length
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1

        remaining = node - self._leaves
        sequence_id = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            occupied[node] = False
            while node > 1 and not occupied[node ^ 1]:
                node //= 2
                occupied[node] = False
        return sequence_id, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence id and offset. Ties preserve input order."""
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        if not (best_fit := open_sequences.take_tightest(length)):
            best_fit = (n_sequences, capacity)
            n_sequences = n_sequences + 1
        sequence_id, remaining = best_fit
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, capacity - remaining
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    pool_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` and the ``offset`` in that
    sequence. Sequence ids are unique but not consecutive. A document longer than ``capacity`` is
    split into full sequences and a final chunk.

    Null and empty texts produce only ``end_id``. Rows are not deduplicated, so a document can be
    upsampled by repeating it. Packing is independent of input partitioning, except that hot keys
    are spread across pools by salting with the input partition id. Chunks of equal length are
    placed in key order, and null ids are preserved. Extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + ID_BYTES)).first()[0] or 1
    salt = (
        [] if hot_keys(docs, "doc_id") is None else [spark_partition_id().alias("salt")]
    )
    salted = texts.select("*", *salt)
    shuffled = salted.repartition(
        math.ceil(total_bytes / pool_bytes), *salted.drop("text").columns
    )
    pools = shuffled.sortWithinPartitions(*DOCUMENT_KEY).withColumn(
        "pool", spark_partition_id()
    )
    pack_partition = partial(
        _pack_pool,
        vocabulary=read_vocabulary(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
        most_bytes=pool_bytes * 3 // 2,
    )
    return pools.mapInArrow(
        pack_partition,
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens``, and the chunks' ``doc_ids`` and ``lengths``.
    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_tokens = col("n_tokens")
    seq_len = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, seq_len * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _pack_pool(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    most_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one partition, splitting it into batches if duplicate rows make the pool too large."""
    encoder, base_id = vocabulary.encoder(), 0
    for pool in rebatch(batches, most_bytes):
        tokens = encoder.encode(text_bytes(pool))
        ids = np.insert(tokens.ids, tokens.offsets[1:], end_id)
        doc_tokens = np.diff(tokens.offsets) + 1

        chunks_per_row = -(-doc_tokens // capacity)
        row_indices = np.repeat(np.arange(len(pool)), chunks_per_row)
        starts = (
            concatenated_ranges(np.zeros_like(chunks_per_row), chunks_per_row)
            * capacity
        )
        lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
        sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths) * ID_BYTES),
                "doc_tokens": doc_tokens[row_indices],
                "sequence_id": (pool["pool"][0].as_py() << 32) + base_id + sequence_ids,
                "offset": offsets,
            }
        )
        base_id += int(sequence_ids.max()) + 1
