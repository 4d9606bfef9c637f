"""Group near-duplicate documents using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance *d* if and only if some *variant* lies within about
*d* / 2 of both. So each distinct fingerprint emits all variants within half the distance, equal
variants are grouped, and the colliding fingerprints are verified and connected by an edge.

At distance 4 there are 2,081 variants per fingerprint, too many to write out for a shuffle. The
shuffle key is therefore the low bits of the variant, its *cell*, and one row represents all of a
fingerprint's variants in that cell; the receiving task enumerates them. Cells use more bits as the
corpus grows, and skewed cells are split further, so a task's work is bounded for any input.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    struct,
)

from coverlake.llm.batches import text_bytes, with_keys
from coverlake.llm.documents import (
    DOCUMENT_KEY,
    select_unique_documents,
    select_keyed_texts,
)
from coverlake.networks.components import connected_components
from coverlake.operators.joins import lookup_join, salted_lookup, union_by_name
from coverlake.operators.partitioning import get_shuffle_partitions
from coverlake.sources.scratch import materialise, stores_result

BITS = 64
# Number of shingle hashes whose bits are counted at once.
HASH_BLOCK_SIZE = 1 << 15
# A cell with over CROWDING times the target variant count is split using SPLIT_BITS more bits.
CROWDING, SPLIT_BITS = 4, 8


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's key and the 64-bit SimHash ``fingerprint`` of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of over half the shingles, duplicates included. A text with fewer than ``shingle_words``
    words is one shingle, and a null text or one without words has fingerprint zero.
    """
    return select_keyed_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_variants: int = 1 << 19,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``is_kept`` flag.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the
    smallest id in the connected component, null only if all its ids are null. One document per
    group is kept: the one with that id, with ties broken by the lower hash. Texts without words
    form a group like any other, and long texts are not truncated. Duplicate rows get identical
    results, other columns are ignored, and empty input returns no rows. ``cell_variants`` controls
    task size and never changes the result.
    """
    fingerprints = materialise(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY)
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    distinct_fingerprints = materialise(distinct_fingerprints, "distinct-fingerprints")

    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, cell_variants
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(distinct_fingerprints, components, ["fingerprint"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    groups = lookup_join(with_roots, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return salted_lookup(fingerprints, groups, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one row, with all its columns, per group of ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_unique_documents(docs, groups.filter("is_kept"))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, cell_variants: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_distance``."""
    radius = math.ceil(max_distance / 2)
    cells_needed = (
        distinct_fingerprints.count()
        * _hamming_ball_size(BITS, radius)
        // cell_variants
    )
    width = min(cells_needed.bit_length(), BITS)
    members = _expand_cells(
        distinct_fingerprints.withColumn("cell", lit(0).cast("bigint")),
        0,
        width,
        radius,
    )

    edge_dfs = []
    while width < BITS:
        ball_sizes = lit(
            [
                _hamming_ball_size(BITS - width, radius - flips)
                for flips in range(radius + 1)
            ]
        )
        cell_loads = members.groupBy("cell").agg(
            F.sum(ball_sizes[_count_flipped_bits(width)]).alias("load")
        )
        hot_cells = cell_loads.filter(col("load") > CROWDING * cell_variants).select(
            "cell"
        )
        hot_cells = materialise(hot_cells, "crowded-cells")
        if hot_cells.isEmpty():
            break
        edge_dfs.append(
            _link_cells(
                lookup_join(members, hot_cells, ["cell"], "anti"), width, max_distance
            )
        )
        members = materialise(
            lookup_join(members, hot_cells, ["cell"], "semi"), "crowded-members"
        )
        new_width = min(width + SPLIT_BITS, BITS)
        members, width = _expand_cells(members, width, new_width, radius), new_width
    return union_by_name(*edge_dfs, _link_cells(members, width, max_distance))


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` of the bits in ``[low, high)``."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _low_bits(width: int) -> Column:
    return col("fingerprint").bitwiseAND(lit((1 << width) - 1 if width < BITS else -1))


def _count_flipped_bits(width: int) -> Column:
    """Return the Hamming distance between a row's cell and the low bits of its fingerprint."""
    return bit_count(col("cell").bitwiseXOR(_low_bits(width)))


def _expand_cells(
    members: DataFrame, width: int, new_width: int, radius: int
) -> DataFrame:
    """Explode each cell member into all cells of ``new_width`` bits that contain its variants."""
    masks_by_flips = [
        _flip_masks(width, new_width, radius - flips).tolist()
        for flips in range(radius + 1)
    ]
    masks = from_json(lit(str(masks_by_flips)), "array<array<bigint>>")
    flipped_bits = col("cell").bitwiseXOR(_low_bits(width)).bitwiseOR(col("mask"))
    return members.withColumn(
        "mask", explode(masks[_count_flipped_bits(width)])
    ).select("fingerprint", _low_bits(new_width).bitwiseXOR(flipped_bits).alias("cell"))


def _link_cells(members: DataFrame, width: int, max_distance: int) -> DataFrame:
    radius = math.ceil(max_distance / 2)
    masks = [_flip_masks(width, BITS, radius - flips) for flips in range(radius + 1)]

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        return _link_cell(cell, masks, max_distance)

    base_variant = (
        col("fingerprint").bitwiseXOR(_low_bits(width)).bitwiseOR(col("cell"))
    )
    # These rows are small but expensive to process, so fix the partition count to avoid coalescing.
    partitioned = members.repartition(
        get_shuffle_partitions(members), "cell"
    ).withColumn("entered", base_variant)
    return partitioned.groupBy("cell").applyInArrow(build_cell_edges, "a long, b long")


def _link_cell(
    cell: pa.Table, masks_by_flips: list[np.ndarray], max_distance: int
) -> pa.Table:
    """Enumerate a cell's variants and return edges between fingerprints that collide on one."""
    fingerprints = cell["fingerprint"].to_numpy()
    base_variants = cell["entered"].to_numpy()
    rows_by_flips = [
        np.flatnonzero(_hamming_distance(fingerprints, base_variants) == flips)
        for flips in range(len(masks_by_flips))
    ]
    variants = np.concatenate(
        [
            (base_variants[rows, None] ^ masks).ravel()
            for rows, masks in zip(rows_by_flips, masks_by_flips)
        ]
    )
    source_rows = np.concatenate(
        [
            np.repeat(rows, len(masks))
            for rows, masks in zip(rows_by_flips, masks_by_flips)
        ]
    )

    order = np.argsort(variants)
    duplicate_indices = np.flatnonzero(np.diff(variants[order]) == 0)
    collisions = order[np.union1d(duplicate_indices, duplicate_indices + 1)]
    variants = variants[collisions]
    source_rows = source_rows[collisions]

    # Pair each fingerprint only with the one nearest to the variant, which is within max_distance
    # of both members of any near-duplicate pair that collides there.
    order = np.lexsort(
        (_hamming_distance(fingerprints[source_rows], variants), variants)
    )
    variants = variants[order]
    source_rows = source_rows[order]
    nearest_rows = source_rows[np.searchsorted(variants, variants)]
    left, right = np.divmod(
        np.unique(source_rows * len(fingerprints) + nearest_rows), len(fingerprints)
    )
    is_match = (
        _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
    )

    roots = _find_local_roots(len(fingerprints), left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node to the lowest in its component, so a dense cell emits one edge per member."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in text_bytes(batch)
        )
        yield with_keys(
            batch, pa.record_batch({"fingerprint": np.frombuffer(packed, np.int64)})
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(42)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(block := np.fromiter(islice(hashes, HASH_BLOCK_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
