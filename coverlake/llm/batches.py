"""Python worker helpers for size-bounded batching, word tokenisation and flat arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of texts tokenised at a time, to keep temporary arrays small.
TEXTS_PER_SLICE = 128
# Lowercases A-Z and maps all non-alphanumeric ASCII characters to spaces.
WORD_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def folded_words(text: bytes) -> list[bytes]:
    """Split text into words of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(WORD_NORMALISATION_TABLE).split()


def text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return each row's ``text`` as UTF-8 bytes."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each as soon as it reaches ``target_bytes``."""
    row_overhead = 64
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_overhead
        )
        start = 0
        while start < len(batch):
            cum_sizes = np.cumsum(row_sizes[start:])
            n_rows = min(
                int(np.searchsorted(cum_sizes, remaining_bytes)) + 1, len(cum_sizes)
            )
            buffer.append(batch.slice(start, n_rows))
            start = start + n_rows
            remaining_bytes = remaining_bytes - int(cum_sizes[n_rows - 1])
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` split at ``offsets``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def with_keys(batch: pa.RecordBatch, results: pa.RecordBatch) -> pa.RecordBatch:
    """Prepend the document key columns to ``results``, which has one row per document."""
    keys = batch.select(["doc_id", "text_hash"])
    names = keys.schema.names + results.schema.names
    return pa.record_batch(keys.columns + results.columns, names=names)
