"""Executor-side CSV parsing. Each task receives the lines of a split in order."""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*\r?\z"
# A longer record is assumed to be the text between two stray quotes, and fails the read.
MAX_RECORD_BYTES = 256 * 1024 * 1024

Split = tuple[int, int]
# Segments of a split, in order: an earlier record's continuation, complete records, a partial record.
CONTINUED = "continued"
WHOLE = "whole"
BEGUN = "begun"


class MalformedCsv(ValueError):
    """Raised when a record violates the CSV grammar or does not match the header."""


class CsvLayout(NamedTuple):
    """The header and the splits that start or end in a quoted field or follow only empty lines."""

    path: str
    header: list[str]
    begin_inside: set[Split]
    end_inside: set[Split]
    late_headers: set[Split]

    @property
    def columns(self) -> list[str]:
        return [name or f"_c{index}" for index, name in enumerate(self.header)]

    def malformed(self, reason: object) -> MalformedCsv:
        return MalformedCsv(f"{self.path} is MALFORMED: {reason}")


def parse_splits(
    batches: Iterable[pa.RecordBatch], layout: CsvLayout
) -> Iterator[pa.RecordBatch]:
    """Validate headers and parse the data records that are fully contained in one split."""
    for split, chunks in groupby(_group_lines_by_split(batches), itemgetter(0)):
        expects_header = split[1] == 0 or split in layout.late_headers
        for kind, records in _assemble_records(chunks, split in layout.begin_inside):
            if kind == BEGUN and expects_header:
                raise layout.malformed("a part has another header")
            for batch in _parse_records(records, layout) if kind == WHOLE else ():
                if expects_header:
                    names = [
                        (column[0].as_py() or "").lower() for column in batch.columns
                    ]
                    if names != layout.header:
                        raise layout.malformed("a part has another header")
                    batch, expects_header = batch[1:], False
                yield batch


def cut_pieces(
    batches: Iterable[pa.RecordBatch], layout: CsvLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of records that span splits; ``begins`` marks a record's first one."""
    for split, chunks in groupby(_group_lines_by_split(batches), itemgetter(0)):
        if split in layout.begin_inside or split in layout.end_inside:
            for kind, text in _assemble_records(chunks, split in layout.begin_inside):
                if kind != WHOLE:
                    position = {
                        "file": [split[0]],
                        "offset": [split[1]],
                        "begins": [kind == BEGUN],
                    }
                    yield pa.record_batch({**position, "text": text.view(pa.string())})


def parse_records(
    batches: Iterable[pa.RecordBatch], layout: CsvLayout
) -> Iterator[pa.RecordBatch]:
    """Parse the raw records in the ``text`` column into fields."""
    for batch in batches:
        yield from _parse_records(batch["text"].cast(pa.binary()), layout)


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.Array]]:
    for batch in batches:
        files = batch["file"].to_numpy()
        offsets = batch["offset"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (offsets[1:] != offsets[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (int(files[start]), int(offsets[start])), batch["text"][
                start:end
            ].cast("binary")


def _assemble_records(
    chunks: Iterable[tuple[Split, pa.Array]], is_continuation: bool
) -> Iterator[tuple[str, pa.Array]]:
    """Join a split's lines into records, ending each where the running quote count is even."""
    pending_lines = pa.array([], pa.binary())
    for _, chunk in chunks:
        lines = pa.concat_arrays([pending_lines, chunk])
        quote_counts = (
            np.cumsum(pc.count_substring(lines, '"').to_numpy()) + is_continuation
        )
        boundaries = np.concatenate([[0], np.flatnonzero(quote_counts % 2 == 0) + 1])
        records = _joined(lines, boundaries)
        pending_lines = lines[boundaries[-1] :]
        if is_continuation and len(records):
            yield CONTINUED, records[:1]
            records, is_continuation = records[1:], False
        yield WHOLE, records
    if len(pending_lines):
        yield CONTINUED if is_continuation else BEGUN, _joined(
            pending_lines, [0, len(pending_lines)]
        )


def _joined(lines: pa.Array, boundaries) -> pa.Array:
    """Join the lines between each pair of consecutive ``boundaries`` with newlines."""
    return pc.binary_join(pa.ListArray.from_arrays(boundaries, lines), pa.scalar(b"\n"))


def _parse_records(records: pa.Array, layout: CsvLayout) -> list[pa.RecordBatch]:
    if (
        records.null_count
        or (pc.max(pc.binary_length(records)).as_py() or 0) > MAX_RECORD_BYTES
    ):
        raise layout.malformed("a stray quote hides a record's end")
    if len(
        invalid := records.filter(
            pc.invert(pc.match_substring_regex(records, RECORD_PATTERN))
        )
    ):
        raise layout.malformed(
            f"a stray quote or carriage return in {invalid[0].as_py()[:200]}"
        )

    # Prepend an empty line so a leading U+FEFF in the first value is not read as a byte-order mark.
    text = b"\n%s\n" % _joined(records, [0, len(records)])[0].as_py()
    if not text.strip(b"\r\n"):
        return []
    column_types = dict.fromkeys(layout.columns, pa.string())
    try:
        return csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(
                column_names=layout.columns, use_threads=False, block_size=len(text)
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=column_types, null_values=[""], strings_can_be_null=True
            ),
        ).to_batches()
    except pa.ArrowInvalid as error:
        raise layout.malformed(error) from None
