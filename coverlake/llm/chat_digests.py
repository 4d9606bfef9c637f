"""Per-conversation digests for verifying that formatted conversations round-trip exactly.

Segments are formatted and parsed independently, but SHA-256 must be computed sequentially. Spark's
``sha2`` needs its whole input in one value, so oversized conversations are streamed through an
incremental hash instead. Both paths produce the same digests, and a table with no oversized
conversations is processed entirely in the JVM.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.llm.chat import (
    CONTENT,
    END,
    TURN,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialise

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
HASHED_COLUMNS = ("turns", "loss")


def compute_conversation_digests(
    turns: DataFrame, row_bytes: int = 16 << 20
) -> DataFrame:
    """Format conversations, then parse and hash each one's turns and loss text from the output.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each newline-terminated),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Edge cases are handled as in
    ``format_conversations``. Conversations over ``row_bytes`` are never aggregated into one row.
    """
    segments = _parse_segments(format_conversations(turns))
    oversized_ids = materialise(
        _find_oversized_conversations(turns, row_bytes), "oversized-conversations"
    )
    if oversized_ids.isEmpty():
        return _hash_by_aggregation(segments)

    segments = materialise(segments, "read-back-segments")
    regular, oversized = (
        lookup_join(segments, oversized_ids, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    digests = _hash_by_aggregation(regular)
    return digests.union(_hash_by_streaming(oversized, digests.schema.toNullable()))


def _find_oversized_conversations(turns: DataFrame, row_bytes: int) -> DataFrame:
    content_columns = (
        name for name in ("role", "text", "parts") if name in turns.columns
    )
    contents = (col(name).cast("string") for name in content_columns)
    serialised = concat_ws("", lit(TURN + CONTENT + END), *contents)
    sizes = turns.groupBy("conv_id").agg(F.sum(octet_length(serialised)).alias("size"))
    return sizes.where(col("size") > row_bytes).select("conv_id")


def _parse_segments(segments: DataFrame) -> DataFrame:
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parsed = segments.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        length(formatted).alias("formatted_chars"),
        concat_ws("", lines).alias("turns"),
        concat_ws("", extract_loss_texts(formatted, col("loss_spans"))).alias("loss"),
    )
    return parsed.withColumn("loss_chars", length("loss"))


def _hash_by_aggregation(segments: DataFrame) -> DataFrame:
    sorted_segments = sort_array(collect_list(struct("segment", *HASHED_COLUMNS)))
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    conversations = segments.groupBy("conv_id").agg(
        sorted_segments.alias("segments"), *totals
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(concat_ws("", "segments.turns"), 256).alias("turns_sha256"),
        "loss_chars",
        sha2(concat_ws("", "segments.loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _hash_by_streaming(segments: DataFrame, schema: StructType) -> DataFrame:
    binary_df = segments.withColumns(
        {name: col(name).cast("binary") for name in HASHED_COLUMNS}
    )
    sorted_df = binary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(
        partial(_hash_sorted_batches, schema=to_arrow_schema(schema)), schema
    )


def _hash_sorted_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        totals, hashers = Counter(), {name: sha256() for name in HASHED_COLUMNS}
        for segment in segments:
            totals.update({name: segment[name] for name in COUNT_COLUMNS})
            for name, hasher in hashers.items():
                hasher.update(segment[name])
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], schema
        )
