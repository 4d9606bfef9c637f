"""Format conversations with typed content parts for training, using only built-in functions.

A conversation becomes::

    <s><|turn|>user<|content|>What is this?
    <|image|></s><|turn|>assistant<|content|>A heron.</s>

The parts of a turn are separated by newlines, and each attachment becomes a placeholder that a data
loader later expands. Special tokens inside texts and roles are escaped reversibly, so a text can
neither terminate its turn nor inject a placeholder.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from coverlake.llm.documents import text_or_empty
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordering import with_neighbours
from coverlake.operators.partitioning import HOT_KEY_ROWS
from coverlake.sources.scratch import materialise

BEGIN = "<s>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"
TEXT, MARKER = "text", "marker"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "double",
    "height": "double",
    "seconds": "double",
    "pages": "double",
}
# (character, lookahead pattern, replacement). The escape character itself must come first.
ESCAPES = (
    ("&", "amp;|lt;|lsqb;", "&amp;"),
    ("<", r"/?s>|\|", "&lt;"),
    ("[", r"/?INST\]", "&lsqb;"),
)


def escape(text: Column) -> Column:
    """Escape ``<s>``, ``</s>``, ``<|``, ``[INST]`` and ``[/INST]``; ordinary text is unchanged."""
    for character, lookahead, escaped in ESCAPES:
        text = regexp_replace(text, rf"\{character}(?={lookahead})", escaped)
    return text


def unescape(text: Column) -> Column:
    for character, _, escaped in reversed(ESCAPES):
        text = replace(text, lit(escaped), lit(character))
    return text


def _build_piece(
    kind: Column | str, content: Column | str, uri=None, n_tokens=None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(content).alias("content"),
        lit(uri).cast("string").alias("uri"),
        lit(n_tokens).try_cast("bigint").alias("n_tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part by its type. Subclasses add types with ``visit_<type>`` methods.

    An attachment whose size is missing or not positive counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on part type, defaulting to text. Unknown types become one-token attachments."""
        part_type = lower(coalesce(part["type"], lit(TEXT)))
        piece = self.attachment("unknown", part, lit(1))
        for method in (name for name in dir(self) if name.startswith("visit_")):
            visited = getattr(self, method)(part)
            piece = when(part_type == method.removeprefix("visit_"), visited).otherwise(
                piece
            )
        return piece

    def visit_text(self, part: Column) -> Column:
        return _build_piece(TEXT, escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        tiles_x = ceil(_valid_size_or_one(part["width"]) / self.tile_pixels)
        tiles_y = ceil(_valid_size_or_one(part["height"]) / self.tile_pixels)
        return self.attachment(
            "image", part, tiles_x.cast("double") * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, _valid_size_or_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _valid_size_or_one(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def attachment(kind: str, part: Column, n_tokens: Column) -> Column:
        return _build_piece(kind, f"<|{kind}|>", part["uri"], ceil(n_tokens))


def _valid_size_or_one(size: Column) -> Column:
    return when((size > 0) & (size < 2**31), size).otherwise(1.0)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = 256,
    task_turns: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and either ``parts`` or a plain ``text``.

    ``parts`` is an array of structs with a ``type`` and any of the other ``PART_FIELDS``. Each
    conversation produces one row per ``segment`` of ``segment_turns`` turns. Conversations with
    more than ``task_turns`` turns are split across tasks. Output columns:

    * ``formatted`` and ``n_turns``
    * ``loss_spans``: ``start`` and ``length``, in code points, of each text of the ``loss_role``
    * ``attachments``: ``start``, ``turn``, ``kind``, ``uri`` and ``n_tokens`` of each placeholder
    * ``attachment_tokens``: total number of tokens that the placeholders expand to

    Null texts and roles are treated as empty, and null ``parts`` fall back to ``text``. Null turn
    numbers sort last, ties are broken by role and content, and duplicate rows are kept. A null
    conversation id is treated like any other id. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    flattened = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        text_or_empty("role").alias("role"),
        transform(_normalise_parts(turns), lambda part: visitor.visit(part)).alias(
            "pieces"
        ),
    )
    turn_index = col("position").cast("bigint") - 1
    segmented = _with_turn_position(flattened, task_turns).withColumns(
        {
            "segment": floor(turn_index / segment_turns),
            "place": turn_index % segment_turns + 1,
        }
    )
    pieces = segmented.select(
        *["conv_id", "segment", "turn", "role", "place"],
        posexplode(_add_turn_markers(col("pieces"))).alias("index", "piece"),
    )
    by_segment = Window.partitionBy("conv_id", "segment")
    window = by_segment.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    length = F.length("piece.content").cast("bigint")
    with_offsets = pieces.select(
        "*",
        "piece.*",
        length.alias("length"),
        (F.sum(length).over(window) - length).alias("start"),
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_loss = (col("kind") == TEXT) & (col("role") == loss_role)
    is_attachment = ~col("kind").isin(TEXT, MARKER)
    return with_offsets.groupBy("conv_id", "segment").agg(
        concat_ws("", collect_sorted(lit(True), "content")["content"]).alias(
            "formatted"
        ),
        F.max("place").alias("n_turns"),
        collect_sorted(is_loss, "length").alias("loss_spans"),
        collect_sorted(is_attachment, "turn", "kind", "uri", "n_tokens").alias(
            "attachments"
        ),
        coalesce(F.sum("n_tokens"), lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted segment into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (substring_index(turn, CONTENT, side) for side in (1, -1))
        text = substring_index(content, END, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = split(substr(formatted, lit(len(BEGIN + TURN) + 1)), rf"\Q{TURN}\E")
    return transform(turns, parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _with_turn_position(turns: DataFrame, task_turns: int) -> DataFrame:
    """Add each turn's ``position`` in its conversation. Hot keys are sorted in slices."""
    sort_keys = [isnull("turn"), "turn", "role", "pieces"]
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    turn_counts = turns.groupBy("conv_id").count()
    hot_keys = materialise(
        turn_counts.filter(col("count") > task_turns), "crowded-conversations"
    )
    if hot_keys.isEmpty():
        return turns.withColumn("position", position)

    regular, skewed = (
        lookup_join(turns, hot_keys, ["conv_id"], how) for how in ("anti", "semi")
    )
    with_row_id = skewed.withColumn("copy", monotonically_increasing_id())
    ranked = with_neighbours(
        with_row_id, ["conv_id"], [*sort_keys, "copy"], ["turn"], task_turns
    )
    return regular.withColumn("position", position).union(
        ranked[[*turns.columns, "position"]]
    )


def _normalise_parts(turns: DataFrame) -> Column:
    """Conform a turn's parts to ``PART_FIELDS``, falling back to its text as the only part."""

    def build_part(values: dict[str, Column]) -> Column:
        fields = PART_FIELDS.items()
        return struct(
            *(
                lit(values.get(name)).try_cast(dtype).alias(name)
                for name, dtype in fields
            )
        )

    fallback = array(
        build_part({"text": col("text")} if "text" in turns.columns else {})
    )
    if not dict(turns.dtypes).get("parts", "").startswith("array<struct<"):
        return fallback
    field_names = turns.schema["parts"].dataType.elementType.names
    parts = transform(
        "parts", lambda part: build_part({name: part[name] for name in field_names})
    )
    return coalesce(parts, fallback) if "type" in field_names else fallback


def _add_turn_markers(pieces: Column) -> Column:
    """Add the header, newline separators and end marker to a turn's pieces."""
    begin = when(col("place") == 1, BEGIN).otherwise("")
    header = concat(begin, lit(TURN), escape(col("role")), lit(CONTENT))

    def add_separator(piece: Column, index: Column) -> Column:
        return when(index == 0, array(piece)).otherwise(
            array(_build_piece(MARKER, "\n"), piece)
        )

    body = flatten(transform(pieces, add_separator))
    return concat(
        array(_build_piece(MARKER, header)), body, array(_build_piece(MARKER, END))
    )
