"""Detect and redact credentials, including multi-part credentials found by co-occurrence.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. *Strong* patterns
are always reported. Usernames, URLs and high-entropy strings are *weak*, because they are common
in ordinary text. A weak candidate is reported only if there is a complementary part, at any
distance, in the same *scope*, which is a paragraph or a section of a configuration file.
"""

import bisect
import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    udf,
    when,
)

from coverlake.llm.documents import (
    DOCUMENT_KEY,
    keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialise, stores_result

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
REDACTION = "[REDACTED]"
SCOPE_DELIMITER = re.compile(
    r"\n[ \t\r]*(?=\n|\[[^\[\]\n]*\]\r?$|---\r?$)", re.MULTILINE
)
ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


def _has_high_entropy(match: re.Match) -> bool:
    """Return whether the match has mixed case, digits and high per-character Shannon entropy."""
    token = match[0]
    probabilities = (count / len(token) for count in Counter(token).values())
    has_all_classes = all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.8


class CredentialPattern(NamedTuple):
    """A detection rule whose leftmost, non-overlapping matches are filtered by ``accepts``."""

    kind: str
    role: str
    is_strong: bool
    regex: str
    accepts: Callable[[re.Match], bool] = bool


PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[1]) >= 8,
    ),
    CredentialPattern("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", SECRET, True, r"[0-9a-f]{32,}"),
    CredentialPattern(
        "password",
        SECRET,
        False,
        rf"""(?i:password|passwd|passphrase|secret|\bpass|pwd){ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    CredentialPattern(
        "random", SECRET, False, r"[A-Za-z0-9+/_-]{24,}={0,2}", _has_high_entropy
    ),
    CredentialPattern("url_login", SECRET, False, r"//[^\s/:@]{1,128}:[^\s/@]{1,256}@"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name|_?id)?|login|\buid|(?:client|account|key)_?s?id)"
        rf"{ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        False,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
        rf"|(?i:host(?:name)?|server){ASSIGNMENT_PATTERN}[\w.-]{{3,}}"
        r"|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b",
    ),
)
KINDS = [pattern.kind for pattern in PATTERNS]
STRONG_KINDS = [pattern.kind for pattern in PATTERNS if pattern.is_strong]
SECRET_KINDS = [pattern.kind for pattern in PATTERNS if pattern.role == SECRET]
# Texts with neither a strong match nor a secret have nothing to report and can be skipped.
PREFILTER_PATTERN = "|".join(
    pattern.regex for pattern in PATTERNS if pattern.is_strong or pattern.role == SECRET
)


@stores_result
def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's key and credential ``spans``, sorted by start, then by ``PATTERNS`` order.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and ``linked_to``: the
    start of the nearest complementary part in the same scope, if any, regardless of distance.
    Secrets complement identifiers and endpoints, and vice versa. Null and empty texts have no
    spans, and long texts are scanned in full. Rows with null or duplicate ids each get the spans
    of their own text. Other columns are ignored, and empty input gives an empty result.
    """
    scanned_df = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _extract_candidates(col("text")).alias("parts")
    )
    scanned_df = materialise(scanned_df, "credential-parts")
    parts_df = scanned_df.select(*DOCUMENT_KEY, inline("parts")).distinct()
    linked_df = _with_nearest_complement(parts_df)
    reported_df = linked_df.filter(
        col("kind").isin(STRONG_KINDS) | isnotnull("linked_to")
    )

    span = struct("kind", "start", "end", "linked_to").alias("span")
    sortable_span = struct("start", array_position(lit(KINDS), col("kind")), span)
    spans_df = reported_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(sortable_span))["span"].alias("spans")
    )
    result_df = lookup_join(
        scanned_df.select(*DOCUMENT_KEY), spans_df, DOCUMENT_KEY, "left"
    )
    return result_df.withColumn("spans", coalesce("spans", array()))


def redact_secrets(docs: DataFrame, length_column: str = "n_chars") -> DataFrame:
    """Return ``docs`` with each contiguous run of credential spans replaced by ``REDACTION``.

    ``length_column``, if present, is recomputed for redacted rows. All other rows, including those
    with null text, are unchanged. Only rows that match the prefilter are shuffled.
    """
    is_candidate = _matches_prefilter(text_or_empty())
    candidates_df = materialise(docs.filter(is_candidate), "suspicious-documents")
    joined_df = lookup_join(
        keyed_rows(candidates_df), find_secrets(candidates_df).distinct(), DOCUMENT_KEY
    )
    redact_udf = udf(_redact_spans, "string", useArrow=True)
    redacted_text = redact_udf(make_valid_utf8("row.text"), "spans.start", "spans.end")
    redacted_row = col("row").withField("text", redacted_text)
    if length_type := dict(docs.dtypes).get(length_column):
        redacted_row = redacted_row.withField(
            length_column, length(redacted_text).try_cast(length_type)
        )
    row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    redacted_df = joined_df.select(row.alias("row")).select("row.*")
    return docs.filter(~is_candidate).union(redacted_df)


def _with_nearest_complement(parts_df: DataFrame) -> DataFrame:
    """Add ``linked_to`` using forward and backward windows over each scope to avoid a self-join."""
    start = col("start")
    end = col("end")
    is_secret = col("kind").isin(SECRET_KINDS)
    scope_window = Window.partitionBy(*DOCUMENT_KEY, "scope")

    def find_min_complement(order_by: Column, edge: Column) -> Column:
        part = struct(edge.alias("edge"), start)
        running_window = scope_window.orderBy(order_by)
        min_secret, min_other = (
            F.min(when(cond, part)).over(running_window)
            for cond in (is_secret, ~is_secret)
        )
        return when(is_secret, min_other).otherwise(min_secret)

    def build_link(direction: str, current_edge: Column) -> Column:
        gap = (col(f"{direction}.edge") - current_edge).alias("gap")
        return when(
            isnotnull(direction), struct(gap, col(f"{direction}.start").alias("start"))
        )

    # Negate offsets when looking backward, so the minimum edge is the nearest in both directions.
    neighbours_df = parts_df.withColumns(
        {
            "before": find_min_complement(start, -end),
            "after": find_min_complement(start.desc(), start),
        }
    )
    nearest = least(build_link("before", -start), build_link("after", end))
    return neighbours_df.select(*parts_df.columns, nearest["start"].alias("linked_to"))


def _matches_prefilter(text: Column) -> Column:
    @arrow_udf("boolean")
    def prefilter_udf(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, PREFILTER_PATTERN)

    return prefilter_udf(make_valid_utf8(text))


def _extract_candidates(text: Column) -> Column:
    int_fields = dict.fromkeys(("start", "end", "scope"), pa.int64())
    parts_type = pa.list_(pa.struct({"kind": pa.string(), **int_fields}))

    @arrow_udf("array<struct<kind: string, start: long, end: long, scope: long>>")
    def extract_udf(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        parts = [
            _find_credential_parts(texts[i].as_py()) if matched else []
            for i, matched in enumerate(mask)
        ]
        return pa.array(parts, parts_type)

    return extract_udf(make_valid_utf8(text))


def _find_credential_parts(text: str) -> list[tuple[str, int, int, int]]:
    """Return all strong matches, plus weak ones that do not duplicate another's role and end."""
    scope_boundaries = [match.start() for match in SCOPE_DELIMITER.finditer(text)]
    parts, seen_ends = [], set()
    for pattern in PATTERNS:
        # Mask URLs for the entropy check, since random-looking paths would cause false positives.
        search_text = _mask_urls(text) if pattern.kind == "random" else text
        for match in filter(
            pattern.accepts, re.finditer(pattern.regex, search_text, re.ASCII)
        ):
            if pattern.is_strong or (pattern.role, match.end()) not in seen_ends:
                seen_ends.add((pattern.role, match.end()))
                parts.append(
                    (
                        pattern.kind,
                        *match.span(),
                        bisect.bisect(scope_boundaries, match.start()),
                    )
                )
    return parts


def _mask_urls(text: str) -> str:
    return re.sub(r"""://[^\s"'<>]+""", lambda match: " " * len(match[0]), text)


def _redact_spans(text, starts, ends):
    segments, cursor = [], 0
    for start, end in zip(starts, ends):
        if start > cursor or not segments:
            segments += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
