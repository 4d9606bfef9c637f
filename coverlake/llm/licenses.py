"""Licence detection with prioritised signature rules.

A single pass over a text's words prefilters signatures by keyword, so only a few candidates are
evaluated. Overlapping detections are then resolved by priority and containment: "GNU Lesser
General Public License, version 3" matches LGPL 3 only, not GPL 3 or an unversioned GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from coverlake.llm.batches import folded_words, text_bytes, with_keys
from coverlake.llm.documents import select_keyed_texts
from coverlake.llm.license_rules import BASE_PHRASES, TIERS

BASE_CONFIDENCE = 0.5

Tiers = Sequence[tuple[Mapping[str | None, Sequence[str]], float]]


class Signature(NamedTuple):
    """A compiled rule. A lower ``tier`` has priority; ``order`` is its index across all tiers."""

    tier: int
    order: int
    label: str | None
    confidence: float
    keyword: bytes
    regex: bytes
    is_base: bool = False


class Detection(NamedTuple):
    start: int
    end: int
    signature: Signature


def compile_signatures(
    tiers: Tiers = TIERS, base_phrases: Mapping[str, str] = BASE_PHRASES
) -> list[Signature]:
    """Compile rules written in the ``license_rules`` syntax into signatures."""
    signatures = []
    for tier, (rules, confidence) in enumerate(tiers):
        for label, source in (
            (label, source) for label in rules for source in rules[label]
        ):
            keywords = [word for word in re.findall(r"\w+", source) if word.isupper()]
            if len(keywords) != 1:
                raise ValueError(f"{source!r} needs exactly one keyword in capitals")
            pattern = re.sub(r"\blicense", "licen[cs]e", source).lower()
            pattern = re.sub(r" ~(\d+)", r"(?: [^ ]+){0,\1}?", pattern)
            keyword = keywords[0].lower().encode()
            regex = f" ({pattern})(?= )".encode()
            signatures.append(
                Signature(tier, len(signatures), label, confidence, keyword, regex)
            )
    for phrase, label in base_phrases.items():
        words = folded_words(phrase.encode())
        keyword = max(words, key=len)
        regex = b" (?=(%s) )" % re.escape(b" ".join(words))
        lowest_priority = (len(tiers), len(signatures))
        signatures.append(
            Signature(*lowest_priority, label, BASE_CONFIDENCE, keyword, regex, True)
        )
    return signatures


def scan_licenses(
    docs: DataFrame,
    tiers: Tiers = TIERS,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect licences in each document.

    Returns the document key, ``n_words``, ``detections``, sorted distinct ``labels`` and ``score``
    (the highest confidence). Each detection has a ``label``, ``start`` and exclusive ``end`` word
    offsets, a ``confidence`` and an ``is_base`` flag marking ``base_phrases`` matches, which are
    never suppressed. Ties between detections go to the earlier rule.

    Null and empty texts have no detections and score 0. Long texts are not truncated. Every row is
    scanned, including those with null or duplicate ids. Extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    by_keyword = defaultdict(list)
    for signature in compile_signatures(tiers, base_phrases):
        by_keyword[signature.keyword].append(signature)
    scanned = select_keyed_texts(docs).mapInArrow(
        partial(_scan_batches, by_keyword=dict(by_keyword)),
        "doc_id long, text_hash long, n_words long, detections array<struct<"
        "label: string, start: long, end: long, confidence: double, is_base: boolean>>",
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("detections.label")),
            "score": coalesce(array_max("detections.confidence"), lit(0.0)),
        }
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], by_keyword: Mapping[bytes, list[Signature]]
) -> Iterator[pa.RecordBatch]:
    span_fields = {"label": pa.string(), "start": pa.int64(), "end": pa.int64()}
    detection_type = pa.struct(
        {**span_fields, "confidence": pa.float64(), "is_base": pa.bool_()}
    )
    schema = pa.schema({"n_words": pa.int64(), "detections": pa.list_(detection_type)})
    keywords = set(by_keyword)
    for batch in batches:
        results = []
        for words in map(folded_words, text_bytes(batch)):
            candidates = [
                sig for word in keywords.intersection(words) for sig in by_keyword[word]
            ]
            detections = [
                (sig.label, start, end, sig.confidence, sig.is_base)
                for start, end, sig in _resolve_overlaps(
                    _match_signatures(words, candidates)
                )
            ]
            results.append({"n_words": len(words), "detections": detections})
        yield with_keys(batch, pa.RecordBatch.from_pylist(results, schema))


def _match_signatures(
    words: list[bytes], signatures: list[Signature]
) -> Iterator[Detection]:
    if not signatures:
        return
    text = b" %s " % b" ".join(words)
    space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    for signature in signatures:
        for match in re.finditer(signature.regex, text):
            start, end = space_offsets.searchsorted(
                [match.start(), match.end(1)]
            ).tolist()
            yield Detection(start, end, signature)


def _resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop non-base detections contained in a retained one or overlapping a higher-priority one."""

    def priority_key(match: Detection) -> tuple[int, ...]:
        return (
            match.signature.tier,
            match.start - match.end,
            match.signature.order,
            match.start,
        )

    def suppresses(other: Detection, match: Detection) -> bool:
        contains = other.start <= match.start and match.end <= other.end
        return contains or other.signature.tier < match.signature.tier

    retained, by_position = [], defaultdict(list)
    for match in sorted(detections, key=priority_key):
        positions = range(match.start, match.end)
        overlapping = (
            other for position in positions for other in by_position[position]
        )
        if match.signature.is_base or not any(
            suppresses(other, match) for other in overlapping
        ):
            retained.append(match)
            for position in positions:
                by_position[position].append(match)
    return sorted(match for match in retained if match.signature.label)
