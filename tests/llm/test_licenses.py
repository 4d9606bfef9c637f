"""Tests for license signatures, keyword prefiltering and overlap resolution."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coverlake.llm import queries
from coverlake.llm.license_rules import BASE_PHRASES
from coverlake.llm.licenses import compile_signatures, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.llm.test_decontamination import words_of
from tests.support import data_dir, collect_sorted_rows

SIGNATURES = [signature for signature in compile_signatures() if not signature.is_base]


def run_license_scan(spark, texts) -> list[dict]:
    rows = list(enumerate(texts))
    return collect_results_by_row(
        spark, rows, scan_licenses(make_documents_df(spark, rows))
    )


def find_base_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = words_of(text)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 40))
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_every_signature_match_contains_its_keyword(first, data):
    for signature in SIGNATURES[first : first + 40]:
        pattern = signature.regex.removesuffix(b"(?= )")
        assert signature.keyword in data.draw(
            st.from_regex(pattern, fullmatch=True)
        ).split(b" ")


def test_rule_without_keyword_is_rejected():
    with pytest.raises(ValueError, match="one keyword"):
        compile_signatures([({"x": ["no capitals"]}, 1.0)])


def test_notices_get_their_most_specific_labels(spark):
    bsd_clause = (
        "Redistribution and use in source and binary forms, with or without changes"
    )
    cases = {
        "GNU Lesser General Public License, version 3": ["lgpl-3"],
        "licensed under the GNU Affero General Public Licence v3.0": ["agpl-3"],
        "the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License": ["gpl-2"],
        "See the GNU General Public License.": ["gpl"],
        "// SPDX-License-Identifier: MIT-0": ["mit-0"],
        bsd_clause: ["bsd-2"],
        f"{bsd_clause}. No name may be used to endorse or promote products": ["bsd-3"],
        "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
        "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
        "MIT licensed, or GPLv2 at your option": ["gpl-2", "mit"],
        "This is not licensed under the GNU GPL.": [],
        "It is not released under the MIT license.": ["mit"],
        "Copyright (c) 2020. Tous droits réservés.": [
            "all-rights-reserved",
            "copyright",
        ],
        "Licensed under the Heron Terms.": ["other-license"],
        "Er kam mit dem Apache, by the general public.": [],
        "thunder the mit licenses": [],
    }
    assert (
        dict(zip(cases, (row["labels"] for row in run_license_scan(spark, cases))))
        == cases
    )


def test_score_is_maximum_confidence(spark):
    texts = [
        "plain",
        "All rights reserved",
        "All rights reserved. SPDX-License-Identifier: ISC",
    ]
    assert [row["score"] for row in run_license_scan(spark, texts)] == [0.0, 0.6, 1.0]


def test_finds_all_base_phrases_in_long_and_edge_case_texts(spark):
    rows = [
        (1, "CC-by-NC " * 20_000),
        (2, f"{generate_prose(1, 100_000)} Under\nthe MIT_license"),
    ]
    rows += EDGE_CASE_ROWS
    results = collect_results_by_row(
        spark, rows, scan_licenses(make_documents_df(spark, rows))
    )
    for (_, text), row in zip(rows, results):
        assert row["n_words"] == len(words_of(text))
        base_matches = [
            (hit["start"], hit["label"]) for hit in row["detections"] if hit["is_base"]
        ]
        assert base_matches == find_base_phrase_positions(text)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    report = collect_sorted_rows(queries.license_labels(spark, data_dir("sf0.01")))
    rows = sorted(stored_rows("documents", "doc_id", "text", scale="sf0.01"))
    for (doc_id, text), (*base_fields, labels, score) in zip(rows, report, strict=True):
        labels_by_pos = dict(find_base_phrase_positions(text))
        bounds = [min(labels_by_pos, default=None), max(labels_by_pos, default=None)]
        base_labels = sorted(set(labels_by_pos.values()))
        assert base_fields == [
            doc_id,
            len(words_of(text)),
            len(labels_by_pos),
            *bounds,
            ",".join(base_labels),
        ]
        assert set(base_labels) <= set(labels.split(","))
        assert (score > 0) == bool(labels)
