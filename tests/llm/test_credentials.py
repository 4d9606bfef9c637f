"""Tests for credential detection and redaction. All credentials are synthetic."""

import random
import re
from hashlib import sha256

from coverlake.llm import queries
from coverlake.llm.credentials import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.support import data_dir, sort_rows, collect_sorted_rows

ACCESS_ID = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "mAdeUp/7fQ2xLk9ZbT4wRn8VcY1sHj6GpE3uD0oX"
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def expected_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_credential_spans(spark, texts) -> list[list[dict]]:
    rows = list(enumerate(texts))
    results = collect_results_by_row(
        spark, rows, find_secrets(make_documents_df(spark, rows))
    )
    return [row["spans"] for row in results]


def test_high_confidence_spans_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
    ]
    fragments += ["AKIA", "B7" * 3, "0f" * 8, "abcd", "token=", "-"]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    rows += [
        (400, f"{generate_prose(1, 100_000)} {ACCESS_ID}"),
        *[(None, "a" * 32)] * 2,
        *EDGE_CASE_ROWS,
    ]
    results = collect_results_by_row(
        spark, rows, find_secrets(make_documents_df(spark, rows))
    )
    assert [
        [
            tuple(span.values())[:3]
            for span in row["spans"]
            if span["kind"] in HIGH_CONFIDENCE_RULES
        ]
        for row in results
    ] == [expected_high_confidence_spans(text) for _, text in rows]


def test_low_confidence_spans_require_a_counterpart_in_scope(spark):
    cases = {
        f"see {RANDOM_KEY}": [],
        "user=ada host=db.example.org": [],
        f"pwd=hunter2 and {RANDOM_KEY}": [],
        f"https://example.org/files/{RANDOM_KEY}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": ["access", "random"],
        "host=db.example.org user=ada pwd=hunter2": ["endpoint", "account", "password"],
        "postgres://ada:hunter2@db.example.org/x": ["endpoint", "url_login"],
        'login: ada, password = "madeup-value"': ["account", "assign"],
        "user=ada\n\npwd=hunter2": [],
        "[one]\r\nuser=ada\r\n[two]\r\npwd=hunter2": [],
        f"user=ada{' ' * 200}pwd=hunter2": ["account", "password"],
        f"user=ada{' ' * 201}pwd=hunter2": ["account", "password"],
    }
    kinds = [
        [span["kind"] for span in spans]
        for spans in collect_credential_spans(spark, cases)
    ]
    assert dict(zip(cases, kinds)) == cases


def test_spans_in_large_credential_dump_link_to_nearest_counterpart(spark):
    (spans,) = collect_credential_spans(
        spark, ["".join(f"user=u{n} pwd=word{n};   " for n in range(5_000))]
    )
    accounts, passwords = spans[::2], spans[1::2]
    assert len(spans) == 10_000
    assert [span["linked_to"] for span in accounts] == [
        span["start"] for span in passwords
    ]
    assert [span["linked_to"] for span in passwords] == [
        span["start"] for span in accounts
    ]


def test_spans_in_same_scope_are_linked_and_redacted_at_any_distance(spark):
    padding = "\nretries = 3" * 5_000 + "\n"
    same_scope = f"user=ada{padding}pwd=hunter2"
    cross_scope = f"user=ada{padding}[two]\npwd=hunter2"
    (account, password), unlinked = collect_credential_spans(
        spark, [same_scope, cross_scope]
    )
    assert (account["linked_to"], password["linked_to"], unlinked) == (
        password["start"],
        0,
        [],
    )
    redacted = redact_secrets(
        make_documents_df(spark, [(1, same_scope), (2, cross_scope)])
    )
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (1, f"[REDACTED]{padding}[REDACTED]"),
        (2, cross_scope),
    ]


def test_links_match_pairwise_comparison_within_scope(spark):
    rng, text, scope, parts = random.Random(2), "", 0, []
    for fragment in rng.choices(["user=ada", "pwd=hunter2", "\n\n"], [3, 3, 1], k=400):
        if fragment.isspace():
            scope += 1
        else:
            parts.append((scope, fragment, len(text), len(text) + len(fragment)))
        text += fragment + " " * rng.choice([1, 1, 150, 900])
    expected = []
    for scope, fragment, start, end in parts:
        candidates = [
            other[2:] for other in parts if other[0] == scope and other[1] != fragment
        ]
        if gaps := [
            (max(other_start - end, start - other_end), other_start)
            for other_start, other_end in candidates
        ]:
            expected.append((start, min(gaps)[1]))
    (spans,) = collect_credential_spans(spark, [text])
    assert [(span["start"], span["linked_to"]) for span in spans] == expected


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    secret_text = f'🙂 token = "{"0f" * 20}" and\n\n{ACCESS_ID} {RANDOM_KEY}'
    clean_rows = [(2, f"see {RANDOM_KEY}"), *EDGE_CASE_ROWS]
    docs = make_documents_df(
        spark, [(1, secret_text), (1, secret_text), (None, secret_text), *clean_rows]
    )
    redacted = redact_secrets(docs)
    expected_text = '🙂 [REDACTED]" and\n\n[REDACTED] [REDACTED]'
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted, "doc_id", "text") == sort_rows(
        [(1, expected_text), (1, expected_text), (None, expected_text), *clean_rows]
    )
    assert collect_credential_spans(spark, [expected_text]) == [[]]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    expected = []
    for doc_id, text in sorted(
        stored_rows("documents", "doc_id", "text", scale="sf0.01")
    ):
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in expected_high_confidence_spans(text)
        )
        digest = sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *map(serialised_spans.count, HIGH_CONFIDENCE_RULES),
                digest,
                serialised_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(queries.secret_spans(spark, data_dir("sf0.01"))) == expected
    )
