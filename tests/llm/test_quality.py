"""Test text signals against a brute-force reference and the label model against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from coverlake.llm import queries
from coverlake.llm.quality import BAD, fit_label_model, score_quality
from coverlake.llm.text_signals import compute_text_signals
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    collect_results_by_row,
    stored_rows,
)
from tests.support import data_dir, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def base_signals(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "ab",
        "#",
        "🙂",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [
        (200, "a a a"),
        (201, "a a a a"),
        (202, generate_prose(1, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_results_by_row(
        spark, rows, compute_text_signals(make_documents_df(spark, rows))
    )
    assert [tuple(map(row.get, BASE_METRIC_COLUMNS)) for row in actual] == [
        base_signals(text) for _, text in rows
    ]


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_text_signals(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.8, 0.5])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.8, 0.5])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((60_000, 5)) < 0.8)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert np.hstack(model) == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_tolerates_single_bad_vote_but_drops_junk_and_base_failures(spark):
    # Synthetic junk: symbols after every word, a navigation menu, and a repeated phrase.
    menu = " | ".join(re.findall(r"\w{4,}", generate_prose(2)))
    junk = [generate_prose(1).replace(" ", "### "), menu, "a b c " * 40]
    texts = [
        generate_prose(3).upper(),
        generate_prose(4, 50),
        generate_prose(5, 49),
        *junk,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = collect_results_by_row(
        spark, rows, score_quality(make_documents_df(spark, rows))
    )
    assert actual[0]["votes"].count(BAD) == 1
    assert [row["base_failed"] for row in actual[:6]] == [
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert [row["kept"] for row in actual] == [True] * 2 + [False] * 8 + [True] * 4 + [
        False
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df = score_quality(
        make_documents_df(spark, [(n, generate_prose(n, 50 + n)) for n in range(500)])
    )
    assert scored_df.filter("NOT kept").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force_and_labels(spark):
    report = queries.quality_verdicts(spark, data_dir("sf0.01")).toArrow()
    source_rows = sorted(stored_rows("documents", "doc_id", "text", scale="sf0.01"))
    assert collect_sorted_rows(report, "doc_id", *BASE_METRIC_COLUMNS) == [
        (id, *base_signals(text)) for id, text in source_rows
    ]

    labels = dict(stored_rows("labels", "doc_id", "quality", scale="sf0.01"))
    predictions = collect_sorted_rows(report, "doc_id", "base_failed", "kept")
    confusion_matrix = Counter(
        (labels.get(id), is_kept)
        for id, base_failed, is_kept in predictions
        if not base_failed
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
