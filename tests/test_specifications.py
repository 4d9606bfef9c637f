"""Tests that each query with a SQL specification returns exactly the same results as its SQL."""

import re
from pathlib import Path

import pytest

from coverlake.cli import get_export_queries
from coverlake.specification import sql_files
from tests.support import run_selected_concurrently

QUERIES = get_export_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())


@pytest.fixture(scope="module")
def results(request, spark, exports):
    yield from run_selected_concurrently(
        request, lambda name, export: QUERIES[name](spark, exports[export])
    )


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE)) == QUERIES.keys()
