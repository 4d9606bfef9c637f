"""Tests for typed tables and the declared-type audit against a Python reference implementation."""

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
import pytest

from coverlake.quality import queries
from coverlake.schema import DECLARED_COLUMNS, NumberType, TextType, TimeType
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.parametrize("export", ["generated", "odd"])


def parse_typed_value(text, declared_type):
    """Parse ``text`` as the declared type and return the value and its violation code, if any."""
    match declared_type:
        case _ if text is None:
            return None, None
        case TextType(length=int(length)) if len(text) > length:
            return text, "TOO_LONG"
        case TimeType():
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
            ):
                try:
                    return datetime.fromisoformat(text), None
                except ValueError:
                    pass
            return None, "NOT_A_TIME"
        case NumberType(precision, scale, grouped):
            digits = text.strip(" ").replace("," if grouped else "", "")
            if not re.fullmatch(r"-?\d+(\.\d+)?", digits, re.ASCII):
                return None, "NOT_A_NUMBER"
            value = Decimal(digits).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP, Context(99)
            )
            return (
                (value, None)
                if abs(value) < 10 ** (precision - scale)
                else (None, "TOO_LARGE")
            )
    return text, None


def source_rows(export_dir, kind):
    return pq.read_table(f"{export_dir}/raw_{kind}.parquet").to_pylist()


@pytest.mark.parametrize("kind", ["master", "detail"])
def test_typed_tables_match_reference(spark, exports, export, kind):
    expected = []
    for row in source_rows(exports[export], kind):
        values = [
            parse_typed_value(text, DECLARED_COLUMNS[kind][name])[0]
            for name, text in row.items()
        ]
        expected.append((*values, values.count(None) - list(row.values()).count(None)))
    typed_df = getattr(queries, f"typed_{kind}")(spark, exports[export])
    assert collect_sorted_rows(typed_df) == sort_rows(expected)


def test_violations_report_count_and_first_example(spark, exports, export):
    violations = defaultdict(list)
    for kind, columns in DECLARED_COLUMNS.items():
        for row in source_rows(exports[export], kind):
            for name, text in row.items():
                if violation := parse_typed_value(text, columns[name])[1]:
                    violations[f"raw_{kind}", name, violation].append((row["id"], text))
    expected = [
        (*key, len(examples), *min(examples)) for key, examples in violations.items()
    ]
    assert collect_sorted_rows(
        queries.declared_type_violations(spark, exports[export])
    ) == sort_rows(expected)
