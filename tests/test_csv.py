"""Tests for reading and writing CSV, using synthetic edge cases and malformed input."""

import csv
import gzip
import io
import random

import pytest

from coverlake.errors import DataQualityError
from coverlake.sources.csv_files import read_text_csv, write_text_csv
from tests.support import make_df, sort_rows, make_period, collect_sorted_rows, settings

FIELD_FRAGMENTS = [
    "",
    "007",
    " ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r\n",
    "\n\n",
    "#",
    "Đ🙂",
    "NULL",
]


def generate_edge_case_records(count: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)

    def generate_field():
        return (
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 8]))) or None
        )

    return [
        (generate_field(), str(record_id), generate_field())
        for record_id in range(count)
    ]


def to_csv_text(records, line_end="\n", quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerows([("FIRST", "ID", "LAST"), *records])
    return buffer.getvalue()


@pytest.fixture(
    params=["128m", "400", "7"], ids=["whole", "in splits", "in tiny splits"]
)
def read(request, spark, tmp_path):
    """Return a helper that reads strings as one export's part files, parametrized by split size."""

    def read_parts(*parts):
        for index, text in enumerate(parts):
            (tmp_path / f"part {index}.csv").write_bytes(text.encode())
        split_bytes = (
            request.param
            if sum(map(len, parts)) < 200 or request.param != "7"
            else "150"
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            df = read_text_csv(spark, str(tmp_path))
        return df.columns, collect_sorted_rows(df)

    return read_parts


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_read_preserves_values(read, line_end):
    records = [
        *generate_edge_case_records(150),
        ("longer than a split\n" * 70, "150", None),
    ]
    first_part = "\ufeff" + to_csv_text(records[:100], line_end) + line_end
    second_part = to_csv_text(records[100:], line_end, csv.QUOTE_ALL).removesuffix(
        line_end
    )
    assert read(first_part, second_part) == (
        ["first", "id", "last"],
        sort_rows(records),
    )


def test_header_only_file_has_columns_but_no_rows(read):
    assert read("ID,NAME\n") == (["id", "name"], [])


@pytest.mark.parametrize(
    "parts",
    [
        ["A,B\n1,2\n3\n"],
        ["A,B\n1,2,3\n"],
        ['A,B\n"cut off,2\n'],
        ["A,B\n1,2\n", "B,A\n1,2\n"],
        ['A,B\n1,5" pipe\n2,x\n'],
        ['A,B,C\n1,5" pipe\n6" pipe,z\n'],
        ['A,B\n"closed" early,2\n'],
        ["A,a\n1,2\n"],
    ],
    ids=[
        "short",
        "long",
        "open quote",
        "other header",
        "stray",
        "two strays",
        "tail",
        "same name",
    ],
)
def test_read_rejects_malformed_files(read, parts):
    with pytest.raises(DataQualityError, match="MALFORMED"):
        read(*parts)


def test_part_files_may_differ_in_line_endings_and_header_case(read):
    parts = 'A,B\n1,"a\r\nb"\n', "\r\n" * 6 + 'a,b\r\n\ufeff2,"a\nb"\r\n', ""
    assert read(*parts) == (["a", "b"], [("1", "a\r\nb"), ("\ufeff2", "a\nb")])


def test_large_file_is_parsed_in_parallel_and_matches_gzipped_copy(spark, tmp_path):
    records = generate_edge_case_records(300)
    (tmp_path / "plain.csv").write_bytes(to_csv_text(records).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_text(records).encode())
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_split_conf):
        gzip_df, plain_df = (
            read_text_csv(spark, str(file)) for file in sorted(tmp_path.iterdir())
        )
    assert len(plain_df.inputFiles()) > 4
    assert (
        collect_sorted_rows(plain_df)
        == collect_sorted_rows(gzip_df)
        == sort_rows(records)
    )


def test_round_trip_preserves_values(spark, tmp_path):
    remarks = [first for first, _, _ in generate_edge_case_records(200)] + [
        "\r",
        "a\rb",
        "\t",
    ]
    df = make_df(
        spark,
        "detail",
        [make_period(n, 1, ghi_chu=text) for n, text in enumerate(remarks)],
    )
    write_text_csv(df.repartition(2), str(tmp_path / "export"))
    stored_rows = collect_sorted_rows(
        read_text_csv(spark, str(tmp_path / "export")), "id", "ghi_chu"
    )
    assert stored_rows == sort_rows((str(n), text) for n, text in enumerate(remarks))
