"""Lossless reading and writing of CSV exports.

The same grammar applies to files of any size: commas separate fields, LF or CRLF ends a record,
empty lines are skipped, and a field that contains a comma, quote or line break is quoted, with its
quotes doubled. Anything else, such as a stray quote, fails the read.

Spark's built-in reader is not used because it reads a multiline file in a single task and rewrites
CRLF inside fields. A task that starts mid-file cannot tell whether it is inside a quoted field.
However, quotes come in pairs, so a line break ends a record if and only if an even number of quotes
precedes it:

1. Count the quotes in each split. A running sum shows which splits start inside a quoted field.
2. Each task parses the records that are fully contained in its split.
3. Only records that cross a split boundary, at most two per split, are shuffled and reassembled.
"""

import csv
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    lead,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from coverlake.actions import run_concurrently
from coverlake.errors import DataQualityError
from coverlake.sources.csv_splits import (
    MAX_RECORD_BYTES,
    CsvLayout,
    cut_pieces,
    parse_records,
    parse_splits,
)
from coverlake.sources.scratch import materialise

# CSV dialect of the exports: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NON_EMPTY_LINE_FILTER = r"text NOT IN ('', '\r')"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Materialise ``scan_text_csv`` as a scratch table. Raise ``DataQualityError`` if malformed."""
    with refusing_malformed_csv():
        return materialise(scan_text_csv(spark, path), "csv-records")


def scan_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or a directory of part files as string columns with lowercase header names.

    Only empty fields become null. All part files must have the same header, ignoring case. Parsing
    is lazy: each action on the result parses the records again and fails if one is malformed.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS offset",
        "value AS text",
    )
    layout = _infer_layout(lines_df, path)
    schema = StructType([StructField(name, StringType()) for name in layout.columns])
    parsed_df = lines_df.mapInArrow(partial(parse_splits, layout=layout), schema)
    if not layout.begin_inside:
        return parsed_df
    fragment_schema = "file long, offset long, begins boolean, text string"
    reassembled_df = _reassemble_split_records(
        lines_df.mapInArrow(partial(cut_pieces, layout=layout), fragment_schema)
    )
    return parsed_df.union(
        reassembled_df.mapInArrow(partial(parse_records, layout=layout), schema)
    )


@contextmanager
def refusing_malformed_csv() -> Iterator[None]:
    """Re-raise a task failure caused by a malformed record as ``DataQualityError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(r"MalformedCsv: (.*)", str(error)):
            raise DataQualityError(match[1]) from error
        raise


def write_text_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new directory of CSV files that round-trip exactly through ``read_text_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path, header=True, compression=compression)


def _infer_layout(lines_df: DataFrame, path: str) -> CsvLayout:
    """Collect the header and split metadata: at most one row per split, like Spark's task list."""
    quote_count = expr("""sum(octet_length(text) - octet_length(replace(text, '"')))""")
    split_stats_df = lines_df.groupBy("file", "offset").agg(
        quote_count.alias("quotes"),
        count_if(expr(NON_EMPTY_LINE_FILTER)).alias("filled"),
    )
    file_window = Window.partitionBy("file").orderBy("offset")
    quote_count, non_empty_count = (
        F.sum(name).over(file_window) for name in ("quotes", "filled")
    )
    flags = {
        "begins_inside": (quote_count - col("quotes")) % 2 == 1,
        "ends_inside": quote_count % 2 == 1,
        "has_late_header": (col("offset") > 0) & (non_empty_count == col("filled")),
    }
    flags_df = split_stats_df.withColumns(
        {**flags, "is_last": lead("offset").over(file_window).isNull()}
    )
    flagged_splits, header = run_concurrently(
        lines_df.sparkSession,
        flags_df.filter(" OR ".join(flags)).collect,
        lambda: _read_header(lines_df, path),
    )
    if any(split.is_last and split.ends_inside for split in flagged_splits):
        raise DataQualityError(f"{path} is MALFORMED: a quote is never closed")
    splits_per_flag = (
        {(split.file, split.offset) for split in flagged_splits if split[flag]}
        for flag in flags
    )
    return CsvLayout(path, header, *splits_per_flag)


def _read_header(lines_df: DataFrame, path: str) -> list[str]:
    """Read the column names from one part file. Tasks validate every part's header against them."""
    non_empty_df = lines_df.filter(NON_EMPTY_LINE_FILTER)
    header_row = non_empty_df.filter("offset = 0").first()
    header_row = (
        header_row
        or non_empty_df.orderBy("offset", monotonically_increasing_id()).first()
    )
    if header_row is None:
        raise DataQualityError(f"{path} is MALFORMED: it has no header")
    try:
        names = next(csv.reader([header_row.text.lower()]))
    except csv.Error as error:
        raise DataQualityError(
            f"{path} is MALFORMED: its first line is no header"
        ) from error
    if duplicates := {name for name in names if name and names.count(name) > 1}:
        raise DataQualityError(
            f"{path} is MALFORMED: its header repeats {', '.join(sorted(duplicates))}"
        )
    return names


def _reassemble_split_records(fragments_df: DataFrame) -> DataFrame:
    """Return the ``text`` of each record that spans splits, or null if it exceeds the size limit."""
    file_window = Window.partitionBy("file").orderBy("offset", "begins")
    record_size = F.sum(octet_length("text")).over(Window.partitionBy("file", "record"))
    numbered_df = fragments_df.withColumn(
        "record", count_if("begins").over(file_window)
    ).withColumn("size", record_size)
    within_limit = col("size") <= MAX_RECORD_BYTES
    sorted_fragments = sort_array(
        collect_list(when(within_limit, struct("offset", "text")))
    )
    text = when(within_limit, array_join(sorted_fragments["text"], "\n"))
    return (
        numbered_df.groupBy("file", "record", "size")
        .agg(text.alias("text"))
        .select("text")
    )
