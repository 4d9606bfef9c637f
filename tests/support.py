"""Shared test helpers for building small exports and comparing results with DuckDB."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col

from coverlake.schema import DECLARED_COLUMNS, KEY
from coverlake.sources.export import Export

TABLES = ("raw_master", "raw_detail", "next_master", "next_detail", "csv_deliveries")

DELIVERY_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "received_at": pa.timestamp("us", tz="UTC"),
        "expected_master_rows": pa.int64(),
        "expected_detail_rows": pa.int64(),
        "master_csv": pa.string(),
        "detail_csv": pa.string(),
    }
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_version(id, person="P", at="2026-01-01 00:00:00", nld_id=1, **columns) -> dict:
    """Build a synthetic master row."""
    return {
        "id": id,
        "nld_id": nld_id,
        "so_so_bhxh": person,
        "created_at": at,
        **columns,
    }


def make_period(
    id,
    master_id,
    start="202001",
    end="202003",
    salary="100",
    employer="E",
    nld_id=1,
    **columns,
) -> dict:
    """Build a synthetic detail row."""
    return {
        "id": id,
        "master_id": master_id,
        "nld_id": nld_id,
        "tu_thang": start,
        "den_thang": end,
        "muc_luong": salary,
        "ma_don_vi": employer,
        "created_at": "2026-01-01 00:00:01",
        **columns,
    }


def make_delivery(id, master_csv, detail_csv, masters=1, details=1) -> dict:
    """Build a synthetic delivery row."""
    values = (
        id,
        datetime(2026, 1, 1, tzinfo=UTC),
        masters,
        details,
        master_csv,
        detail_csv,
    )
    return dict(zip(DELIVERY_SCHEMA.names, values, strict=True))


def make_arrow_table(kind: str, rows: list[dict], wide: bool = False) -> pa.Table:
    """Build a master, detail or delivery table with the columns in use, or all if ``wide``."""
    if kind == "deliveries":
        return pa.Table.from_pylist(rows, DELIVERY_SCHEMA)
    used_columns = set(
        make_version(0) if kind == "master" else make_period(0, 0)
    ).union(*rows)
    fields = {
        name: pa.int64() if declared_type == KEY else pa.string()
        for name, declared_type in DECLARED_COLUMNS[kind].items()
        if wide or name in used_columns
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, kind: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(kind, rows))


def make_export(
    spark: SparkSession, versions: list[dict], periods: list[dict]
) -> Export:
    return Export(make_df(spark, "master", versions), make_df(spark, "detail", periods))


def evaluate(
    spark: SparkSession, expression: Callable[[str], Column], texts: Iterable
) -> list:
    """Evaluate ``expression`` on each text and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(expression("text")).toArrow().column(0).to_pylist()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails the task reading it, simulating a disk failure."""
    return df.filter(assert_true(col("id").isNull(), "made-up outage").isNull())


def write_export(directory: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet export with all declared columns. Other tables are empty."""
    for name in TABLES:
        table = make_arrow_table(
            name.partition("_")[2], tables.get(name, []), wide=True
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def write_csv_export(
    directory: Path, master_csv: str, detail_csv: str, prefix: str = "raw"
) -> str:
    (directory / f"{prefix}_master.csv").write_bytes(master_csv.encode())
    (directory / f"{prefix}_detail.csv").write_bytes(detail_csv.encode())
    return str(directory)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a local directory, for change detection."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_selected_concurrently(
    request: pytest.FixtureRequest, compute: Callable[..., DataFrame]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute`` with the parameters of every selected test that uses the calling fixture.

    Small jobs use only one core each, so running them concurrently makes the suite a few times faster.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]

    def compute_result(test: pytest.Function) -> pa.Table:
        return compute(**test.callspec.params).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.nodeid: pool.submit(compute_result, test) for test in tests}
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, export_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    return sort_rows(zip(*map(_column_to_list, result.columns), strict=True))


def _column_to_list(column: pa.ChunkedArray) -> list:
    is_timestamp = pa.types.is_timestamp(column.type)
    return (column.cast(pa.timestamp("us")) if is_timestamp else column).to_pylist()


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
