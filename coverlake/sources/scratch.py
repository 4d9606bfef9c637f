"""Intermediate tables in the cluster's shared checkpoint folder.

Intermediate results are written as Parquet rather than cached: they survive the loss of any
executor, later steps read only the columns they need, and the planner knows their true size.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from coverlake.errors import LakeError
from coverlake.sources.parquet import parquet_writer
from coverlake.sources.storage import Storage, join_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = threading.Lock()
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise LakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coverlake-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new shared folder that lasts as long as its ``scratch_scope`` or the application."""
    path = join_path(_get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
    Storage(spark, path).make_temporary_folder(path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables that the block makes when it ends, so a long run gathers none."""
    made: list[str] = []
    outer = _scoped_folders.set(made)
    try:
        yield
    finally:
        _scoped_folders.reset(outer)
        for path in made:
            Storage(spark, path).remove_own(path)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and return them without their lineage."""
    return _write_scratch_table(rows, create_scratch_dir(rows.sparkSession, purpose))


def _write_scratch_table(rows: DataFrame, folder: str) -> DataFrame:
    path = join_path(folder, "rows")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        parquet_writer(rows).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[table] = folder
    return table


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark free a write's shuffle files at its end, not at some later garbage collection.

    Of several writes at once, only the first changes the session's setting and puts it back.
    """
    if not _shuffle_cleanup_lock.acquire(blocking=False):
        yield
        return
    with ExitStack() as undo:
        undo.callback(_shuffle_cleanup_lock.release)
        undo.callback(
            spark.conf.set, SHUFFLE_CLEANUP_KEY, spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        yield


def release(*tables: DataFrame) -> None:
    """Remove tables that ``materialise`` returned and nothing reads any more; ignore others."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            Storage(table.sparkSession, folder).remove_own(folder)


def stores_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a job on DataFrames materialise its result and remove the tables that led to it."""

    @wraps(job)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        inputs = (
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        spark = next(inputs).sparkSession
        folder = create_scratch_dir(spark, job.__name__.strip("_"))
        with scratch_scope(spark):
            return _write_scratch_table(job(*args, **kwargs), folder)

    return run
