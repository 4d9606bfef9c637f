"""A data lake of plain Parquet directories under one root, updated by write-audit-publish.

A job writes its datasets under ``_staging``, validates them, and then swaps them in by renaming.
Previous versions are backed up under ``_replaced`` until the swap succeeds, and are then deleted if
the same run wrote them. The library never deletes another run's data: it stays under ``_replaced``,
invisible to readers and subject to the storage retention policy.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from enum import StrEnum
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from coverlake.errors import LakeLockedError
from coverlake.operators.versions import current_versions
from coverlake.session import unsorted_splits
from coverlake.sources.export import Export
from coverlake.sources.parquet import parquet_writer
from coverlake.sources.scratch import create_scratch_dir, scratch_scope
from coverlake.sources.storage import Storage, join_path

LOCK_FILE = "_lock"
STAGING_DIR = "_staging"
BACKUP_DIR = "_replaced"
READY_MARKER = "_ready"
# Prefix for an update entry that is dropped without a replacement.
DROP_MARKER = "-"


class Dataset(StrEnum):
    """Dataset paths relative to the lake root."""

    BRONZE_MASTER = "bronze/master"
    BRONZE_DETAIL = "bronze/detail"
    MERGE_LOG = "bronze/merge_log"
    DELIVERY_LOG = "bronze/delivery_log"
    DELIVERED_DETAIL = "bronze/delivered_detail"
    SILVER_MASTER = "silver/master"
    SILVER_DETAIL = "silver/detail"
    QUARANTINE = "quarantine/detail"
    RELEASED = "quarantine/released"
    STILL_HELD = "quarantine/still_held"
    GOLD_MONTHS = "gold/months"
    GOLD_REPORT = "gold/monthly_report"
    RESTATEMENTS = "gold/restatements"
    YEARLY_MART = "gold/yearly_report"
    EMPLOYER_MART = "gold/employer_months"
    PEOPLE_SKETCHES = "gold/people_sketches"
    EVIDENCE = "evidence"


class Lake:
    """Reads the datasets under ``root`` and replaces them safely.

    ``writer`` identifies the run in the lock file. A retry with the same name takes over the stale
    lock left by a killed attempt. With ``keep_replaced``, backups of replaced datasets are retained
    even if this run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        writer: str | None = None,
        keep_replaced: bool = False,
    ):
        self.spark = spark
        self.root = str(root)
        self.writer = writer or uuid.uuid4().hex
        self.storage = Storage(spark, self.root)
        self.keep_replaced = keep_replaced
        # Directories and files published by this run, as paths relative to the lake root.
        self.published: set[str] = set()
        self._is_named = writer is not None
        self._holds_lock = False

    def write_as(self, writer: str) -> None:
        """Set a writer name that is stable across restarts, unless the constructor was given one."""
        if not self._is_named:
            self.writer = writer

    def path(self, folder: str) -> str:
        return join_path(self.root, folder)

    def exists(self, folder: str) -> bool:
        return self.storage.exists(self.path(folder))

    def read(self, folder: str) -> DataFrame:
        """Read a dataset, deduplicating a batch-partitioned Silver master to one row per person."""
        df = self.spark.read.parquet(self.path(folder))
        if folder == Dataset.SILVER_MASTER and self.batch_ids(folder):
            return current_versions(df.drop("batch_id"))
        return df

    def batch_ids(self, folder: str) -> list[int]:
        """Return the sorted ``batch_id`` partition values of a dataset written by a stream."""
        name_parts = (
            name.partition("batch_id=")
            for name in self.storage.names(self.path(folder))
        )
        return sorted(int(batch_id) for prefix, _, batch_id in name_parts if not prefix)

    def bronze(self) -> Export:
        return Export(
            self.read(Dataset.BRONZE_MASTER), self.read(Dataset.BRONZE_DETAIL)
        )

    def silver(self, with_deleted: bool = False) -> Export:
        read = self.read if with_deleted else self.live
        return Export(read(Dataset.SILVER_MASTER), read(Dataset.SILVER_DETAIL))

    def live(self, folder: str) -> DataFrame:
        """Read a dataset, excluding soft-deleted rows."""
        df = self.read(folder)
        if "is_deleted" not in df.columns:
            return df
        return df.filter("NOT is_deleted").drop("is_deleted", "deleted_at")

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold the exclusive write lock for the duration of the block. The lock is reentrant."""
        if self._holds_lock:
            yield
            return
        self._take_lock()
        self._holds_lock = True
        try:
            self._finish_interrupted_updates()
            yield
        finally:
            self._holds_lock = False
            self.storage.remove_own(self.path(LOCK_FILE))

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Publish all datasets staged in the block on exit, or none if the block fails."""
        with self.locked(), scratch_scope(self.spark):
            update = Update(
                self, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            )
            try:
                yield update
                update.publish()
            finally:
                self.storage.remove_own(update.root)

    def replace(self, folder: str, rows: DataFrame) -> DataFrame:
        """Overwrite one dataset and return a DataFrame that reads the published files."""
        with self.update() as update:
            parquet_writer(rows).parquet(update.claim(folder))
        return self.spark.read.schema(rows.schema).parquet(self.path(folder))

    def _take_lock(self) -> None:
        lock_path = self.path(LOCK_FILE)
        holder = (
            self.storage.read_text(lock_path)
            if self.storage.exists(lock_path)
            else None
        )
        if holder not in (None, self.writer):
            raise LakeLockedError(f"{self.root} is locked by the run {holder!r}")
        try:
            self.storage.write_text(
                lock_path, self.writer, overwrite=holder is not None
            )
        except Py4JJavaError as error:
            if self.storage.exists(lock_path):
                raise LakeLockedError(
                    f"another run has just locked {self.root}"
                ) from error
            raise

    def _finish_interrupted_updates(self) -> None:
        """Roll forward updates from runs that were killed while publishing validated datasets."""
        for name in self.storage.names(self.path(STAGING_DIR)):
            update = Update(self, name)
            if self.storage.exists(update.path(READY_MARKER)):
                update.swap_in(
                    self.storage.read_text(update.path(READY_MARKER)).splitlines()
                )


class Update:
    """Staged changes that are invisible to readers until they are published together."""

    def __init__(self, lake: Lake, name: str):
        self.root = join_path(lake.root, STAGING_DIR, name)
        self._replaced = join_path(lake.root, BACKUP_DIR, name)
        self._lake = lake
        self._storage = lake.storage
        self._folders: list[str] = []
        self._unpublished: dict[DataFrame, str] = {}

    def path(self, folder: str) -> str:
        return join_path(self.root, folder)

    def claim(self, folder: str) -> str:
        """Register ``folder`` for publishing and return its staging path."""
        self._folders.append(folder)
        return self.path(folder)

    def write(self, folder: str, rows: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Stage DataFrames as one dataset. The result is only readable until it is published."""
        path = self.claim(folder)
        parquet_writer(rows).parquet(path)
        for df in extra_dfs:
            parquet_writer(df).parquet(path, mode="append")
        return self._read(path, rows)

    def add_files(self, folder: str, rows: DataFrame) -> list[str]:
        """Stage ``rows`` as files to append to an existing dataset and return their staging paths.

        If ``rows`` is an unpublished ``write_split`` output, its files are moved, not rewritten.
        """
        if not (source_dir := self._unpublished.pop(rows, None)):
            source_dir = self.path(f"added-{uuid.uuid4().hex}")
            parquet_writer(rows).parquet(source_dir)
        staged_paths = []
        for name in self._storage.file_names(source_dir):
            staged_paths.append(self.claim(f"{folder}/{name}"))
            self._storage.move(join_path(source_dir, name), staged_paths[-1])
        return staged_paths

    def drop(self, path: str) -> None:
        """Mark an existing directory or file for removal from its dataset."""
        self._folders.append(DROP_MARKER + path)

    def write_split(
        self, rows: DataFrame, column: str, folders: Mapping[str, str | None]
    ) -> dict[str, DataFrame]:
        """Stage several datasets in one pass, one for each value of ``column`` in ``folders``.

        Rows whose folder is ``None`` can be read back like the others but are not published.
        """
        split_dir = self.path(f"split-{uuid.uuid4().hex}")
        writer = parquet_writer(rows.withColumn("_part", rows[column]))
        with unsorted_splits(rows.sparkSession):
            writer.parquet(split_dir, partitionBy="_part")
        staged_dfs = {}
        for value, folder in folders.items():
            partition_dir = join_path(split_dir, f"_part={value}")
            path = self.claim(folder) if folder else join_path(split_dir, value)
            if self._storage.exists(partition_dir):
                self._storage.move(partition_dir, path)
            else:
                rows.limit(0).write.parquet(path)
            staged_dfs[value] = self._read(path, rows)
            if not folder:
                self._unpublished[staged_dfs[value]] = path
        return staged_dfs

    def write_partitioned(
        self,
        folder: str,
        rows: DataFrame,
        column: str,
        only: Iterable[int] | None = None,
    ) -> None:
        """Stage a dataset partitioned by ``column``, or just the partitions listed in ``only``.

        A partition listed in ``only`` that receives no rows is replaced by an empty directory.
        """
        rows.write.parquet(self.path(folder), partitionBy=column)
        if only is None:
            self.claim(folder)
        for value in only or ():
            self._storage.make_folder(self.claim(f"{folder}/{column}={value}"))

    def publish(self) -> None:
        staged_folders = [
            folder
            for folder in self._folders
            if self._storage.exists(self.path(folder))
        ]
        files = [
            file
            for folder in staged_folders
            for file in self._files_within(self.root, folder)
        ]
        self._storage.write_text(self.path(READY_MARKER), "\n".join(self._folders))
        self.swap_in(self._folders)
        if not self._lake.keep_replaced:
            self._release_own_predecessors()
            self._lake.published.update(staged_folders, files)

    def _release_own_predecessors(self) -> None:
        """Delete each backup made by the swap if this run wrote all of its files."""
        owned_paths = self._lake.published
        has_retained_backups = False
        for folder in (entry.removeprefix(DROP_MARKER) for entry in self._folders):
            if self._storage.exists(backup_path := join_path(self._replaced, folder)):
                files = self._files_within(self._replaced, folder)
                if files <= owned_paths and owned_paths & {
                    folder,
                    *map(str, PurePosixPath(folder).parents),
                }:
                    self._storage.remove_own(backup_path)
                    owned_paths -= {folder, *files}
                else:
                    has_retained_backups = True
        if not has_retained_backups:
            self._storage.remove_own(self._replaced)

    def _files_within(self, root: str, folder: str) -> set[str]:
        """List file paths relative to ``root``, since outputs of one split write share file names."""
        files = self._storage.files(join_path(root, folder))
        return {file.removeprefix(f"{root}/") for file in files}

    def swap_in(self, folders: Iterable[str]) -> None:
        """Replace published directories with staged ones, rolling back all moves if one fails."""
        moves = []
        for entry in folders:
            folder = entry.removeprefix(DROP_MARKER)
            staged_path = self.path(folder)
            published_path = self._lake.path(folder)
            is_staged = self._storage.exists(staged_path)
            backup_path = join_path(self._replaced, folder)
            is_dropped = entry != folder and not self._storage.exists(backup_path)
            if (is_staged or is_dropped) and self._storage.exists(published_path):
                moves.append((published_path, backup_path))
            if is_staged:
                moves.append((staged_path, published_path))
        for num_completed, (source, target) in enumerate(moves):
            try:
                self._storage.move(source, target)
            except BaseException:
                for original_path, moved_path in reversed(moves[:num_completed]):
                    self._storage.move(moved_path, original_path)
                raise

    def _read(self, path: str, reference_df: DataFrame) -> DataFrame:
        return self._lake.spark.read.schema(reference_df.schema).parquet(path)


def open_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Open the lake at ``root``, or create a temporary one that is deleted on application exit."""
    return Lake(spark, root or create_scratch_dir(spark, "lake"))
