"""File and directory operations on any file system that Spark is configured for."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path components as strings to preserve the ``//`` in a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table of ``df``, without listing files."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        leaf.relation() for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation"
    )
    return max((relation.sizeInBytes() for relation in relations), default=0)


def get_input_file_sizes(df: DataFrame, max_files: int) -> list[int] | None:
    """Return each input file's size in bytes, or ``None`` if there are more than ``max_files``."""
    files = df._jdf.inputFiles()
    if len(files) > max_files:
        return None
    return [Storage(df.sparkSession, path).size(path) for path in map(unquote, files)]


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the normalised, fully qualified URI of ``path``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def file_names(self, path: str) -> set[str]:
        """Recursively list the file names at ``path``, excluding ``_SUCCESS`` markers."""
        return {file.rpartition("/")[2] for file in self.files(path)}

    def files(self, path: str) -> set[str]:
        """Recursively list file paths, each prefixed with ``path``, excluding ``_SUCCESS`` markers."""
        if not self._fs.getFileStatus(self._path(path)).isDirectory():
            return {path}
        files = set()
        for entry in self._fs.listStatus(self._path(path)):
            child_path = join_path(path, entry.getPath().getName())
            files |= self.files(child_path) if entry.isDirectory() else {child_path}
        return files - {join_path(path, "_SUCCESS")}

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self.exists(target) or not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or directory. Only use on paths created by the current run."""
        self._fs.cancelDeleteOnExit(self._path(path))
        self._fs.delete(self._path(path), True)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted on application exit."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
