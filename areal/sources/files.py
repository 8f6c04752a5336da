"""Hadoop FileSystem helpers for marker files and small text files on any supported storage."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return the decoded path and modification time (epoch ms) of the file at an encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getModificationTime()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file; return None if missing or empty (e.g. after an interrupted write)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


class OwnedDirectory:
    """A directory that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
