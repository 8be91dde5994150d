"""Hadoop FileSystem helpers for the file operations that Spark has no API for."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from courseloom.workspace import make_unique_path, fresh_paths_in

# Writer options that force a _SUCCESS marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_completed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the matching directories that contain a ``_SUCCESS`` marker, sorted."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob(spark, f"{pattern}/_SUCCESS")
    ]


def get_latest_completed_dir(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last matching directory with a ``_SUCCESS`` marker, if any."""
    return max(list_completed_dirs(spark, pattern), default=None)


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next ``v<number>`` path in ``folder``, counting incomplete versions too."""
    versions = glob(spark, f"{folder}/v[0-9]*")
    next_version = int(versions[-1].rpartition("/v")[2]) + 1 if versions else 1
    return f"{folder}/v{next_version:06d}"


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or below the matching paths."""
    file_system, hadoop_path = _resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a single file in bytes. The path is not treated as a glob."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    try:
        return file_system.getFileStatus(hadoop_path).getModificationTime()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileNotFoundException":
            return None
        raise


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, overwriting any existing one."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, True).close()


def create_file_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file unless it exists. Only one concurrent caller gets True."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.getUri().getScheme() == "file":
        # On local and mounted file systems Hadoop uses check-then-create, which is not atomic.
        local_path = file_system.makeQualified(hadoop_path).toUri().getPath()
        return getattr(spark._jvm, "java.io.File")(local_path).createNewFile()
    try:
        file_system.create(hadoop_path, False).close()
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise
    return True


def delete_created_file(spark: SparkSession, path: str) -> None:
    """Delete a file that the caller created with :func:`create_file_if_absent`."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, False)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI with scheme and authority."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it is missing and return its fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return get_qualified_uri(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    path = make_unique_path(spark, label)
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """Delete all intermediate results written inside the context on exit."""
    with scratch_folder(spark, label) as folder, fresh_paths_in(spark, folder):
        yield
