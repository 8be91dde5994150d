"""Executor-side file access for operations that Spark's readers and writers do not support."""

import sys

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)
