"""Binary files in the shared storage, written and read by tasks.

Paths are full URIs (``file:``, ``hdfs:``, ``s3:`` and so on), so every executor and later readers
reach the same files.  A task writes under a name of its own, and only the rows that it returns make a file
known; files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def file_uri(spark: SparkSession, path: str) -> str:
    """The full URI of a path, in the way the cluster's file-system settings resolve it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(location).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def create(folder: str, suffix: str):
    """Open a new file with a unique name in ``folder``; returns its URI and the stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """Open a file for reading at any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
