"""Where jobs keep durable intermediate data, and small file-system helpers.

Durable scratch (staged merges, stream progress, quarantine tables) lives under the shared
folder the cluster names in ``spark.checkpoint.dir``.  When that is unset a
local session falls back to a folder under the SQL warehouse directory; a cluster is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_querylake_work"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the library's durable intermediate data."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _FALLBACK_SUBDIR
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def new_run_id() -> str:
    """Short unique id for one run's folders and tables."""
    return uuid.uuid4().hex[:12]


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def file_sizes(spark: SparkSession, uri: str) -> list[int]:
    """Bytes of each data file in a folder, given as a URI the way Spark lists input files."""
    jvm = spark.sparkContext._jvm
    fs, jpath = _fs_and_path(spark, jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString())
    return [int(f.getLen()) for f in fs.listStatus(jpath)
            if f.isFile() and not f.getPath().getName().startswith(("_", "."))]


def modified_ms(spark: SparkSession, path: str) -> int | None:
    """Modification time of a file in epoch milliseconds, or None when absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    return int(fs.getFileStatus(jpath).getModificationTime())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging data)."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file on the cluster file system."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a publish manifest) atomically enough for one writer."""
    write_file(spark, path, text.encode("utf-8"))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_marker`, or None when absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
