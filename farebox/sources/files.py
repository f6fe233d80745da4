"""File-system listing through the session's Hadoop configuration.

Listings are metadata (one entry per monthly file or folder), so they are done
on the Spark driver with the same Hadoop ``FileSystem`` Spark itself uses; any
Hadoop URI (local, HDFS, object stores) works.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_dir: bool
    size_bytes: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Entries matching a Hadoop glob pattern; empty when nothing matches."""
    hpath, fs = _fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return [
        FileEntry(str(s.getPath().toString()), bool(s.isDirectory()), int(s.getLen()), int(s.getModificationTime()))
        for s in statuses
    ]


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def only_run(spark: SparkSession, root: str):
    """Hold ``root`` for one run: a second one that starts meanwhile fails before it writes anything.

    The mark is a file that only one run can create.  A run that was killed
    leaves it behind; whoever knows that the run is gone deletes it.
    """
    mark = f"{root.rstrip('/')}/_running"
    hpath, fs = _fs(spark, mark)
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError as exc:
        if exists(spark, mark):
            raise RuntimeError(f"another run is active; it holds {mark}") from exc
        raise
    try:
        yield
    finally:
        fs.delete(hpath, False)
