"""Folders whose rows are replaced as a whole, one version after the other.

Spark's overwrite mode deletes the old files before its last stage has written
the new ones, so a write that dies there leaves nothing to read.  Here every
rewrite goes to a new ``version=N`` folder, and readers take the highest version
that committed (``_SUCCESS`` is written last).  Until then they see the earlier
rows, and a stopped write is passed over.  Earlier versions are left in place
for readers that still use them; the owner of the storage decides when they go.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.sources import files


def _number(path: str) -> int:
    return int(path.rsplit("version=", 1)[1].split("/", 1)[0])


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the latest committed version, None before the first one."""
    done = files.glob(spark, f"{folder.rstrip('/')}/version=*/_SUCCESS")
    if not done:
        return None
    return max((e.path for e in done), key=_number).rsplit("/", 1)[0]


def new_version(spark: SparkSession, folder: str) -> str:
    """A folder for the next version, after all others, stopped ones included.

    Write it with Spark's default save mode: of two writers that chose the same
    number, the later one then fails instead of mixing its rows in.
    """
    taken = [_number(e.path) for e in files.glob(spark, f"{folder.rstrip('/')}/version=*")]
    return f"{folder.rstrip('/')}/version={max(taken, default=0) + 1:08d}"
