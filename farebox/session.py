"""Session settings the jobs rely on, and the shared work folder.

Trip timestamps carry no zone; they are wall-clock values.  Converting them to
Spark timestamps and taking epoch seconds only keeps the wall clock intact in a
UTC session, so every job pins the session zone to UTC before it plans.

Jobs that stage data (Bronze landings, Silver, Gold, ledgers, checkpoints) put it
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when the
session names none (a local test session) does the library pick a private
temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
# What a task reads at most from files and from a shuffle.  Aggregations keep the rows of their
# task in memory, where a trip takes about ten times its size in a file.
TASK_SHARES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make timestamp conversions keep wall-clock values unchanged."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def bound_tasks(spark: SparkSession) -> SparkSession:
    """Give larger tables more tasks, not larger ones; sizes that the session names itself stay."""
    for name, share in TASK_SHARES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, share)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a random child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run's staged output."""
    return f"{checkpoint_root(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input once (a
    reliable checkpoint of an unpersisted plan computes it twice), and the
    table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
