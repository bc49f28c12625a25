"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC timestamps, adaptive query execution
# (coalescing small shuffles, splitting skewed join partitions) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "marquee") -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster does not already name one
    in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so that a
    lost executor never loses data that lived only on its local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd"))
    return path


# Scratch folders of this process, and how often they have been removed.
_made: list[str] = []
_removals = 0


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders that jobs of this process made; returns how many.

    Results that jobs have returned may read from them, so save those first.
    Later jobs build what they need anew. Folders that a caller named stay.
    """
    global _removals
    _removals += 1
    conf, removed = spark.sparkContext._jsc.hadoopConfiguration(), 0
    while _made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += folder.getFileSystem(conf).delete(folder, True)
    return removed


def scratch_generation() -> int:
    """Changes whenever stored intermediate tables have been removed."""
    return _removals
