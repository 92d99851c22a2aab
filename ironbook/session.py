"""Session settings and the shared working folder.

Jobs that write tables (staging, clean tables, reports, stream state) put them
under a working folder. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; a local session without one gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit the engine's plans at any scale: adaptive execution
# re-plans joins and partition counts from runtime sizes and splits skewed
# shuffle partitions; timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "ironbook", cores: int = 8, shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session for tests and single-machine runs (driver and executors share one JVM)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.driver.memory", memory)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ironbook-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """Root of the shared folder where jobs keep their output tables.

    ``ironbook.output.dir`` names it when set; otherwise it sits inside the
    configured checkpoint folder, which a cluster shares among executors.
    """
    base = spark.conf.get("ironbook.output.dir", None)
    if not base:
        root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        base = f"{root.rstrip('/')}/ironbook-output"
    return _local_path(base)


def output_dir(spark: SparkSession, name: str, inputs: str = "") -> str:
    """The stable output folder of one job over one set of inputs.

    Reruns over the same inputs replace (or resume) what it holds; another
    input folder gets a folder of its own, so no result of one data set is
    ever taken for another's.
    """
    import hashlib

    scope = hashlib.sha1(os.path.abspath(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{output_root(spark).rstrip('/')}/{name}/{scope}"


def materialize(df):
    """Compute a small, reused intermediate once and cut its lineage.

    The rows are written to the session's reliable checkpoint folder, so every
    later use reads them back instead of recomputing them from the large
    inputs, and a lost executor does not force a recomputation either.
    Use it only for reduced tables (netted holdings, clean quotes).
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # With the rows cached, computing and writing the checkpoint is one pass over the input.
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
