"""Session settings and the shared output folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "gigloom.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gigloom") -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Streaming de-duplication keeps one key per change id; RocksDB keeps that state on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    Uses ``gigloom.output.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets a
    fresh temporary folder, which is then recorded as its checkpoint folder.
    """
    root = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or gigloom.output.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="gigloom-")
        spark.conf.set(OUTPUT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared output root."""
    return os.path.join(output_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def checkpointed(df, partition_by: str | None = None):
    """Write ``df`` once to a new folder under the shared output root and continue from the files.

    Used where several outputs derive from one expensive intermediate result:
    each output reads the written copy instead of recomputing it, and a lost
    executor re-reads files instead of replaying the whole lineage.  (An RDD
    checkpoint would compute the data twice unless it were also cached.)
    With ``partition_by``, a reader of some values of that column skips the rest.
    """
    spark = df.sparkSession
    path = os.path.join(output_root(spark), "stages", uuid.uuid4().hex)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
