"""Ingest jobs: typed snapshots of the raw tables and the split of the request log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.plans.runs import PARTITIONING, read_result, with_status_partition, write_run
from gigloom.schemas import MARKET_TABLES
from gigloom.session import new_run_dir
from gigloom.sources.commands import classify_commands, decoded_accepted, rejects
from gigloom.sources.tables import check_schema, read_table, table_path, write_tables


def ingest_marketplace_snapshot(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Read the nine tables under their declared schemas and write each, exact repeats once.

    A table whose stored columns or types differ from the declaration fails the
    job.  gigs is written partitioned by status ('' kept apart from NULL).
    Returns (table_name, rows_read, rows_written).
    """
    out_folder = out_folder or new_run_dir(spark, "snapshot")
    if os.path.abspath(out_folder) == os.path.abspath(folder):
        raise ValueError("the snapshot must not overwrite its input")
    frames = {}
    for name in MARKET_TABLES:
        check_schema(spark, folder, name)
        frames[name] = read_table(spark, folder, name)
    write_tables(with_status_partition({n: df.distinct() for n, df in frames.items()}), out_folder, partition_by=PARTITIONING)
    counts = None
    for name in MARKET_TABLES:
        read_n = frames[name].agg(F.count(F.lit(1)).alias("rows_read"))
        written = read_table(spark, out_folder, name).agg(F.count(F.lit(1)).alias("rows_written"))
        row = read_n.select(F.lit(name).alias("table_name"), "rows_read", written.scalar().alias("rows_written"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def ingest_command_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the request log; write accepted commands (fields decoded) and rejects apart.

    Returns one row per distinct seq: seq, action, actor_id, accepted, reason.
    """
    classified = classify_commands(read_table(spark, folder, "commands"))
    run = write_run(spark, "ingest_command_log", {
        "verdicts": classified.select("seq", "action", "actor_id", "accepted", "reason", "ts", "body"),
    })
    verdicts = read_result(spark, run, "verdicts")
    decoded_accepted(verdicts).write.parquet(os.path.join(run, "accepted.parquet"))
    rejects(verdicts).write.parquet(os.path.join(run, "rejects.parquet"))
    return verdicts.select("seq", "action", "actor_id", "accepted", "reason")


