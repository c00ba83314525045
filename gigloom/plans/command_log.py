"""Applying a whole mixed request log to all tables, as one change job.

Every request takes effect in ``seq`` order (see ``gigloom.operators.mixed_log``);
requests of no known action are settled here and change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.operators.mixed_log import apply_in_order
from gigloom.plans.runs import PARTITIONING, with_status_partition
from gigloom.schemas import ACTIONS
from gigloom.session import checkpointed, new_run_dir
from gigloom.sources.commands import classify_commands
from gigloom.sources.tables import Tables, load_tables, read_table, write_tables


OTHER_ACTIONS = "(other)"


def filed_log(commands: DataFrame) -> DataFrame:
    """``commands`` with each seq once, written in one folder per known action (column ``filed``).

    Every step of applying a log reads the requests of one action, and so only their folder.
    """
    filed = F.when(F.col("action").isin(*ACTIONS), F.col("action")).otherwise(F.lit(OTHER_ACTIONS))
    return checkpointed(commands.dropDuplicates(["seq"]).withColumn("filed", filed), "filed")


def with_requests(t: Tables, log: DataFrame) -> Tables:
    """The tables ``t`` with the requests of known actions of a ``filed_log``."""
    known = log.where(F.col("filed") != OTHER_ACTIONS).select("seq", "ts", F.col("filed").alias("action"), "actor_id", "body")
    out = t.replace(commands=known)
    out.single |= {"commands"}
    return out


def apply_log(t: Tables, commands: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply ``commands`` to the tables ``t``; returns (outcome per seq, new tables)."""
    return apply_filed_log(t, filed_log(commands))


def apply_filed_log(t: Tables, log: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """``apply_log`` for requests that ``filed_log`` wrote."""
    unknown = classify_commands(log.where(F.col("filed") == OTHER_ACTIONS).drop("filed"))
    outcomes, tables = apply_in_order(with_requests(t, log))
    return unknown.select("seq", "action", F.col("reason").alias("outcome")).unionByName(outcomes), tables


def apply_command_log(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Apply the log in ``folder`` to its tables; write new tables and rejects; return outcomes."""
    out_folder = out_folder or new_run_dir(spark, "apply_command_log")
    t = load_tables(spark, folder)
    outcomes, tables = apply_log(t, read_table(spark, folder, "commands"))
    outcomes.write.parquet(os.path.join(out_folder, "outcomes.parquet"))
    written = spark.read.parquet(os.path.join(out_folder, "outcomes.parquet"))
    written.where(F.col("outcome") != "applied").select("seq", "action", F.col("outcome").alias("reason")).write.parquet(
        os.path.join(out_folder, "rejects.parquet"))
    write_tables(with_status_partition(tables), os.path.join(out_folder, "tables"), partition_by=PARTITIONING)
    return written
