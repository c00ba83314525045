"""Keeping the tables current from a stream of request-log files.

Requests may arrive out of order.  Each micro-batch joins those held back so far; only
requests older than the newest one by ``delay`` or more are applied, in ``seq`` order, and
the rest wait for the next batch.  So a log streamed in pieces gives the tables that it
gives as a whole, as long as no request is later than ``delay``.  One that is gets the
outcome ``late``, one that was applied before gets ``duplicate``.

A batch writes a new table version (``gigloom.streaming.versions``) with the requests held
back and the last ids given out.  A batch delivered again after its version was committed
changes nothing, and a restart goes on from the last committed version.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.functions.dates import micros
from gigloom.operators.conform import last_gig_id
from gigloom.plans.command_log import apply_filed_log, filed_log, with_requests
from gigloom.schemas import MARKET_TABLES, PRIMARY_KEYS, SCHEMAS
from gigloom.session import checkpointed, new_run_dir
from gigloom.sources.tables import Tables, load_tables
from gigloom.streaming.sources import read_table_stream
from gigloom.streaming.versions import commit, committed_versions, read_version, version_folder, write_version

OUTCOME_SCHEMA = "seq long, action string, outcome string"

# The action whose every request takes an id, by table.
ID_REQUESTS = {"users": "register", "bids": "create_bid", "reviews": "review", "disputes": "dispute"}


def _write_state(spark: SparkSession, root: str, version: int, state: dict[str, int]) -> None:
    rows = spark.createDataFrame(list(state.items()), "name string, value long")
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(version_folder(root, version), "state"))


def _read_state(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """``applied`` (highest seq applied), ``newest`` (latest request time seen) and the last id of each table."""
    return {r.name: r.value for r in spark.read.parquet(os.path.join(version_folder(root, version), "state")).collect()}


def _highest(tables: Tables, names) -> dict[str, int]:
    return {n: tables[n].agg(F.max(PRIMARY_KEYS[n][0])).first()[0] or 0 for n in names}


def import_tables(spark: SparkSession, folder: str, root: str) -> None:
    """Store the tables of ``folder`` as version 0, on which the stream builds."""
    if 0 in committed_versions(spark, root):
        return
    tables = load_tables(spark, folder)
    write_version(spark, root, 0, tables)
    _write_state(spark, root, 0, {"applied": -1, "newest": -1} | _highest(tables, ["gigs", "transactions", *ID_REQUESTS]))
    spark.createDataFrame([], SCHEMAS["commands"]).write.mode("overwrite").parquet(os.path.join(version_folder(root, 0), "held"))
    commit(spark, root, 0)


def _outcomes(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    paths = [os.path.join(version_folder(root, v), "outcomes") for v in versions if v > 0]
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], OUTCOME_SCHEMA)


def _judge_stale(spark: SparkSession, root: str, versions: list[int], stale: DataFrame) -> DataFrame:
    """Requests below what was applied already: ``duplicate`` if they were part of it, else ``late``."""
    low, high = stale.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    # The bounds let the scan of earlier outcomes skip what cannot match.
    known = _outcomes(spark, root, versions).where(F.col("seq").between(low, high)).select("seq", F.lit("duplicate").alias("known")).distinct()
    return stale.join(known, "seq", "left").select("seq", "action", F.coalesce("known", F.lit("late")).alias("outcome"))


def process_batch(spark: SparkSession, root: str, batch: DataFrame, version: int, delay: timedelta = timedelta(0)) -> None:
    """Apply what is old enough of ``batch`` and the requests held back, on top of the version before ``version``."""
    versions = committed_versions(spark, root)
    if version in versions:
        return
    versions = [v for v in versions if v < version]
    state = _read_state(spark, root, versions[-1])
    held = spark.read.schema(SCHEMAS["commands"]).parquet(os.path.join(version_folder(root, versions[-1]), "held"))
    requests = filed_log(batch.select(*held.columns).unionByName(held))

    applied = state["applied"]
    state["newest"] = max(state["newest"], requests.agg(F.max(micros(F.col("ts")))).first()[0] or -1)
    old_enough = requests.where(micros(F.col("ts")) <= state["newest"] - delay // timedelta(microseconds=1))
    frontier = max(applied, old_enough.agg(F.max("seq")).first()[0] or -1)
    outcomes = _judge_stale(spark, root, versions, requests.where(F.col("seq") <= applied))
    ready = requests.where((F.col("seq") > applied) & (F.col("seq") <= frontier))

    tables = read_version(spark, root, versions[-1])
    tables.issued = {name: last for name, last in state.items() if name in MARKET_TABLES}
    if frontier > applied:
        judged, changed = apply_filed_log(tables, ready)
        outcomes = outcomes.unionByName(judged.select("seq", "action", "outcome"))
        taken = {r.filed: r["count"] for r in ready.groupBy("filed").count().collect()}
        state |= {name: state[name] + taken.get(action, 0) for name, action in ID_REQUESTS.items()}
        state["gigs"] = last_gig_id(with_requests(tables, ready))
        state["applied"] = frontier
        # Written once: a version reads each table for its checksums and again for the ranges to store.
        tables = Tables(spark, frames={name: checkpointed(df) for name, df in changed.items()})
    folder = version_folder(root, version)
    outcomes.write.mode("overwrite").parquet(os.path.join(folder, "outcomes"))
    requests.where(F.col("seq") > frontier).drop("filed").write.mode("overwrite").parquet(os.path.join(folder, "held"))
    write_version(spark, root, version, tables, versions[-1])
    state["transactions"] = max(state["transactions"], *_highest(tables, ["transactions"]).values())
    _write_state(spark, root, version, state)
    commit(spark, root, version)


def run_command_stream(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
                       delay: timedelta = timedelta(0), close: bool = False) -> DataFrame:
    """Apply every available log file (restartable from ``root``); return all outcomes so far.

    With ``close`` the log is complete, and what is still held back is applied too.
    """
    import_tables(spark, folder, root)
    stream = read_table_stream(spark, folder, "commands", max_files_per_trigger)
    # Odd versions are those of batches; the even one after the last of them closes the log.
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: process_batch(spark, root, batch, 2 * number + 1, delay))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = committed_versions(spark, root)[-1]
    if close and last % 2:
        process_batch(spark, root, spark.createDataFrame([], SCHEMAS["commands"]), last + 1)
    return _outcomes(spark, root, committed_versions(spark, root))


def latest_tables(spark: SparkSession, root: str) -> Tables:
    return read_version(spark, root, committed_versions(spark, root)[-1])


def stream_command_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log of ``folder`` into new table versions; returns the outcome of every command."""
    return run_command_stream(spark, folder, new_run_dir(spark, "stream_command_log"), delay=timedelta(days=1), close=True)
