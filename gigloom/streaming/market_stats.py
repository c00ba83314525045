"""Market totals kept current from the gig status change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.operators.metrics import totals_row
from gigloom.session import new_run_dir
from gigloom.sources import files
from gigloom.sources.tables import read_table
from gigloom.streaming.sources import read_table_stream

DELTA_COLUMNS = ("d_total", "d_open", "d_completed")


def status_deltas(changes: DataFrame) -> DataFrame:
    """Signed adjustments of one change row: inserts and deletes move the total, status moves the rest."""
    old, new = F.col("old_status"), F.col("new_status")

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return changes.select(
        (flag(old.isNull()) - flag(new.isNull())).cast("long").alias("d_total"),
        (flag(F.coalesce(new == "Open", F.lit(False))) - flag(F.coalesce(old == "Open", F.lit(False)))).cast("long").alias("d_open"),
        (flag(F.coalesce(new == "Completed", F.lit(False))) - flag(F.coalesce(old == "Completed", F.lit(False)))).cast("long").alias("d_completed"),
    )


def running_deltas(changes: DataFrame) -> DataFrame:
    """One row of summed adjustments over the distinct change ids seen so far.

    A repeated delivery of a change id is dropped by the streaming
    de-duplication state; late rows are still counted, so no watermark bounds
    that state.
    """
    distinct = changes.dropDuplicates(["change_id"])
    return status_deltas(distinct).agg(*[F.sum(c).alias(c) for c in DELTA_COLUMNS])


def starting_counts(gigs: DataFrame) -> DataFrame:
    return gigs.agg(
        F.count(F.lit(1)).alias("s_total"),
        F.count_if(F.col("status") == "Open").alias("s_open"),
        F.count_if(F.col("status") == "Completed").alias("s_completed"),
    )


def combine(start: DataFrame, deltas: DataFrame | None) -> DataFrame:
    """Starting counts plus the running adjustments, as the market totals row."""
    s = start
    if deltas is None:
        add = {c: F.lit(0) for c in DELTA_COLUMNS}
    else:
        add = {c: F.coalesce(deltas.agg(F.max(c)).scalar(), F.lit(0)) for c in DELTA_COLUMNS}
    total = F.col("s_total") + add["d_total"]
    return s.select(*totals_row(total, F.col("s_open") + add["d_open"], F.col("s_completed") + add["d_completed"]))


def run_market_stats_stream(spark: SparkSession, folder: str, state_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available change file once (restartable from ``state_dir``) and return the totals row.

    The stream keeps its de-duplication and sum state under
    ``state_dir/checkpoint``; each micro-batch writes the running sums to
    ``state_dir/sums/batch=<id>``, so a retried batch rewrites its own folder.
    """
    sums_dir = os.path.join(state_dir, "sums")
    changes = read_table_stream(spark, folder, "gig_status_log", max_files_per_trigger)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(sums_dir, f"batch={batch_id}"))

    query = (
        running_deltas(changes).writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    start = starting_counts(read_table(spark, folder, "gigs"))
    if not files.child_names(spark, sums_dir):
        return combine(start, None)
    sums = spark.read.parquet(sums_dir)
    latest = sums.where(F.col("batch") == sums.agg(F.max("batch")).scalar())
    return combine(start, latest)


def stream_market_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Market totals after reading the whole status change feed of ``folder`` as a stream."""
    return run_market_stats_stream(spark, folder, new_run_dir(spark, "stream_market_stats"))


def batch_market_stats(gigs: DataFrame, changes: DataFrame) -> DataFrame:
    """The same totals computed in one batch, for comparison with the stream."""
    return combine(starting_counts(gigs), running_deltas(changes))


# Reference SQL (DuckDB dialect) for the totals after the whole feed, over views named after the tables.
MARKET_TOTALS_AFTER_FEED_SQL = """WITH d AS (SELECT DISTINCT * FROM gig_status_log),
s AS (SELECT count(*) AS t, count(*) FILTER (WHERE status = 'Open') AS o, count(*) FILTER (WHERE status = 'Completed') AS c FROM gigs),
x AS (SELECT
  coalesce(sum((old_status IS NULL)::INT - (new_status IS NULL)::INT), 0) AS dt,
  coalesce(sum(coalesce(new_status = 'Open', false)::INT - coalesce(old_status = 'Open', false)::INT), 0) AS dop,
  coalesce(sum(coalesce(new_status = 'Completed', false)::INT - coalesce(old_status = 'Completed', false)::INT), 0) AS dc
  FROM d)
SELECT (t + dt)::BIGINT AS total, (o + dop)::BIGINT AS open_count, (c + dc)::BIGINT AS completed_count,
  CASE WHEN t + dt > 0 THEN ((200 * (c + dc) + (t + dt)) // (2 * (t + dt))) ELSE 0 END::INTEGER AS completion_rate
FROM s, x"""
