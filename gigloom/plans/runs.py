"""Running a job that writes: a fresh folder per run, tables written once, results read back."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gigloom.session import new_run_dir
from gigloom.sources.tables import write_tables

# New gig versions are partitioned by status, so status filters prune folders.
PARTITIONING = {"gigs": "status_partition"}


def with_status_partition(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add the folder column for gigs: the status, with '' and NULL kept apart."""
    from pyspark.sql import functions as F

    out = dict(frames)
    if "gigs" in out:
        s = F.col("status")
        out["gigs"] = out["gigs"].withColumn(
            "status_partition", F.when(s.isNull(), F.lit(None)).when(s == "", F.lit("(empty)")).otherwise(s)
        )
    return out


def write_run(spark: SparkSession, job: str, results: Mapping[str, DataFrame],
              tables: Mapping[str, DataFrame] | None = None) -> str:
    """Write named results and changed tables under a new run folder; returns the folder."""
    run = new_run_dir(spark, job)
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(os.path.join(run, f"{name}.parquet"))
    if tables:
        write_tables(with_status_partition(tables), os.path.join(run, "tables"), partition_by=PARTITIONING)
    return run


def read_result(spark: SparkSession, run: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run, f"{name}.parquet"))


def run_change(spark: SparkSession, job: str, compute: Callable[[], tuple[DataFrame, Mapping[str, DataFrame]]],
               extra: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None) -> DataFrame:
    """Compute (result, changed tables), write both, and return the result as written."""
    result, changed = compute()
    results = {"result": result}
    if extra is not None:
        results.update(extra(result))
    run = write_run(spark, job, results, changed)
    return read_result(spark, run, "result")
