"""Gig statuses over time, rebuilt from the change feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.dates import micros
from gigloom.functions.ordering import previous_in_group

Tables = Mapping[str, DataFrame]

DAY = 86_400_000_000


def gig_status_history(t: Tables) -> DataFrame:
    """The periods in which each gig had one status: gig_id, status, valid_from, valid_to (NULL if it still lasts).

    Changes take effect in the order of their times, late ones too; of several at one time
    that with the highest change_id counts.  A gig has no status before its first change
    and after its deletion.  Neighbouring changes are found within days, and days are
    linked through one row each, so a gig with many changes is spread over tasks.
    """
    changes = t["gig_status_log"].groupBy("gig_id", "changed_at").agg(F.max_by("new_status", "change_id").alias("status"))
    changes = changes.withColumn("at", micros(F.col("changed_at")))
    turns = previous_in_group(changes, "gig_id", "at", "status", "before", DAY).where(~F.col("status").eqNullSafe(F.col("before")))
    turns = turns.select("gig_id", "status", F.col("changed_at").alias("valid_from"), (-F.col("at")).alias("back"))
    periods = previous_in_group(turns, "gig_id", "back", "valid_from", "valid_to", DAY)
    return periods.where("status IS NOT NULL").select("gig_id", "status", "valid_from", "valid_to")


GIG_STATUS_HISTORY_SQL = """WITH changes AS (
  SELECT gig_id, changed_at, arg_max(struct_pack(s := new_status), change_id).s AS status FROM gig_status_log GROUP BY ALL),
turns AS (SELECT *, lag(status) OVER (PARTITION BY gig_id ORDER BY changed_at) AS before FROM changes),
starts AS (SELECT gig_id, status, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY gig_id ORDER BY changed_at) AS valid_to
  FROM turns WHERE status IS DISTINCT FROM before)
SELECT * FROM starts WHERE status IS NOT NULL"""
