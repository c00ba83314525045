"""Jobs that derive table changes from before and after versions, as the database triggers did."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import whole
from gigloom.operators.changes import expected_settlement, settle
from gigloom.operators.lookups import decoded_commands
from gigloom.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]


def accepted_after(t: Tables) -> DataFrame:
    """A stand-in after-version of bids: every bid named by an acceptance request becomes Accepted."""
    named = decoded_commands(t, ["accept_bid"], ["bid_id"]).where("is_object")
    named = named.select(whole("bid_id").alias("bid_id")).where(F.col("bid_id").isNotNull()).distinct()
    return t["bids"].join(named.withColumn("named", F.lit(True)), "bid_id", "left").select(
        *[F.when(F.col("named"), F.lit("Accepted")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
          for c in SCHEMAS["bids"].fieldNames()]
    )


def start_accepted_gigs(t: Tables, new_bids: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Open gigs with a bid that has just become Accepted move to In Progress; other gigs stay."""
    new_bids = accepted_after(t) if new_bids is None else new_bids
    old = t["bids"].select("bid_id", F.col("status").alias("old_status")).distinct()
    new = new_bids.select("bid_id", "gig_id", F.col("status").alias("new_status")).distinct()
    fired = (
        new.where(F.col("new_status") == "Accepted")
        .join(old, "bid_id")
        .where(~F.coalesce(F.col("old_status") == "Accepted", F.lit(False)))
        .select("gig_id").distinct()
    )
    moved = t["gigs"].where(F.col("status") == "Open").join(fired, "gig_id", "left_semi").select("gig_id")
    out = moved.select("gig_id", F.lit("Open").alias("old_status"), F.lit("In Progress").alias("new_status"))
    hit = moved.withColumn("hit", F.lit(True))
    gigs = t["gigs"].join(hit, "gig_id", "left").select(
        *[F.when(F.col("hit"), F.lit("In Progress")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
          for c in SCHEMAS["gigs"].fieldNames()]
    )
    return out, {"gigs": gigs}


def settle_completed_gigs(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """For each change into Completed, add the gig's Pending transaction or refresh its completion time."""
    log = t["gig_status_log"].distinct()
    changes = log.where(
        (F.col("new_status") == "Completed") & F.col("old_status").isNotNull() & (F.col("old_status") != "Completed")
    ).join(t["gigs"].select("gig_id"), "gig_id", "left_semi")
    firings = changes.select("gig_id", F.col("change_id").alias("order"), F.col("changed_at").alias("at"))
    amounts = firings.join(expected_settlement(t), "gig_id").select("gig_id", "order", F.col("expected_amount").alias("amount"))
    touched, ledger = settle(t, firings, amounts)
    return touched, {"transactions": ledger}
