"""Page-sized report jobs: several results from one table version, written together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gigloom.operators import listings, lookups, metrics
from gigloom.plans.runs import read_result, write_run
from gigloom.sources.export import feed_json_lines, write_json_lines
from gigloom.sources.tables import load_tables


def dashboard_snapshot(spark: SparkSession, folder: str, status: str = "Open", skill_id: int = 0, text: str = "") -> DataFrame:
    """The browse page's data: the filtered feed, the skill catalog and the market totals.

    All three read the same table version; the feed is returned in its order.
    """
    t = load_tables(spark, folder)
    run = write_run(spark, "dashboard_snapshot", {
        "feed": listings.gig_feed(t, status, skill_id, text),
        "skill_catalog": metrics.skill_catalog(t),
        "market_stats": metrics.market_stats(t),
    })
    return listings.newest_first(read_result(spark, run, "feed"), "created_at", "gig_id")


def admin_report(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The admin view: the dispute queue, its counters and the k-place leaderboard."""
    t = load_tables(spark, folder)
    run = write_run(spark, "admin_report", {"dispute_queue": lookups.dispute_queue(t)})
    queue = read_result(spark, run, "dispute_queue")
    metrics.dispute_counts(t, queue).write.parquet(os.path.join(run, "dispute_counts.parquet"))
    metrics.leaderboard(t, k).write.parquet(os.path.join(run, "leaderboard.parquet"))
    return queue.orderBy(queue["created_at"].desc_nulls_last(), queue["dispute_id"].desc())


def freelancer_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Every freelancer's proposals with gig and client details, and their proposal totals."""
    t = load_tables(spark, folder)
    run = write_run(spark, "freelancer_workspace", {
        "proposals": lookups.freelancer_bids(t),
        "proposal_summary": metrics.proposal_summary(t),
    })
    out = read_result(spark, run, "proposals")
    return out.orderBy(out["submitted_at"].desc_nulls_last(), out["bid_id"].desc())


def export_gig_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default open-gig feed as JSON Lines; returns (gig_id, line) as written."""
    t = load_tables(spark, folder)
    run = write_run(spark, "export_gig_feed_json", {"lines": feed_json_lines(listings.gig_feed(t))})
    lines = read_result(spark, run, "lines")
    write_json_lines(lines, os.path.join(run, "feed.jsonl"))
    return lines
