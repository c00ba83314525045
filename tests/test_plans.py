"""Physical plans: no Cartesian products, no Python evaluation, filters reach the Parquet scan."""

import pytest

from gigloom.operators import changes, conform, listings, lookups, metrics, quality
from gigloom.sources.tables import load_tables

OPERATORS = [
    listings.gig_feed, listings.gig_cards, listings.client_gigs, metrics.freelancer_scores, metrics.leaderboard,
    lookups.available_actions, lookups.user_profiles, quality.quality_report, conform.authorize_commands,
    conform.assign_ids, lambda t: changes.update_statuses(t)[0], lambda t: changes.create_gigs(t)[0],
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("op", OPERATORS)
def test_no_cartesian_or_python(spark, small, op):
    plan = _plan(op(load_tables(spark, small)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_status_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(listings.gig_feed(load_tables(spark, small), status="Open"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Open)" in plan


def test_feed_reads_only_needed_columns(spark, small):
    plan = _plan(listings.gig_bid_counts(load_tables(spark, small)))
    assert "ReadSchema: struct<bid_id:bigint,gig_id:bigint>" in plan or "ReadSchema: struct<gig_id:bigint,bid_id:bigint>" in plan
