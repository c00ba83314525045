"""Read operators agree with their reference SQL, run by DuckDB over the same files."""

import pytest

from gigloom.operators import history, ledger, listings, lookups, matching, metrics
from gigloom.sources.tables import load_tables
from tests.compare import duck, same_rows, spark_rows, sql_rows

CASES = [
    (listings.gig_feed, listings.OPEN_GIG_FEED_SQL),
    (listings.gig_bid_counts, listings.GIG_BID_COUNTS_SQL),
    (listings.gig_skill_lists, listings.GIG_SKILL_LISTS_SQL),
    (listings.gigs_by_status, listings.OPEN_GIGS_SQL),
    (listings.search_gigs, listings.ALL_GIGS_WITH_CLIENT_SQL),
    (listings.gigs_by_skill, listings.ALL_GIGS_WITH_SKILLS_SQL),
    (listings.search_feed, listings.FULL_FEED_TITLES_SQL),
    (listings.feed_by_skill_name, listings.FULL_FEED_TITLES_SQL),
    (listings.browse_feed, listings.FULL_BROWSE_FEED_SQL),
    (listings.gig_cards, listings.GIG_CARDS_SQL),
    (listings.client_gigs, listings.ALL_CLIENT_GIGS_SQL),
    (metrics.market_stats, metrics.MARKET_TOTALS_SQL),
    (metrics.client_gig_counts, metrics.CLIENT_GIG_COUNTS_SQL),
    (metrics.proposal_summary, metrics.PROPOSAL_TOTALS_SQL),
    (metrics.average_rating, metrics.AVERAGE_RATING_SQL),
    (metrics.completed_gig_counts, metrics.COMPLETED_GIG_COUNTS_SQL),
    (metrics.freelancer_scores, metrics.FREELANCER_SCORES_SQL),
    (metrics.top_freelancers, metrics.TOP_FIVE_FREELANCERS_SQL),
    (metrics.leaderboard, metrics.FIVE_PLACE_LEADERBOARD_SQL),
    (metrics.dispute_counts, metrics.DISPUTE_COUNTERS_SQL),
    (metrics.skill_catalog, metrics.SKILL_CATALOG_SQL),
    (lookups.user_directory, lookups.USER_DIRECTORY_SQL),
    (lookups.users_by_id, lookups.REQUESTER_ACCOUNTS_SQL),
    (lookups.users_by_email, lookups.REGISTRATION_EMAIL_MATCHES_SQL),
    (lookups.user_profiles, lookups.USER_PROFILES_SQL),
    (lookups.available_actions, lookups.AVAILABLE_ACTIONS_SQL),
    (lookups.gig_detail, lookups.GIG_DETAIL_SQL),
    (lookups.gig_bids, lookups.GIG_BIDS_SQL),
    (lookups.gig_reviews, lookups.GIG_REVIEWS_SQL),
    (lookups.freelancer_bids, lookups.FREELANCER_BIDS_SQL),
    (lookups.dispute_queue, lookups.DISPUTE_QUEUE_SQL),
    (lookups.gig_participants, lookups.GIG_PARTICIPANTS_SQL),
    (ledger.reconcile_ledger, ledger.LEDGER_DISCREPANCIES_SQL),
    (history.gig_status_history, history.GIG_STATUS_HISTORY_SQL),
    (matching.match_freelancers, matching.MATCHED_FREELANCERS_SQL),
    (metrics.freelancer_earnings, metrics.FREELANCER_EARNINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, op, sql):
    folder = f"{data_dir}/{scale}"
    ok, msg = same_rows(spark_rows(op(load_tables(spark, folder))), sql_rows(duck(folder), sql))
    assert ok, msg


ORDERED = [
    (listings.gig_feed, listings.OPEN_GIG_FEED_SQL),
    (listings.client_gigs, listings.ALL_CLIENT_GIGS_SQL),
    (metrics.skill_catalog, metrics.SKILL_CATALOG_SQL),
    (metrics.leaderboard, metrics.FIVE_PLACE_LEADERBOARD_SQL),
    (lookups.user_directory, lookups.USER_DIRECTORY_SQL),
    (lookups.dispute_queue, lookups.DISPUTE_QUEUE_SQL),
    (lookups.freelancer_bids, lookups.FREELANCER_BIDS_SQL),
]


@pytest.mark.parametrize("op,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_order_matches(spark, medium, op, sql):
    got = spark_rows(op(load_tables(spark, medium)))
    want = sql_rows(duck(medium), sql)
    assert [repr(r) for r in got] == [repr(r) for r in want]
