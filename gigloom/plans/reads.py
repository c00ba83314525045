"""Read-only jobs over one folder of marketplace tables, with their default parameters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gigloom.operators import history, listings, lookups, matching, metrics
from gigloom.sources.tables import Tables, load_tables


def over_tables(operator: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The operator as a job ``(spark, folder)`` over the tables in a folder."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return operator(load_tables(spark, folder))
    job.__doc__ = operator.__doc__
    return job


gig_feed_query = over_tables(listings.gig_feed)
gig_bid_counts_query = over_tables(listings.gig_bid_counts)
gig_skill_lists_query = over_tables(listings.gig_skill_lists)
gigs_by_status_query = over_tables(listings.gigs_by_status)
search_gigs_query = over_tables(listings.search_gigs)
gigs_by_skill_query = over_tables(listings.gigs_by_skill)
search_feed_query = over_tables(listings.search_feed)
feed_by_skill_name_query = over_tables(listings.feed_by_skill_name)
browse_feed_query = over_tables(listings.browse_feed)
gig_cards_query = over_tables(listings.gig_cards)
resolve_tags_query = over_tables(listings.resolve_tags)
client_gigs_query = over_tables(listings.client_gigs)
market_stats_query = over_tables(metrics.market_stats)
client_gig_counts_query = over_tables(metrics.client_gig_counts)
proposal_summary_query = over_tables(metrics.proposal_summary)
average_rating_query = over_tables(metrics.average_rating)
completed_gig_counts_query = over_tables(metrics.completed_gig_counts)
freelancer_scores_query = over_tables(metrics.freelancer_scores)
dispute_counts_query = over_tables(metrics.dispute_counts)
skill_catalog_query = over_tables(metrics.skill_catalog)
top_freelancers_query = over_tables(metrics.top_freelancers)
leaderboard_query = over_tables(metrics.leaderboard)
user_directory_query = over_tables(lookups.user_directory)
users_by_id_query = over_tables(lookups.users_by_id)
users_by_email_query = over_tables(lookups.users_by_email)
user_profiles_query = over_tables(lookups.user_profiles)
available_actions_query = over_tables(lookups.available_actions)
gig_detail_query = over_tables(lookups.gig_detail)
gig_bids_query = over_tables(lookups.gig_bids)
gig_reviews_query = over_tables(lookups.gig_reviews)
freelancer_bids_query = over_tables(lookups.freelancer_bids)
dispute_queue_query = over_tables(lookups.dispute_queue)
gig_participants_query = over_tables(lookups.gig_participants)
gig_status_history_query = over_tables(history.gig_status_history)
match_freelancers_query = over_tables(matching.match_freelancers)
suggest_gig_skills_query = over_tables(matching.suggest_gig_skills)
skill_market_report_query = over_tables(metrics.skill_market_report)
freelancer_earnings_query = over_tables(metrics.freelancer_earnings)
