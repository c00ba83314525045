"""gigloom: marketplace analytics and change jobs on Spark DataFrames.

The package turns the tables of a freelance marketplace (users, skills, gigs,
bids, reviews, disputes, settlements) and its raw request log into listing
feeds, statistics, rankings, data-quality reports and bulk or streaming
application of lifecycle changes.  Every job is a DataFrame plan; nothing is
collected to the Spark driver except small, size-bounded parameters.
"""

__all__ = ["schemas", "session"]
