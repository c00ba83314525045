"""Marketplace statistics, reputation and rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigloom.functions.numbers import half_up_ratio
from gigloom.operators.listings import catalog_order
from gigloom.operators.lookups import dispute_queue
from gigloom.schemas import RATING_AVG

Tables = Mapping[str, DataFrame]


def totals_row(total, open_count, completed_count) -> list:
    return [
        total.cast("long").alias("total"),
        open_count.cast("long").alias("open_count"),
        completed_count.cast("long").alias("completed_count"),
        half_up_ratio(completed_count, total, 100).cast("int").alias("completion_rate"),
    ]


def market_stats(t: Tables) -> DataFrame:
    """One row: gigs, open gigs, completed gigs and the whole-percent completion rate (half up, exact)."""
    agg = t["gigs"].agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Open").alias("open_count"),
        F.count_if(F.col("status") == "Completed").alias("completed_count"),
    )
    return agg.select(*totals_row(F.col("total"), F.col("open_count"), F.col("completed_count")))


def client_gig_counts(t: Tables) -> DataFrame:
    """Gigs posted per account; 0 for accounts with none."""
    counts = t["gigs"].groupBy(F.col("client_id").alias("user_id")).agg(F.count(F.lit(1)).alias("gig_count"))
    return (
        t["users"].select("user_id").join(counts, "user_id", "left")
        .select("user_id", F.coalesce("gig_count", F.lit(0)).cast("long").alias("gig_count"))
    )


def proposal_summary(t: Tables) -> DataFrame:
    """Per freelancer: distinct bids and the exact sum of their proposed prices, over every status."""
    bids = t["bids"].distinct()
    return bids.groupBy("freelancer_id").agg(
        F.count(F.lit(1)).alias("bid_count"),
        F.sum("proposed_price").cast("decimal(20,2)").alias("potential_earnings"),
    )


def rating_stats(t: Tables) -> DataFrame:
    """Per reviewee: the half-up mean rating in hundredths, computed in integers."""
    agg = t["reviews"].groupBy(F.col("reviewee_id").alias("user_id")).agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )
    hundredths = half_up_ratio(F.col("rating_sum"), F.col("rating_count"), 100)
    return agg.select("user_id", (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(RATING_AVG).alias("average_rating"))


def average_rating(t: Tables, user_id: int | None = None) -> DataFrame:
    """Each account's mean rating received, in any role, as decimal(3,2); 0.00 when never reviewed."""
    users = t["users"].select("user_id")
    if user_id is not None:
        users = users.where(F.col("user_id") == F.lit(user_id))
    return users.join(rating_stats(t), "user_id", "left").select(
        "user_id", F.coalesce("average_rating", F.lit(0).cast(RATING_AVG)).alias("average_rating")
    )


def completed_gig_counts(t: Tables) -> DataFrame:
    """Per freelancer: distinct Completed gigs on which they hold an Accepted bid."""
    accepted = t["bids"].where(F.col("status") == "Accepted").select("gig_id", "freelancer_id")
    completed = t["gigs"].where(F.col("status") == "Completed").select("gig_id")
    return accepted.join(completed, "gig_id", "left_semi").groupBy("freelancer_id").agg(
        F.count_distinct("gig_id").alias("completed_gigs")
    )


def freelancer_scores(t: Tables) -> DataFrame:
    """Every student, idle ones included, with completed gigs and average rating received."""
    students = t["users"].where(F.col("role_flag") == "student").select("user_id", "name", "department")
    done = completed_gig_counts(t).withColumnRenamed("freelancer_id", "user_id")
    return (
        students.join(done, "user_id", "left")
        .join(rating_stats(t), "user_id", "left")
        .select(
            "user_id", "name", "department",
            F.coalesce("completed_gigs", F.lit(0)).cast("long").alias("completed_gigs"),
            F.coalesce("average_rating", F.lit(0).cast(RATING_AVG)).alias("average_rating"),
        )
    )


def _ranking(df: DataFrame):
    return [F.col("average_rating").desc(), F.col("completed_gigs").desc(), F.col("user_id").asc()]


def top_freelancers(t: Tables, k: int = 5) -> DataFrame:
    """The k best students by average rating, then completed gigs, then id (a top-k, not a full sort)."""
    scores = freelancer_scores(t)
    return scores.orderBy(*_ranking(scores)).limit(k)


def leaderboard(t: Tables, k: int = 5) -> DataFrame:
    """top_freelancers numbered 1..k; ties never share a position.

    The numbering window runs over at most k rows.
    """
    top = top_freelancers(t, k)
    pos = F.row_number().over(Window.orderBy(*_ranking(top))).cast("int")
    return top.select(pos.alias("position"), "user_id", "name", "completed_gigs", "average_rating").orderBy("position")


def dispute_counts(t: Tables, queue: DataFrame | None = None) -> DataFrame:
    """Disputes in the admin queue, and how many are not Resolved."""
    queue = dispute_queue(t) if queue is None else queue
    return queue.agg(
        F.count(F.lit(1)).cast("long").alias("total_disputes"),
        F.count_if(~F.coalesce(F.col("status") == "Resolved", F.lit(False))).cast("long").alias("unresolved"),
    )


def skill_catalog(t: Tables) -> DataFrame:
    """The skill catalog by category, then name."""
    skills = t["skills"].select("skill_id", "skill_name", "category")
    return skills.orderBy(*catalog_order(skills))


def accepted_bids(t: Tables) -> DataFrame:
    """Per gig, the Accepted bid with the highest price, of equal ones that with the lowest id."""
    best = t["bids"].where(F.col("status") == "Accepted").groupBy("gig_id").agg(
        F.max(F.struct("proposed_price", (-F.col("bid_id")).alias("id"), "freelancer_id")).alias("best"))
    return best.select("gig_id", "best.proposed_price", "best.freelancer_id")


def freelancer_earnings(t: Tables) -> DataFrame:
    """Per freelancer and month, the settled gigs and their pending, paid and refunded money.

    A transaction belongs to the freelancer whose accepted bid set its amount; those of
    gigs without one have a NULL freelancer_id, those without a time a NULL month.
    """
    ledger = t["transactions"].join(accepted_bids(t).select("gig_id", "freelancer_id"), "gig_id", "left")
    paid = lambda status: F.coalesce(F.sum(F.when(F.col("payment_status") == status, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
    return ledger.groupBy("freelancer_id", F.trunc("completed_at", "month").alias("month")).agg(
        F.count_distinct("gig_id").alias("gig_count"), paid("Pending").alias("pending"), paid("Paid").alias("paid"),
        paid("Refunded").alias("refunded"))


def skill_market_report(t: Tables) -> DataFrame:
    """Per skill: open gigs that need it, students who offer it, completed gigs and the quartiles of what they paid.

    A completed gig paid its highest accepted price, else its budget.  Percentiles are
    exact and interpolated; equal prices are counted together before the shuffle.  Quartiles
    of whole cents have four decimals at most, so rounding to them only undoes the error of
    floating-point numbers.
    """
    gigs = t["gigs"].where(F.col("status").isin("Open", "Completed")).select("gig_id", "status", "budget").join(
        accepted_bids(t).select("gig_id", "proposed_price"), "gig_id", "left")
    price = F.when(F.col("status") == "Completed", F.coalesce("proposed_price", "budget"))
    demand = t["gig_skill_required"].distinct().join(gigs.select("gig_id", "status", price.alias("price")), "gig_id").groupBy("skill_id").agg(
        F.count_if(F.col("status") == "Open").alias("open_gigs"), F.count_if(F.col("status") == "Completed").alias("completed_gigs"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("prices"))
    students = t["users"].where(F.col("role_flag") == "student").select("user_id")
    supply = t["user_skills"].distinct().join(students, "user_id", "left_semi").groupBy("skill_id").agg(F.count("*").alias("students"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return t["skills"].join(demand, "skill_id", "left").join(supply, "skill_id", "left").select(
        "skill_id", "skill_name", count("open_gigs"), count("students"), count("completed_gigs"),
        *[F.round(F.col("prices")[k], 4).alias(name) for k, name in enumerate(("price_low", "price_median", "price_high"))])


# Reference SQL (DuckDB dialect) stating the default-parameter results above
# over views named after the tables; tests compare the operators with it.

MARKET_TOTALS_SQL = """SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_count,
  count(*) FILTER (WHERE status = 'Completed')::BIGINT AS completed_count,
  CASE WHEN count(*) = 0 THEN 0
       ELSE ((200 * count(*) FILTER (WHERE status = 'Completed') + count(*)) // (2 * count(*))) END::INTEGER AS completion_rate
FROM gigs"""

CLIENT_GIG_COUNTS_SQL = """SELECT u.user_id, count(g.gig_id)::BIGINT AS gig_count
FROM users u LEFT JOIN gigs g ON g.client_id = u.user_id GROUP BY u.user_id"""

PROPOSAL_TOTALS_SQL = """SELECT freelancer_id, count(*)::BIGINT AS bid_count, sum(proposed_price)::DECIMAL(20,2) AS potential_earnings
FROM (SELECT DISTINCT * FROM bids) GROUP BY freelancer_id"""

_RATINGS_CTE = """r AS (SELECT reviewee_id AS user_id,
  ((200 * sum(rating) + count(*)) // (2 * count(*)))::DECIMAL(20,0) / 100 AS avg_rating
  FROM reviews GROUP BY reviewee_id)"""

AVERAGE_RATING_SQL = f"""WITH {_RATINGS_CTE}
SELECT u.user_id, coalesce(r.avg_rating, 0)::DECIMAL(3,2) AS average_rating FROM users u LEFT JOIN r USING (user_id)"""

_COMPLETED_CTE = """c AS (SELECT b.freelancer_id, count(DISTINCT b.gig_id)::BIGINT AS completed_gigs
  FROM bids b JOIN gigs g ON g.gig_id = b.gig_id
  WHERE b.status = 'Accepted' AND g.status = 'Completed' GROUP BY b.freelancer_id)"""

COMPLETED_GIG_COUNTS_SQL = f"WITH {_COMPLETED_CTE} SELECT * FROM c"

_SCORES_CTE = f"""{_RATINGS_CTE}, {_COMPLETED_CTE},
scores AS (SELECT u.user_id, u.name, u.department, coalesce(c.completed_gigs, 0)::BIGINT AS completed_gigs,
  coalesce(r.avg_rating, 0)::DECIMAL(3,2) AS average_rating
  FROM users u LEFT JOIN c ON c.freelancer_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id
  WHERE u.role_flag = 'student')"""

FREELANCER_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT * FROM scores"

TOP_FIVE_FREELANCERS_SQL = f"""WITH {_SCORES_CTE}
SELECT * FROM scores ORDER BY average_rating DESC, completed_gigs DESC, user_id ASC LIMIT 5"""

FIVE_PLACE_LEADERBOARD_SQL = f"""WITH {_SCORES_CTE}
SELECT (row_number() OVER (ORDER BY average_rating DESC, completed_gigs DESC, user_id ASC))::INTEGER AS position,
       user_id, name, completed_gigs, average_rating
FROM scores ORDER BY average_rating DESC, completed_gigs DESC, user_id ASC LIMIT 5"""

DISPUTE_COUNTERS_SQL = """SELECT count(*)::BIGINT AS total_disputes,
  count(*) FILTER (WHERE d.status IS DISTINCT FROM 'Resolved')::BIGINT AS unresolved
FROM disputes d JOIN gigs g ON g.gig_id = d.gig_id JOIN users u ON u.user_id = d.raised_by"""

SKILL_CATALOG_SQL = """SELECT skill_id, skill_name, category FROM skills
ORDER BY lower(category), category, lower(skill_name), skill_name, skill_id"""

_ACCEPTED_CTE = """accepted AS (SELECT gig_id, freelancer_id, proposed_price FROM bids WHERE status = 'Accepted'
  QUALIFY row_number() OVER (PARTITION BY gig_id ORDER BY proposed_price DESC, bid_id) = 1)"""

FREELANCER_EARNINGS_SQL = f"""WITH {_ACCEPTED_CTE}
SELECT freelancer_id, date_trunc('month', completed_at)::DATE AS month, count(DISTINCT gig_id)::BIGINT AS gig_count,
  coalesce(sum(amount) FILTER (payment_status = 'Pending'), 0)::DECIMAL(20,2) AS pending,
  coalesce(sum(amount) FILTER (payment_status = 'Paid'), 0)::DECIMAL(20,2) AS paid,
  coalesce(sum(amount) FILTER (payment_status = 'Refunded'), 0)::DECIMAL(20,2) AS refunded
FROM transactions LEFT JOIN accepted USING (gig_id) GROUP BY ALL"""

SKILL_MARKET_SQL = f"""WITH {_ACCEPTED_CTE}, needed AS (
  SELECT DISTINCT r.skill_id, r.gig_id, g.status, coalesce(a.proposed_price, g.budget)::DOUBLE AS price
  FROM gig_skill_required r JOIN gigs g USING (gig_id) LEFT JOIN accepted a USING (gig_id)),
demand AS (SELECT skill_id, count(*) FILTER (status = 'Open') AS open_gigs, count(*) FILTER (status = 'Completed') AS completed_gigs,
  quantile_cont(price, [0.25, 0.5, 0.75]) FILTER (status = 'Completed') AS p FROM needed GROUP BY skill_id),
supply AS (SELECT skill_id, count(DISTINCT user_id) AS students FROM user_skills JOIN users USING (user_id) WHERE role_flag = 'student' GROUP BY skill_id)
SELECT skill_id, skill_name, coalesce(open_gigs, 0)::BIGINT AS open_gigs, coalesce(students, 0)::BIGINT AS students,
  coalesce(completed_gigs, 0)::BIGINT AS completed_gigs, round(p[1], 4) AS price_low, round(p[2], 4) AS price_median, round(p[3], 4) AS price_high
FROM skills LEFT JOIN demand USING (skill_id) LEFT JOIN supply USING (skill_id)"""
