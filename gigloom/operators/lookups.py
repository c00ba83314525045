"""Account lookups, detail joins and per-viewer worklists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import kind, text
from gigloom.functions.text import initials
from gigloom.schemas import RATING_AVG

Tables = Mapping[str, DataFrame]

PUBLIC_USER_COLUMNS = ("user_id", "name", "email", "department", "batch", "role_flag", "avatar_color")


def distinct_commands(t: Tables) -> DataFrame:
    """The request log with each repeated delivery (same seq, identical row) kept once.

    Repeats are identical rows, so a plain ``distinct`` (a hash aggregate on the
    row) removes them without a sort.
    """
    return t["commands"].distinct()


def decoded_commands(t: Tables, actions: tuple[str, ...] | list[str], fields) -> DataFrame:
    """Requests of the given actions with their body fields decoded, each repeated delivery once.

    The body is decoded row by row first and the narrow decoded rows are then
    de-duplicated, so the JSON text is parsed once per row, in the scan's
    tasks, and the long body never takes part in the de-duplicating shuffle.
    """
    from gigloom.functions.body import decode_body

    rows = t["commands"].where(F.col("action").isin(*actions))
    if "commands" in t.single:
        return decode_body(rows, fields).drop("body")
    # By seq alone: a filter on decoded fields would otherwise move below and parse the body again.
    return decode_body(rows, fields).drop("body").dropDuplicates(["seq"])


def distinct_bids(t: Tables) -> DataFrame:
    """Bids with each repeated delivery (same bid_id, identical row) kept once."""
    return t["bids"].distinct()


def user_directory(t: Tables) -> DataFrame:
    """Every account's public fields by id; the password hash is never read."""
    return t["users"].select(*PUBLIC_USER_COLUMNS).orderBy("user_id")


def users_by_id(t: Tables) -> DataFrame:
    """Public fields of every account that appears as a requester in the log."""
    ids = t["commands"].where(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("user_id")).distinct()
    return t["users"].select(*PUBLIC_USER_COLUMNS).join(ids, "user_id", "left_semi")


def users_by_email(t: Tables) -> DataFrame:
    """Registration emails matched to existing accounts by lower-cased address (no trimming)."""
    regs = decoded_commands(t, ["register"], ["email"])
    regs = regs.where(kind("email") == "string").select("seq", text("email").alias("email"))
    users = t["users"].select("user_id", F.lower("email").alias("email_key"))
    return regs.join(users, F.lower(regs["email"]) == users["email_key"]).select("seq", "email", "user_id")


def user_skill_labels(t: Tables, limit: int = 3) -> DataFrame:
    """Per user, the first ``limit`` of their distinct known skills in catalog order, joined by ' · '."""
    skills = t["skills"].select("skill_id", "skill_name", "category")
    own = t["user_skills"].select("user_id", "skill_id").join(skills, "skill_id")
    key = F.struct(
        F.lower("category").alias("k0"), F.col("category").alias("k1"),
        F.lower("skill_name").alias("k2"), F.col("skill_name").alias("k3"), F.col("skill_id").alias("k4"),
    )
    grouped = own.groupBy("user_id").agg(F.array_sort(F.collect_set(key)).alias("ordered"))
    return grouped.select(
        "user_id", F.array_join(F.transform(F.slice("ordered", 1, limit), lambda s: s["k3"]), " · ").alias("skills_label")
    )


def user_profiles(t: Tables) -> DataFrame:
    """Profile export: initials, role label, batch, up to three own skills and the true average rating."""
    from gigloom.operators.metrics import rating_stats

    users = t["users"].select("user_id", "name", "role_flag", "batch")
    joined = users.join(user_skill_labels(t), "user_id", "left").join(rating_stats(t), "user_id", "left")
    ini = initials(F.col("name"))
    return joined.select(
        "user_id",
        ini.alias("initials"),
        F.substring(ini, 1, 2).alias("short_initials"),
        F.upper("role_flag").alias("role_label"),
        "batch",
        F.coalesce("skills_label", F.lit("")).alias("skills_label"),
        F.coalesce("average_rating", F.lit(0).cast(RATING_AVG)).alias("reputation"),
    )


def gig_participants(t: Tables) -> DataFrame:
    """Who may change each gig's status: its client and every freelancer with an Accepted bid on it."""
    gigs = t["gigs"].select("gig_id", "client_id")
    clients = gigs.select("gig_id", F.col("client_id").alias("user_id"))
    winners = (
        t["bids"].where(F.col("status") == "Accepted")
        .select("gig_id", F.col("freelancer_id").alias("user_id"))
        .join(gigs.select("gig_id"), "gig_id", "left_semi")
    )
    return clients.unionByName(winners).distinct()


def available_actions(t: Tables) -> DataFrame:
    """For each (viewer, gig) pair of owners and bidders, which actions the page offers now."""
    gigs = t["gigs"].select("gig_id", "client_id", "status")
    bids = t["bids"].select("gig_id", "freelancer_id", "status")
    pending = bids.groupBy("gig_id").agg(F.bool_or(F.col("status") == "Pending").alias("has_pending"))
    viewers = (
        gigs.select(F.col("client_id").alias("user_id"), "gig_id")
        .unionByName(
            bids.join(gigs.select("gig_id"), "gig_id", "left_semi").select(F.col("freelancer_id").alias("user_id"), "gig_id")
        )
        .distinct()
    )
    v = viewers.join(gigs, "gig_id").join(pending, "gig_id", "left")
    owner = F.col("user_id") == F.col("client_id")
    status = F.col("status")
    no = F.lit(False)
    return v.select(
        "user_id", "gig_id",
        owner.alias("can_edit"),
        owner.alias("can_delete"),
        (owner & (status == "In Progress")).alias("can_complete"),
        (owner & (status == "Completed")).alias("can_review"),
        (owner & ~status.isin("Completed", "Disputed")).alias("can_dispute"),
        (owner & F.coalesce("has_pending", no)).alias("can_accept"),
        (~owner & (status == "Open")).alias("can_bid"),
    )


def gig_detail(t: Tables, gig_id: int | None = None) -> DataFrame:
    """Gigs with all columns plus the client's name, department and batch (gigs without a client are left out)."""
    gigs = t["gigs"]
    if gig_id is not None:
        gigs = gigs.where(F.col("gig_id") == F.lit(gig_id))
    users = t["users"].select(
        F.col("user_id").alias("client_id"), F.col("name").alias("client_name"), "department", "batch"
    )
    return gigs.join(users, "client_id").select(*gigs.columns, "client_name", "department", "batch")


def gig_bids(t: Tables, gig_id: int | None = None) -> DataFrame:
    """Bids with the freelancer's name, department and colour, newest first."""
    bids = distinct_bids(t)
    if gig_id is not None:
        bids = bids.where(F.col("gig_id") == F.lit(gig_id))
    users = t["users"].select(
        F.col("user_id").alias("freelancer_id"), F.col("name").alias("freelancer_name"), "department", "avatar_color"
    )
    out = bids.join(users, "freelancer_id").select(*bids.columns, "freelancer_name", "department", "avatar_color")
    return out.orderBy(F.col("submitted_at").desc_nulls_last(), F.col("bid_id").desc())


def gig_reviews(t: Tables, gig_id: int | None = None) -> DataFrame:
    """Reviews with the reviewer's name."""
    reviews = t["reviews"]
    if gig_id is not None:
        reviews = reviews.where(F.col("gig_id") == F.lit(gig_id))
    users = t["users"].select(F.col("user_id").alias("reviewer_id"), F.col("name").alias("reviewer_name"))
    return reviews.join(users, "reviewer_id").select(*reviews.columns, "reviewer_name")


def freelancer_bids(t: Tables, user_id: int | None = None) -> DataFrame:
    """Each freelancer's proposals with gig and client details, newest first."""
    bids = distinct_bids(t)
    if user_id is not None:
        bids = bids.where(F.col("freelancer_id") == F.lit(user_id))
    gigs = t["gigs"].select(
        "gig_id", "client_id", F.col("title").alias("gig_title"), F.col("budget").alias("gig_budget"),
        F.col("status").alias("gig_status"), "deadline",
    )
    clients = t["users"].select(
        F.col("user_id").alias("client_id"), F.col("name").alias("client_name"),
        F.col("department").alias("client_department"),
    )
    out = bids.withColumnRenamed("status", "bid_status").join(gigs, "gig_id").join(clients, "client_id")
    cols = (
        "freelancer_id", "bid_id", "gig_id", "proposed_price", "message", "bid_status", "submitted_at",
        "gig_title", "gig_budget", "gig_status", "deadline", "client_name", "client_department",
    )
    return out.select(*cols).orderBy(F.col("submitted_at").desc_nulls_last(), F.col("bid_id").desc())


def dispute_queue(t: Tables) -> DataFrame:
    """Disputes of every status with the gig title and the raiser's name, newest first."""
    disputes = t["disputes"]
    gigs = t["gigs"].select("gig_id", "title")
    raisers = t["users"].select(F.col("user_id").alias("raised_by"), F.col("name").alias("raised_by_name"))
    out = disputes.join(gigs, "gig_id").join(raisers, "raised_by").select(*disputes.columns, "title", "raised_by_name")
    return out.orderBy(F.col("created_at").desc_nulls_last(), F.col("dispute_id").desc())


# Reference SQL (DuckDB dialect) stating the default-parameter results above
# over views named after the tables; tests compare the operators with it.

USER_DIRECTORY_SQL = """SELECT user_id, name, email, department, batch, role_flag, avatar_color FROM users ORDER BY user_id"""

REQUESTER_ACCOUNTS_SQL = """SELECT user_id, name, email, department, batch, role_flag, avatar_color FROM users
WHERE user_id IN (SELECT actor_id FROM commands WHERE actor_id IS NOT NULL)"""

REGISTRATION_EMAIL_MATCHES_SQL = """WITH r AS (
  SELECT DISTINCT seq, json_extract_string(body, '$.email') AS email FROM commands
  WHERE action = 'register' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.email') = 'VARCHAR')
SELECT r.seq, r.email, u.user_id FROM r JOIN users u ON lower(u.email) = lower(r.email)"""

GIG_PARTICIPANTS_SQL = """SELECT DISTINCT gig_id, client_id AS user_id FROM gigs
UNION
SELECT DISTINCT b.gig_id, b.freelancer_id FROM bids b JOIN gigs g ON g.gig_id = b.gig_id WHERE b.status = 'Accepted'"""

AVAILABLE_ACTIONS_SQL = """WITH v AS (
  SELECT client_id AS user_id, gig_id FROM gigs
  UNION SELECT b.freelancer_id, b.gig_id FROM bids b JOIN gigs g ON g.gig_id = b.gig_id),
p AS (SELECT gig_id, bool_or(status = 'Pending') AS has_pending FROM bids GROUP BY gig_id)
SELECT v.user_id, v.gig_id,
  v.user_id = g.client_id AS can_edit,
  v.user_id = g.client_id AS can_delete,
  v.user_id = g.client_id AND g.status = 'In Progress' AS can_complete,
  v.user_id = g.client_id AND g.status = 'Completed' AS can_review,
  v.user_id = g.client_id AND g.status NOT IN ('Completed', 'Disputed') AS can_dispute,
  v.user_id = g.client_id AND coalesce(p.has_pending, false) AS can_accept,
  v.user_id <> g.client_id AND g.status = 'Open' AS can_bid
FROM v JOIN gigs g USING (gig_id) LEFT JOIN p USING (gig_id)"""

GIG_DETAIL_SQL = """SELECT g.*, u.name AS client_name, u.department, u.batch FROM gigs g JOIN users u ON u.user_id = g.client_id"""

GIG_BIDS_SQL = """SELECT b.*, u.name AS freelancer_name, u.department, u.avatar_color
FROM (SELECT DISTINCT * FROM bids) b JOIN users u ON u.user_id = b.freelancer_id
ORDER BY b.submitted_at DESC NULLS LAST, b.bid_id DESC"""

GIG_REVIEWS_SQL = """SELECT r.*, u.name AS reviewer_name FROM reviews r JOIN users u ON u.user_id = r.reviewer_id"""

FREELANCER_BIDS_SQL = """SELECT b.freelancer_id, b.bid_id, b.gig_id, b.proposed_price, b.message, b.status AS bid_status,
  b.submitted_at, g.title AS gig_title, g.budget AS gig_budget, g.status AS gig_status, g.deadline,
  u.name AS client_name, u.department AS client_department
FROM (SELECT DISTINCT * FROM bids) b JOIN gigs g ON g.gig_id = b.gig_id JOIN users u ON u.user_id = g.client_id
ORDER BY b.submitted_at DESC NULLS LAST, b.bid_id DESC"""

DISPUTE_QUEUE_SQL = """SELECT d.*, g.title, u.name AS raised_by_name
FROM disputes d JOIN gigs g ON g.gig_id = d.gig_id JOIN users u ON u.user_id = d.raised_by
ORDER BY d.created_at DESC NULLS LAST, d.dispute_id DESC"""

USER_PROFILES_SQL = """WITH own AS (
  SELECT DISTINCT us.user_id, s.skill_id, s.skill_name, s.category FROM user_skills us JOIN skills s USING (skill_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
  ORDER BY lower(category), category, lower(skill_name), skill_name, skill_id) AS rn FROM own),
lab AS (SELECT user_id, string_agg(skill_name, ' · ' ORDER BY rn) AS skills_label FROM ranked WHERE rn <= 3 GROUP BY user_id),
r AS (SELECT reviewee_id AS user_id, ((200 * sum(rating) + count(*)) // (2 * count(*)))::DECIMAL(20,0) / 100 AS avg_rating
  FROM reviews GROUP BY reviewee_id),
ini AS (SELECT user_id, array_to_string(list_transform(string_split(name, ' '), lambda p: substr(p, 1, 1)), '') AS initials FROM users)
SELECT u.user_id, ini.initials, substr(ini.initials, 1, 2) AS short_initials, upper(u.role_flag) AS role_label, u.batch,
  coalesce(lab.skills_label, '') AS skills_label, coalesce(r.avg_rating, 0)::DECIMAL(3,2) AS reputation
FROM users u JOIN ini USING (user_id) LEFT JOIN lab USING (user_id) LEFT JOIN r USING (user_id)"""
