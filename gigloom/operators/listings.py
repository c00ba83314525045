"""Listing feeds and search: what the browse page, the client's own page and the card export show."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigloom.functions.text import SERVER_TRIM_CHARS, initials, matches_like, sort_names

Tables = Mapping[str, DataFrame]

FEED_COLUMNS = (
    "gig_id", "title", "description", "budget", "deadline", "status", "created_at",
    "client_id", "client_name", "department", "bid_count", "skills",
)


def deadline_text(col: Column) -> Column:
    """A date as English 'MMM dd, yyyy' text, e.g. 'Aug 05, 2026'."""
    return F.date_format(col, "MMM dd, yyyy")


def newest_first(df: DataFrame, time_col: str, id_col: str) -> DataFrame:
    return df.orderBy(F.col(time_col).desc_nulls_last(), F.col(id_col).desc())


def gig_bid_counts(t: Tables) -> DataFrame:
    """Distinct bids per gig, of every status; 0 for a gig with none.

    Counting distinct bid ids is planned as a two-level aggregate, so the
    repeated rows and a heavily bid gig are reduced map-side before any shuffle.
    """
    counts = t["bids"].groupBy("gig_id").agg(F.count_distinct("bid_id").alias("bid_count"))
    return (
        t["gigs"].select("gig_id")
        .join(counts, "gig_id", "left")
        .select("gig_id", F.coalesce("bid_count", F.lit(0)).cast("long").alias("bid_count"))
    )


def _skill_names_per_gig(t: Tables) -> DataFrame:
    """gig_id and its sorted, comma-joined distinct known skill names (gigs with none are absent)."""
    named = t["gig_skill_required"].select("gig_id", "skill_id").join(
        t["skills"].select("skill_id", "skill_name"), "skill_id"
    )
    return named.groupBy("gig_id").agg(
        F.array_join(sort_names(F.collect_set("skill_name")), ", ").alias("skills")
    )


def gig_skill_lists(t: Tables) -> DataFrame:
    """Each gig's required skill names, sorted and joined by ', '; NULL when it has no known skill."""
    return t["gigs"].select("gig_id").join(_skill_names_per_gig(t), "gig_id", "left")


def _bid_totals(t: Tables) -> DataFrame:
    return t["bids"].groupBy("gig_id").agg(F.count_distinct("bid_id").alias("bid_count"))


def _with_counts_and_skills(gigs: DataFrame, t: Tables) -> DataFrame:
    return (
        gigs.join(_bid_totals(t), "gig_id", "left")
        .join(_skill_names_per_gig(t), "gig_id", "left")
        .withColumn("bid_count", F.coalesce("bid_count", F.lit(0)).cast("long"))
    )


def gigs_by_status(t: Tables, status: str = "Open") -> DataFrame:
    """Gigs whose status equals ``status`` exactly; 'All' or '' returns every gig."""
    gigs = t["gigs"]
    if status in ("All", ""):
        return gigs
    return gigs.where(F.col("status") == F.lit(status))


def gigs_by_skill(t: Tables, skill_id: int = 0) -> DataFrame:
    """Gigs needing ``skill_id`` (0 keeps all), each with its whole skill list."""
    gigs = t["gigs"].select("gig_id", "title", "status")
    if skill_id != 0:
        needed = t["gig_skill_required"].where(F.col("skill_id") == F.lit(skill_id)).select("gig_id")
        gigs = gigs.join(needed, "gig_id", "left_semi")
    return gigs.join(_skill_names_per_gig(t), "gig_id", "left").select("gig_id", "title", "status", "skills")


def _clients(t: Tables) -> DataFrame:
    return t["users"].select(
        F.col("user_id").alias("client_id"), F.col("name").alias("client_name"), "department"
    )


def _search_condition(text: str) -> Column | None:
    term = text.strip(SERVER_TRIM_CHARS)
    if term == "":
        return None
    pattern = "%" + term.lower() + "%"
    return (
        matches_like(F.lower("title"), pattern)
        | matches_like(F.lower("description"), pattern)
        | matches_like(F.lower("client_name"), pattern)
        | matches_like(F.lower("department"), pattern)
    )


def search_gigs(t: Tables, text: str = "") -> DataFrame:
    """Server-side search: trimmed, lower-cased LIKE '%text%' on title, description, client name or department.

    ``%`` and ``_`` in the text stay wildcards and there is no escape character.
    """
    joined = t["gigs"].select("gig_id", "title", "description", "client_id").join(_clients(t), "client_id")
    cond = _search_condition(text)
    if cond is not None:
        joined = joined.where(cond)
    return joined.select("gig_id", "title", "client_id", "client_name", "department")


def gig_feed(t: Tables, status: str = "Open", skill_id: int = 0, text: str = "") -> DataFrame:
    """The listing feed: status, skill and text filters, with client, bid count and skill list, newest first.

    Filters run before the aggregates are joined: the status predicate reaches
    the Parquet scan, the skill filter is a semi-join and the text filter
    follows the client join it needs.
    """
    gigs = gigs_by_status(t, status).select(
        "gig_id", "title", "description", "budget", "deadline", "status", "created_at", "client_id"
    )
    if skill_id != 0:
        needed = t["gig_skill_required"].where(F.col("skill_id") == F.lit(skill_id)).select("gig_id")
        gigs = gigs.join(needed, "gig_id", "left_semi")
    joined = gigs.join(_clients(t), "client_id")
    cond = _search_condition(text)
    if cond is not None:
        joined = joined.where(cond)
    feed = _with_counts_and_skills(joined, t).withColumn("deadline", deadline_text(F.col("deadline")))
    return newest_first(feed.select(*FEED_COLUMNS), "created_at", "gig_id")


def full_feed(t: Tables) -> DataFrame:
    """The feed with no filter: every gig whose client exists, unordered."""
    gigs = t["gigs"].select(
        "gig_id", "title", "description", "budget", "deadline", "status", "created_at", "client_id"
    )
    joined = gigs.join(_clients(t), "client_id")
    feed = _with_counts_and_skills(joined, t).withColumn("deadline", deadline_text(F.col("deadline")))
    return feed.select(*FEED_COLUMNS)


def _literal_search(q: str) -> Column | None:
    term = q.strip().lower()
    if term == "":
        return None
    lit = F.lit(term)
    return (
        F.lower("title").contains(lit)
        | F.lower("description").contains(lit)
        | F.lower(F.coalesce("skills", F.lit(""))).contains(lit)
        | F.lower("client_name").contains(lit)
        | F.lower("department").contains(lit)
    )


def search_feed(t: Tables, q: str = "", feed: DataFrame | None = None) -> DataFrame:
    """Browser-side search: literal, case-insensitive substring on five feed fields."""
    feed = full_feed(t) if feed is None else feed
    cond = _literal_search(q)
    out = feed if cond is None else feed.where(cond)
    return out.select("gig_id", "title", "skills")


def skill_name_of(t: Tables, skill_id: int) -> str | None:
    """Look up one skill's name by id (a single-row read); None when absent."""
    if skill_id <= 0:
        return None
    rows = t["skills"].where(F.col("skill_id") == F.lit(skill_id)).select("skill_name").collect()
    names = sorted(r["skill_name"] for r in rows if r["skill_name"] is not None)
    return names[0] if names else None


def _skill_name_condition(name: str | None) -> Column | None:
    if name is None:
        return None
    return F.lower(F.coalesce("skills", F.lit(""))).contains(F.lower(F.lit(name)))


def feed_by_skill_name(t: Tables, skill_id: int = 0, feed: DataFrame | None = None) -> DataFrame:
    """Feed rows whose skill text contains the chosen skill's name; an unknown id keeps all."""
    feed = full_feed(t) if feed is None else feed
    cond = _skill_name_condition(skill_name_of(t, skill_id))
    out = feed if cond is None else feed.where(cond)
    return out.select("gig_id", "title", "skills")


def browse_feed(t: Tables, status: str = "All", skill_id: int = 0, q: str = "") -> DataFrame:
    """What the browse page shows: exact status AND skill-name match AND literal search, in one filter."""
    feed = full_feed(t)
    conds = []
    if status != "All":
        conds.append(F.col("status") == F.lit(status))
    name_cond = _skill_name_condition(skill_name_of(t, skill_id))
    if name_cond is not None:
        conds.append(name_cond)
    text_cond = _literal_search(q)
    if text_cond is not None:
        conds.append(text_cond)
    for c in conds:
        feed = feed.where(c)
    return feed.select("gig_id", "title", "status", "skills", "bid_count")


def _remove_first(text: Column, needle: str) -> Column:
    """``text`` with the first occurrence of ``needle`` cut out."""
    pos = F.instr(text, needle)
    return F.when(
        pos > 0,
        F.concat(F.substring(text, F.lit(1), pos - 1), F.substring(text, pos + F.lit(len(needle)), F.lit(1 << 30))),
    ).otherwise(text)


def gig_cards(t: Tables, year: int = 2026, feed: DataFrame | None = None) -> DataFrame:
    """Listing-card fields of every feed row: tags, status slug, initials, labels and colour bucket."""
    feed = full_feed(t) if feed is None else feed
    status = F.lower("status")
    space = F.instr(status, " ")
    slug = F.when(space > 0, F.overlay(status, F.lit("-"), space, F.lit(1))).otherwise(status)
    count = F.col("bid_count")
    return feed.select(
        "gig_id",
        F.when(F.col("skills").isNull(), F.array(F.lit("General")))
        .otherwise(F.slice(F.split("skills", ", "), 1, 3)).alias("tags"),
        slug.alias("status_slug"),
        initials(F.col("client_name")).alias("client_initials"),
        F.concat(F.lit("$"), F.col("budget").cast("string")).alias("price_label"),
        _remove_first(F.col("deadline"), f", {year}").alias("due_label"),
        F.concat(count.cast("string"), F.lit(" proposal"), F.when(count == 1, F.lit("")).otherwise(F.lit("s"))).alias("proposal_label"),
        F.when(F.col("gig_id") % 3 == 0, F.lit("mint"))
        .when(F.col("gig_id") % 2 == 0, F.lit("blue"))
        .otherwise(F.lit("coral")).alias("colour"),
    )


def catalog_order(df: DataFrame) -> list[Column]:
    """Sort keys of the skill catalog: category, then name, lower-cased text before exact text, then id."""
    return [
        F.lower("category"), F.col("category"), F.lower("skill_name"), F.col("skill_name"), F.col("skill_id"),
    ]


def resolve_tags(t: Tables, year: int = 2026) -> DataFrame:
    """Each distinct card tag mapped to the first catalog skill of the same lower-cased name; else a search term."""
    tags = gig_cards(t, year).select(F.explode("tags").alias("tag")).distinct()
    skills = t["skills"]
    order_key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(catalog_order(skills))])
    first = skills.groupBy(F.lower("skill_name").alias("name_key")).agg(
        F.min_by("skill_id", order_key).alias("skill_id")
    )
    out = tags.join(first, F.lower(tags["tag"]) == first["name_key"], "left")
    return out.select(
        "tag", "skill_id", F.when(F.col("skill_id").isNull(), F.col("tag")).alias("search_term")
    )


def client_gigs(t: Tables, user_id: int | None = None) -> DataFrame:
    """A client's gigs in every status with bid count and skill list, newest first; all clients when no id."""
    gigs = t["gigs"]
    if user_id is not None:
        gigs = gigs.where(F.col("client_id") == F.lit(user_id))
    gigs = gigs.select("gig_id", "client_id", "title", "description", "budget", "deadline", "status", "created_at")
    out = _with_counts_and_skills(gigs, t).withColumn("deadline", deadline_text(F.col("deadline")))
    cols = ("gig_id", "client_id", "title", "description", "budget", "deadline", "status", "created_at", "bid_count", "skills")
    return newest_first(out.select(*cols), "created_at", "gig_id")


# Reference SQL (DuckDB dialect) stating the default-parameter results above
# over views named after the tables; tests compare the operators with it.

_BID_COUNTS_CTE = "bc AS (SELECT gig_id, count(DISTINCT bid_id) AS n FROM bids GROUP BY gig_id)"
_SKILL_LISTS_CTE = (
    "sk AS (SELECT gig_id, string_agg(skill_name, ', ' ORDER BY lower(skill_name), skill_name) AS skills "
    "FROM (SELECT DISTINCT r.gig_id, s.skill_name FROM gig_skill_required r JOIN skills s USING (skill_id)) "
    "GROUP BY gig_id)"
)
_FEED_CTE = f"""{_BID_COUNTS_CTE}, {_SKILL_LISTS_CTE},
feed AS (
  SELECT g.gig_id, g.title, g.description, g.budget, strftime(g.deadline, '%b %d, %Y') AS deadline,
         g.status, g.created_at, g.client_id, u.name AS client_name, u.department,
         coalesce(bc.n, 0)::BIGINT AS bid_count, sk.skills
  FROM gigs g JOIN users u ON u.user_id = g.client_id
  LEFT JOIN bc USING (gig_id) LEFT JOIN sk USING (gig_id))"""

OPEN_GIG_FEED_SQL = f"""WITH {_FEED_CTE}
SELECT * FROM feed WHERE status = 'Open' ORDER BY created_at DESC NULLS LAST, gig_id DESC"""

GIG_BID_COUNTS_SQL = f"""WITH {_BID_COUNTS_CTE}
SELECT g.gig_id, coalesce(bc.n, 0)::BIGINT AS bid_count FROM gigs g LEFT JOIN bc USING (gig_id)"""

GIG_SKILL_LISTS_SQL = f"""WITH {_SKILL_LISTS_CTE}
SELECT g.gig_id, sk.skills FROM gigs g LEFT JOIN sk USING (gig_id)"""

OPEN_GIGS_SQL = "SELECT * FROM gigs WHERE status = 'Open'"

ALL_GIGS_WITH_CLIENT_SQL = """SELECT g.gig_id, g.title, g.client_id, u.name AS client_name, u.department
FROM gigs g JOIN users u ON u.user_id = g.client_id"""

ALL_GIGS_WITH_SKILLS_SQL = f"""WITH {_SKILL_LISTS_CTE}
SELECT g.gig_id, g.title, g.status, sk.skills FROM gigs g LEFT JOIN sk USING (gig_id)"""

FULL_FEED_TITLES_SQL = f"""WITH {_FEED_CTE} SELECT gig_id, title, skills FROM feed"""

FULL_BROWSE_FEED_SQL = f"""WITH {_FEED_CTE} SELECT gig_id, title, status, skills, bid_count FROM feed"""

GIG_CARDS_SQL = f"""WITH {_FEED_CTE}
SELECT gig_id,
  CASE WHEN skills IS NULL THEN ['General'] ELSE string_split(skills, ', ')[1:3] END AS tags,
  CASE WHEN position(' ' IN lower(status)) > 0
       THEN substr(lower(status), 1, position(' ' IN lower(status)) - 1) || '-' || substr(lower(status), position(' ' IN lower(status)) + 1)
       ELSE lower(status) END AS status_slug,
  array_to_string(list_transform(string_split(client_name, ' '), lambda p: substr(p, 1, 1)), '') AS client_initials,
  '$' || CAST(budget AS VARCHAR) AS price_label,
  CASE WHEN position(', 2026' IN deadline) > 0
       THEN substr(deadline, 1, position(', 2026' IN deadline) - 1) || substr(deadline, position(', 2026' IN deadline) + 6)
       ELSE deadline END AS due_label,
  CAST(bid_count AS VARCHAR) || ' proposal' || CASE WHEN bid_count = 1 THEN '' ELSE 's' END AS proposal_label,
  CASE WHEN gig_id % 3 = 0 THEN 'mint' WHEN gig_id % 2 = 0 THEN 'blue' ELSE 'coral' END AS colour
FROM feed"""

ALL_CLIENT_GIGS_SQL = f"""WITH {_BID_COUNTS_CTE}, {_SKILL_LISTS_CTE}
SELECT g.gig_id, g.client_id, g.title, g.description, g.budget, strftime(g.deadline, '%b %d, %Y') AS deadline,
       g.status, g.created_at, coalesce(bc.n, 0)::BIGINT AS bid_count, sk.skills
FROM gigs g LEFT JOIN bc USING (gig_id) LEFT JOIN sk USING (gig_id)
ORDER BY g.created_at DESC NULLS LAST, g.gig_id DESC"""
