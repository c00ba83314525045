"""Turning request text into typed values: deadlines, gig rows, ownership checks and new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import kind, money_of, text, whole
from gigloom.functions.dates import parse_deadline
from gigloom.functions.ordering import rank_by
from gigloom.operators.lookups import decoded_commands, distinct_bids, gig_participants
from gigloom.session import checkpointed
from gigloom.sources.tables import Tables


def normalize_deadlines(t: Tables) -> DataFrame:
    """Deadline texts of gig create and edit requests read as dates; unreadable ones are invalid."""
    cmds = decoded_commands(t, ["create_gig", "edit_gig"], ["deadline"])
    cmds = cmds.where(F.col("is_object") & (kind("deadline") == "string"))
    d = parse_deadline(text("deadline"))
    return cmds.select(
        "seq", text("deadline").alias("deadline_text"), d.alias("deadline"), d.isNotNull().alias("valid")
    )


def _present(field: str):
    return ~kind(field).isin("absent", "null")


def conform_rows(t: Tables) -> DataFrame:
    """Gig creation requests as typed gigs rows with defaults, naming the first field that failed to convert."""
    cmds = decoded_commands(t, ["create_gig"], ["new_id", "title", "description", "budget", "deadline"]).where("is_object")
    new_id = whole("new_id")
    budget = money_of("budget")
    deadline = F.when(kind("deadline") == "string", parse_deadline(text("deadline")))
    error = (
        F.when(_present("budget") & budget.isNull(), F.lit("budget"))
        .when(_present("deadline") & deadline.isNull(), F.lit("deadline"))
    )
    return cmds.select(
        "seq",
        F.when(new_id > 0, new_id).alias("gig_id"),
        F.col("actor_id").alias("client_id"),
        text("title").alias("title"),
        text("description").alias("description"),
        budget.alias("budget"),
        deadline.alias("deadline"),
        F.lit("Open").alias("status"),
        F.col("ts").alias("created_at"),
        error.alias("conform_error"),
    )


def _is_admin(users: DataFrame) -> DataFrame:
    return users.where(F.col("role_flag") == "admin").select(F.col("user_id").alias("actor_id")).distinct().withColumn("is_admin", F.lit(True))


def authorize_commands(t: Tables) -> DataFrame:
    """Allowed or not, for each ownership-checked request, judged against the stored tables."""
    actions = ("edit_gig", "delete_gig", "delete_bid", "accept_bid", "update_status")
    cmds = decoded_commands(t, actions, ["gig_id", "bid_id"]).where("is_object")
    cmds = cmds.select("seq", "action", "actor_id", whole("gig_id").alias("target_gig"), whole("bid_id").alias("target_bid"))
    gigs = t["gigs"].select(F.col("gig_id").alias("target_gig"), F.col("client_id").alias("gig_client"))
    bids = distinct_bids(t).select(
        F.col("bid_id").alias("target_bid"), F.col("freelancer_id").alias("bid_freelancer"), F.col("gig_id").alias("bid_gig")
    )
    bid_clients = t["gigs"].select(F.col("gig_id").alias("bid_gig"), F.col("client_id").alias("bid_gig_client"))
    users = t["users"].select(F.col("user_id").alias("actor_id")).distinct().withColumn("actor_known", F.lit(True))
    parts = gig_participants(t).select(
        F.col("gig_id").alias("target_gig"), F.col("user_id").alias("actor_id")
    ).withColumn("participant", F.lit(True))
    j = (
        cmds.join(users, "actor_id", "left")
        .join(_is_admin(t["users"]), "actor_id", "left")
        .join(gigs, "target_gig", "left")
        .join(bids, "target_bid", "left")
        .join(bid_clients, "bid_gig", "left")
        .join(parts, ["target_gig", "actor_id"], "left")
    )
    actor = F.col("actor_id")
    admin = F.coalesce("is_admin", F.lit(False))
    known = F.coalesce("actor_known", F.lit(False))
    gig_rule = F.col("gig_client").isNotNull() & ((actor == F.col("gig_client")) | admin)
    allowed = (
        F.when(F.col("action").isin("edit_gig", "delete_gig"), gig_rule)
        .when(F.col("action") == "delete_bid", F.col("bid_freelancer").isNotNull() & ((actor == F.col("bid_freelancer")) | admin))
        .when(F.col("action") == "accept_bid", F.col("bid_gig_client").isNotNull() & (actor == F.col("bid_gig_client")))
        .when(F.col("action") == "update_status", F.coalesce("participant", F.lit(False)))
    )
    return j.select("seq", "action", F.coalesce(known & allowed, F.lit(False)).alias("allowed"))


def _positive_new_id(df: DataFrame) -> DataFrame:
    n = whole("new_id")
    return df.withColumn("new_id_value", F.when(n > 0, n))


def _creations(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Gig creation requests with the id that each asks for, and one row with the highest gig id known (``m``)."""
    creates = checkpointed(_positive_new_id(
        decoded_commands(t, ["create_gig"], ["new_id"]).where("is_object")
    ).select("seq", "new_id_value"))
    known = (
        t["gigs"].select(F.col("gig_id").alias("id"))
        .unionByName(creates.select(F.col("new_id_value").alias("id")))
        .agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(t.issued.get("gigs", 0))).alias("m"))
    )
    return creates, known


def assign_ids(t: Tables) -> DataFrame:
    """Ids for gig creation requests that carry none: above every issued id, increasing with seq, dense.

    The ceiling is a scalar aggregate; the numbering is ``rank_by``, which does
    not depend on partitioning.
    """
    creates, ceiling = _creations(t)
    ranked = rank_by(creates.where(F.col("new_id_value").isNull()).select("seq"), "seq", "rank")
    return ranked.select("seq", (ceiling.scalar() + F.col("rank")).alias("gig_id"))


def last_gig_id(t: Tables) -> int:
    """The highest gig id that is given out once the creation requests of ``t`` are applied."""
    creates, ceiling = _creations(t)
    return ceiling.first()["m"] + creates.where(F.col("new_id_value").isNull()).count()
