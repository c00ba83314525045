"""Bulk application of request-log commands, one action at a time.

Each job takes the commands of one action and must give the same result as
applying them one by one in ``seq`` order to the stored tables, where a
rejected command changes nothing.  The order-dependent parts reduce to a few
set operations:

* checks against the stored tables are plain joins;
* "first valid request per key wins" is ``first_per_key`` (a partial
  ``min`` aggregate met on (key, seq));
* "last applied change per row wins" is ``max_by(struct, seq)``;
* a status that depends on the previous status of the same gig uses
  ``previous_in_group``, a lag that stays parallel on a hot gig;
* new ids are the largest stored id plus ``rank_by`` over the action's
  commands.

Every job returns ``(outcomes, changed_tables)``; ``outcomes`` has one row
per command (or per changed row where stated) and ``changed_tables`` maps
table names to their new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import (
    first_missing,
    kind,
    money_of,
    positive_skill_ids,
    skills_valid,
    text,
    whole,
)
from gigloom.functions.dates import parse_deadline
from gigloom.functions.ordering import first_per_key, previous_in_group, rank_by, running_max_before
from gigloom.operators.conform import assign_ids
from gigloom.operators.lookups import decoded_commands, distinct_bids, gig_participants
from gigloom.operators.quality import is_well_formed_email
from gigloom.schemas import AVATAR_COLOURS, MONEY, REQUIRED_FIELDS, SCHEMAS, SETTABLE_STATUSES
from gigloom.session import checkpointed
from gigloom.sources.tables import Tables

Result = tuple[DataFrame, dict[str, DataFrame]]


# ---------------------------------------------------------------- shared steps

def staged(t: Tables, action: str, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Distinct commands of one action with decoded body fields and the actor's standing."""
    fields = tuple(dict.fromkeys(REQUIRED_FIELDS[action] + extra_fields))
    cmds = decoded_commands(t, [action], fields)
    actors = t["users"].select(
        F.col("user_id").alias("actor_id"),
        F.lit(True).alias("actor_known"),
        (F.col("role_flag") == "admin").alias("actor_admin"),
    )
    out = cmds.join(actors, "actor_id", "left")
    if "user_since" in t.keys():
        # Accounts registered by the same log exist only for commands after their registration.
        since = t["user_since"].select(F.col("user_id").alias("actor_id"), F.col("since_seq"))
        out = out.join(since, "actor_id", "left").withColumn(
            "actor_known", F.col("actor_known") & ~F.coalesce(F.col("since_seq") >= F.col("seq"), F.lit(False))
        ).drop("since_seq")
    return out.withColumns({
        "actor_known": F.coalesce("actor_known", F.lit(False)),
        "actor_admin": F.coalesce("actor_admin", F.lit(False)),
    })


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The first reason whose condition holds, else NULL."""
    out = None
    for reason, cond in checks:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out


def base_reasons(action: str, check_actor: bool = True) -> list[tuple[str, Column]]:
    checks = [("malformed", ~F.col("is_object"))]
    if check_actor:
        checks.append(("unknown_actor", ~F.col("actor_known")))
    checks.append(("missing_field", first_missing(REQUIRED_FIELDS[action]).isNotNull()))
    return checks


def outcome_of(reason_col: str = "reason") -> Column:
    return F.coalesce(F.col(reason_col), F.lit("applied")).alias("outcome")


def _last_id(t: Tables, table: str, col: str) -> Column:
    """The highest id given out so far, as a scalar."""
    if table in t.issued:
        return F.lit(t.issued[table])
    return t[table].agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).scalar()


def reserve_ids(t: Tables, action: str, cmds: DataFrame, table: str, id_col: str, out_col: str) -> DataFrame:
    """Each command reserves (last id given out + its rank by seq), applied or not.

    The ranking reads only the distinct seqs of the action straight from the
    log, so it does not recompute the checks that produced ``cmds``.
    """
    seqs = t["commands"].where(F.col("action") == action).select("seq")
    if "commands" not in t.single:
        seqs = seqs.distinct()
    ranked = rank_by(seqs, "seq", "__rank")
    ids = ranked.select("seq", (_last_id(t, table, id_col) + F.col("__rank")).alias(out_col))
    return cmds.join(ids, "seq")


def _stamp(df: DataFrame, flag: str, reason_col: str, reason: str) -> DataFrame:
    """Turn candidates that lost a per-key race into ``reason``."""
    return df.withColumn(
        reason_col, F.when(F.col(reason_col).isNull() & ~F.col(flag), F.lit(reason)).otherwise(F.col(reason_col))
    )


def first_wins(df: DataFrame, keys: list[str], reason: str) -> DataFrame:
    """Among rows still without a reason, the lowest seq per key is applied; the rest get ``reason``.

    The input is checkpointed first: it is read three times below (open rows,
    their per-key minimum, closed rows) and should not be recomputed each time.
    """
    df = checkpointed(df)
    open_rows = df.where(F.col("reason").isNull())
    closed = df.where(F.col("reason").isNotNull()).withColumn("__win", F.lit(False))
    flagged = first_per_key(open_rows, keys, "seq", "__win")
    return _stamp(flagged.unionByName(closed), "__win", "reason", reason).drop("__win")


# ---------------------------------------------------------------- accounts

def register_users(t: Tables) -> Result:
    """Add students with a valid, unused email; ids and colours follow from seq order."""
    cmds = staged(t, "register")
    stored_emails = t["users"].select(F.lower("email").alias("email_key")).distinct().withColumn("email_taken", F.lit(True))
    cmds = cmds.withColumn("email_key", F.when(kind("email") == "string", F.lower(text("email"))))
    cmds = cmds.join(stored_emails, "email_key", "left")
    email_ok = (kind("email") == "string") & is_well_formed_email(text("email"))
    reason = first_reason(
        *base_reasons("register", check_actor=False),
        ("invalid_value", ~email_ok | whole("batch").try_cast("int").isNull()),
        ("duplicate", F.col("email_taken")),
    )
    cmds = first_wins(cmds.withColumn("reason", reason), ["email_key"], "duplicate")
    cmds = checkpointed(reserve_ids(t, "register", cmds, "users", "user_id", "reserved_id"))
    applied = F.col("reason").isNull()
    colour = F.element_at(F.array(*[F.lit(c) for c in AVATAR_COLOURS]), (F.pmod(F.col("reserved_id"), F.lit(5)) + 1).cast("int"))
    outcomes = cmds.select(
        "seq", outcome_of(),
        F.when(applied, F.col("reserved_id")).alias("user_id"),
        F.when(applied, colour).alias("avatar_color"),
    )
    added = cmds.where(applied).select(
        F.col("reserved_id").alias("user_id"), text("name").alias("name"), text("email").alias("email"),
        text("department").alias("department"), whole("batch").try_cast("int").alias("batch"),
        F.lit("student").alias("role_flag"), colour.alias("avatar_color"), F.col("ts").alias("created_at"),
    )
    return outcomes, {"users": t["users"].unionByName(added)}


# ---------------------------------------------------------------- gigs

def _skill_checks(t: Tables, cmds: DataFrame, present: Column) -> DataFrame:
    """Flag commands whose positive skill ids name an unknown skill, or repeat one.

    The commands are checkpointed first: they are read twice here, and should not be decoded twice.
    """
    cmds = checkpointed(cmds)
    ids = cmds.where(present & skills_valid()).select("seq", F.explode(positive_skill_ids()).alias("skill_id"))
    unknown = ids.join(t["skills"].select("skill_id"), "skill_id", "left_anti").select("seq").distinct()
    ids_arr = positive_skill_ids()
    return (
        cmds.join(unknown.withColumn("skill_unknown", F.lit(True)), "seq", "left")
        .withColumn("skill_unknown", F.coalesce("skill_unknown", F.lit(False)))
        .withColumn("skill_repeat", F.coalesce(F.size(F.array_distinct(ids_arr)) < F.size(ids_arr), F.lit(False)))
    )


def create_gigs(t: Tables) -> Result:
    """Add Open gigs with their required skills; ids come from ``new_id`` or ``assign_ids``."""
    cmds = staged(t, "create_gig", ("new_id",))
    cmds = _skill_checks(t, cmds, F.lit(True))
    new_id = whole("new_id")
    cmds = cmds.withColumn("new_id_value", F.when(new_id > 0, new_id))
    stored = t["gigs"].select(F.col("gig_id").alias("new_id_value")).distinct().withColumn("id_taken", F.lit(True))
    cmds = cmds.join(stored, "new_id_value", "left")
    deadline = F.when(kind("deadline") == "string", parse_deadline(text("deadline")))
    reason = first_reason(
        *base_reasons("create_gig"),
        ("invalid_value", money_of("budget").isNull() | deadline.isNull() | ~skills_valid()),
        ("unknown_reference", F.col("skill_unknown")),
        ("duplicate", F.col("skill_repeat") | F.coalesce("id_taken", F.lit(False))),
    )
    cmds = checkpointed(cmds.withColumn("reason", reason).withColumn("new_deadline", deadline))
    with_id = cmds.where(F.col("new_id_value").isNotNull())
    without = cmds.where(F.col("new_id_value").isNull()).withColumn("__k", F.lit(None).cast("long"))
    with_id = first_wins(with_id.withColumn("__k", F.col("new_id_value")), ["__k"], "duplicate")
    cmds = with_id.unionByName(without).drop("__k")
    auto = assign_ids(t).withColumnRenamed("gig_id", "auto_id")
    cmds = checkpointed(cmds.join(auto, "seq", "left").withColumn("new_gig_id", F.coalesce("new_id_value", "auto_id")))
    applied = F.col("reason").isNull()
    ids = F.array_distinct(positive_skill_ids())
    outcomes = cmds.select(
        "seq", outcome_of(),
        F.when(applied, F.col("new_gig_id")).alias("gig_id"),
        F.when(applied, F.size(ids)).otherwise(F.lit(0)).cast("int").alias("skill_count"),
    )
    done = cmds.where(applied)
    added = done.select(
        F.col("new_gig_id").alias("gig_id"), F.col("actor_id").alias("client_id"),
        text("title").alias("title"), text("description").alias("description"),
        money_of("budget").alias("budget"), F.col("new_deadline").alias("deadline"), F.lit("Open").alias("status"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("submitted_at"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
    )
    added_skills = done.select(F.col("new_gig_id").alias("gig_id"), F.explode(ids).alias("skill_id"))
    return outcomes, {
        "gigs": t["gigs"].unionByName(added),
        "gig_skill_required": t["gig_skill_required"].unionByName(added_skills),
    }


def with_target_gig(t: Tables, cmds: DataFrame) -> DataFrame:
    """Add the client and status of the gig a command names; both NULL if there is no such gig at its seq.

    A log that also creates and deletes gigs gives their spans of existence as ``gig_spans``.
    """
    if "gig_spans" not in t.keys():
        return cmds.join(t["gigs"].select(
            F.col("gig_id").alias("target_gig"), F.col("client_id").alias("gig_client"), F.col("status").alias("gig_status"),
        ), "target_gig", "left")
    spans = t["gig_spans"].select(
        F.col("gig_id").alias("target_gig"), F.col("client_id").alias("__client"), F.col("status").alias("__status"), "born", "gone")
    there = F.col("seq").between(F.col("born") + 1, F.col("gone") - 1)
    return cmds.join(spans, "target_gig", "left").withColumns({
        "gig_client": F.when(there, F.col("__client")), "gig_status": F.when(there, F.col("__status")),
    }).drop("__client", "__status", "born", "gone")


def _gig_owner_rule(t: Tables, cmds: DataFrame) -> DataFrame:
    return with_target_gig(t, cmds).withColumn(
        "owner_ok", F.col("gig_client").isNotNull() & ((F.col("actor_id") == F.col("gig_client")) | F.col("actor_admin"))
    )


def judged_edits(t: Tables) -> DataFrame:
    cmds = staged(t, "edit_gig", ("skills",))
    skills_present = ~kind("skills").isin("absent", "null")
    cmds = cmds.withColumn("skills_present", F.coalesce(skills_present, F.lit(False)))
    cmds = _skill_checks(t, cmds, F.col("skills_present"))
    cmds = cmds.withColumn("target_gig", whole("gig_id"))
    cmds = _gig_owner_rule(t, cmds)
    deadline = F.when(kind("deadline") == "string", parse_deadline(text("deadline")))
    reason = first_reason(
        *base_reasons("edit_gig"),
        ("invalid_value", F.col("target_gig").isNull() | money_of("budget").isNull() | deadline.isNull()
         | (F.col("skills_present") & ~skills_valid())),
        ("forbidden", ~F.col("owner_ok")),
        ("unknown_reference", F.col("skills_present") & F.col("skill_unknown")),
        ("duplicate", F.col("skills_present") & F.col("skill_repeat")),
    )
    return cmds.withColumn("reason", reason).withColumn("new_deadline", deadline)


def replacement_skills(edits: DataFrame) -> DataFrame:
    """Per gig, the skill set of its last applied edit that carried a skills array."""
    carried = edits.where(F.col("reason").isNull() & F.col("skills_present"))
    last = carried.groupBy(F.col("target_gig").alias("gig_id")).agg(
        F.max_by(F.struct(F.col("seq"), positive_skill_ids().alias("ids")), F.col("seq")).alias("last")
    )
    return last.select("gig_id", F.col("last.seq").alias("last_seq"), F.array_sort(F.array_distinct("last.ids")).alias("skill_ids"))


def edit_gigs(t: Tables) -> Result:
    """Owners or admins overwrite title, description, budget and deadline; the last applied edit wins."""
    return apply_edits(t, checkpointed(judged_edits(t)))


def apply_edits(t: Tables, edits: DataFrame) -> Result:
    """Outcomes of judged edits, and the gigs and required skills after them."""
    outcomes = edits.select("seq", outcome_of(), F.col("target_gig").alias("gig_id"))
    applied = edits.where(F.col("reason").isNull())
    last = applied.groupBy(F.col("target_gig").alias("gig_id")).agg(F.max_by(F.struct(
        text("title").alias("title"), text("description").alias("description"),
        money_of("budget").alias("budget"), F.col("new_deadline").alias("deadline"),
    ), F.col("seq")).alias("e"))
    gigs = t["gigs"].join(last, "gig_id", "left")
    new_gigs = gigs.select(*[
        F.when(F.col("e").isNotNull(), F.col(f"e.{c}")).otherwise(F.col(c)).alias(c) if c in ("title", "description", "budget", "deadline") else F.col(c)
        for c in SCHEMAS["gigs"].fieldNames()
    ])
    replaced = replacement_skills(edits)
    new_skills = apply_skill_replacement(t["gig_skill_required"], replaced)
    return outcomes, {"gigs": new_gigs, "gig_skill_required": new_skills}


def apply_skill_replacement(required: DataFrame, replaced: DataFrame) -> DataFrame:
    kept = required.join(replaced.select("gig_id"), "gig_id", "left_anti").select(*required.columns)
    added = replaced.select("gig_id", F.explode("skill_ids").alias("skill_id"))
    return kept.unionByName(added)


def replace_gig_skills(t: Tables) -> Result:
    replaced = replacement_skills(checkpointed(judged_edits(t)))
    return replaced, {"gig_skill_required": apply_skill_replacement(t["gig_skill_required"], replaced)}


def judged_deletions(t: Tables) -> DataFrame:
    """Deletion requests with their reason; the first valid one of a gig is applied."""
    cmds = staged(t, "delete_gig").withColumn("target_gig", whole("gig_id"))
    cmds = _gig_owner_rule(t, cmds)
    reason = first_reason(
        *base_reasons("delete_gig"),
        ("invalid_value", F.col("target_gig").isNull()),
        ("forbidden", ~F.col("owner_ok")),
    )
    return first_wins(cmds.withColumn("reason", reason), ["target_gig"], "forbidden")


def delete_gigs(t: Tables) -> Result:
    """Owners or admins remove gigs with their skills, bids, transaction, reviews and disputes."""
    cmds = checkpointed(judged_deletions(t))
    gone = cmds.where(F.col("reason").isNull()).select(F.col("target_gig").alias("gig_id")).distinct()
    dependents = {
        "skill_rows": t["gig_skill_required"].distinct(),
        "bid_rows": distinct_bids(t),
        "transaction_rows": t["transactions"].distinct(),
        "review_rows": t["reviews"].distinct(),
        "dispute_rows": t["disputes"].distinct(),
    }
    counted = gone
    for col, df in dependents.items():
        counts = df.join(gone, "gig_id", "left_semi").groupBy("gig_id").agg(F.count(F.lit(1)).alias(col))
        counted = counted.join(counts, "gig_id", "left")
    counted = counted.withColumnRenamed("gig_id", "target_gig").withColumn("__applied", F.lit(True))
    out = cmds.join(counted, "target_gig", "left")
    applied = F.col("reason").isNull()
    outcomes = out.select(
        "seq", outcome_of(), F.col("target_gig").alias("gig_id"),
        *[F.when(applied, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in dependents],
    )
    changed = {
        name: t[name].join(gone, "gig_id", "left_anti").select(*t[name].columns)
        for name in ("gigs", "gig_skill_required", "bids", "transactions", "reviews", "disputes")
    }
    return outcomes, changed


# ---------------------------------------------------------------- bids

def create_bids(t: Tables) -> Result:
    """Add Pending bids on Open gigs that are not the bidder's own and not already bid on by them."""
    cmds = staged(t, "create_bid").withColumn("target_gig", whole("gig_id"))
    gigs = t["gigs"].select(F.col("gig_id").alias("target_gig"), F.col("client_id").alias("gig_client"), F.col("status").alias("gig_status"))
    cmds = cmds.join(gigs, "target_gig", "left")
    stored_pairs = t["bids"].select(F.col("gig_id").alias("target_gig"), F.col("freelancer_id").alias("actor_id")).distinct().withColumn("bid_exists", F.lit(True))
    cmds = cmds.join(stored_pairs, ["target_gig", "actor_id"], "left")
    reason = first_reason(
        *base_reasons("create_bid"),
        ("invalid_value", F.col("target_gig").isNull() | money_of("proposed_price").isNull()),
        ("gig_unavailable", F.col("gig_client").isNull() | (F.col("gig_status") != "Open") | (F.col("gig_client") == F.col("actor_id"))),
        ("duplicate", F.col("bid_exists")),
    )
    cmds = first_wins(cmds.withColumn("reason", reason), ["target_gig", "actor_id"], "duplicate")
    cmds = checkpointed(reserve_ids(t, "create_bid", cmds, "bids", "bid_id", "reserved_id"))
    applied = F.col("reason").isNull()
    outcomes = cmds.select("seq", outcome_of(), F.when(applied, F.col("reserved_id")).alias("bid_id"))
    return outcomes, {"bids": t["bids"].unionByName(added_bids(cmds.where(applied)))}


def added_bids(applied: DataFrame) -> DataFrame:
    """The rows that applied bid requests add."""
    return applied.select(
        F.col("reserved_id").alias("bid_id"), F.col("target_gig").alias("gig_id"), F.col("actor_id").alias("freelancer_id"),
        money_of("proposed_price").alias("proposed_price"), text("message").alias("message"),
        F.lit("Pending").alias("status"), F.col("ts").alias("submitted_at"),
    )


def _bid_target(t: Tables, action: str) -> DataFrame:
    cmds = staged(t, action).withColumn("target_bid", whole("bid_id"))
    bids = distinct_bids(t).select(
        F.col("bid_id").alias("target_bid"), F.col("gig_id").alias("bid_gig"),
        F.col("freelancer_id").alias("bid_freelancer"), F.col("status").alias("bid_status_before"),
        F.col("proposed_price").alias("bid_price"),
    )
    return cmds.join(bids, "target_bid", "left")


def withdraw_bids(t: Tables) -> Result:
    """The bidder or an admin deletes a bid of any status; the gig keeps its status."""
    cmds = _bid_target(t, "delete_bid")
    owner = F.col("bid_freelancer").isNotNull() & ((F.col("actor_id") == F.col("bid_freelancer")) | F.col("actor_admin"))
    reason = first_reason(
        *base_reasons("delete_bid"),
        ("invalid_value", F.col("target_bid").isNull()),
        ("forbidden", ~owner),
    )
    cmds = checkpointed(first_wins(cmds.withColumn("reason", reason), ["target_bid"], "forbidden"))
    applied = F.col("reason").isNull()
    outcomes = cmds.select(
        "seq", outcome_of(), F.col("target_bid").alias("bid_id"),
        F.when(applied, F.col("bid_status_before")).alias("bid_status"),
    )
    gone = cmds.where(applied).select(F.col("target_bid").alias("bid_id"))
    return outcomes, {"bids": t["bids"].join(gone, "bid_id", "left_anti").select(*t["bids"].columns)}


def _accepts(t: Tables) -> DataFrame:
    cmds = _bid_target(t, "accept_bid")
    clients = t["gigs"].select(F.col("gig_id").alias("bid_gig"), F.col("client_id").alias("gig_client"))
    cmds = cmds.join(clients, "bid_gig", "left")
    reason = first_reason(
        *base_reasons("accept_bid"),
        ("invalid_value", F.col("target_bid").isNull()),
        ("forbidden", F.col("gig_client").isNull() | (F.col("actor_id") != F.col("gig_client"))),
    )
    return cmds.withColumn("reason", reason).withColumn("known_gig", F.when(F.col("gig_client").isNotNull(), F.col("bid_gig")))


def apply_acceptances(t: Tables, applied: DataFrame) -> dict[str, DataFrame]:
    """New bids and gigs after the given applied acceptances (columns target_bid, bid_gig)."""
    named = applied.select(F.col("target_bid").alias("bid_id")).distinct().withColumn("named", F.lit(True))
    touched = applied.select(F.col("bid_gig").alias("gig_id")).distinct().withColumn("touched", F.lit(True))
    bids = t["bids"].join(named, "bid_id", "left").join(touched, "gig_id", "left")
    status = (
        F.when(F.col("named"), F.lit("Accepted"))
        .when(F.col("touched") & (F.col("status") == "Pending"), F.lit("Rejected"))
        .otherwise(F.col("status"))
    )
    new_bids = bids.select(*[status.alias(c) if c == "status" else F.col(c) for c in SCHEMAS["bids"].fieldNames()])
    gigs = t["gigs"].join(touched, "gig_id", "left")
    new_gigs = gigs.select(*[
        F.when(F.col("touched"), F.lit("In Progress")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
        for c in SCHEMAS["gigs"].fieldNames()
    ])
    return {"bids": new_bids, "gigs": new_gigs}


def accept_bids(t: Tables) -> Result:
    """Named bids become Accepted, other Pending bids of their gigs Rejected, and the gigs In Progress.

    Only the first applied acceptance of a gig finds Pending bids to reject;
    after it no bid of that gig is Pending any more.
    """
    cmds = checkpointed(_accepts(t))
    applied_rows = cmds.where(F.col("reason").isNull())
    firsts = first_per_key(applied_rows, ["bid_gig"], "seq", "first_on_gig")
    pending = distinct_bids(t).where(F.col("status") == "Pending").groupBy(F.col("gig_id").alias("bid_gig")).agg(
        F.count(F.lit(1)).alias("pending_count")
    )
    firsts = firsts.join(pending, "bid_gig", "left").withColumn(
        "rejected_count",
        F.when(
            F.col("first_on_gig"),
            F.coalesce("pending_count", F.lit(0)) - F.when(F.col("bid_status_before") == "Pending", 1).otherwise(0),
        ).otherwise(F.lit(0)).cast("long"),
    ).select("seq", "rejected_count")
    out = cmds.join(firsts, "seq", "left")
    outcomes = out.select(
        "seq", outcome_of(), F.col("target_bid").alias("bid_id"), F.col("known_gig").alias("gig_id"), "rejected_count"
    )
    return outcomes, apply_acceptances(t, applied_rows)


# ---------------------------------------------------------------- status and settlement

def expected_settlement(t: Tables, bids: DataFrame | None = None) -> DataFrame:
    """Per gig: the highest Accepted proposed price, else the budget."""
    bids = t["bids"] if bids is None else bids
    top = bids.where(F.col("status") == "Accepted").groupBy("gig_id").agg(F.max("proposed_price").alias("top_price"))
    return t["gigs"].select("gig_id", "budget").join(top, "gig_id", "left").select(
        "gig_id", F.coalesce("top_price", "budget").cast(MONEY).alias("expected_amount")
    )


def settle(t: Tables, firings: DataFrame, amounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the ledger for firing status changes.

    ``firings`` has (gig_id, order, at): one row per change into Completed.
    ``amounts`` has (gig_id, order, amount): the settlement amount each firing
    would create.  A gig with a transaction only gets the latest firing's time;
    otherwise its first firing adds a Pending transaction under a new id.
    Returns (touched rows per gig, new transactions table).
    """
    per_gig = firings.join(amounts, ["gig_id", "order"], "left").groupBy("gig_id").agg(
        F.max_by("at", "order").alias("completed_at"),
        F.min_by("amount", "order").alias("first_amount"),
        F.min("order").alias("first_order"),
    )
    stored = t["transactions"].groupBy("gig_id").agg(
        F.min_by(F.struct("transaction_id", "amount", "payment_status"), "transaction_id").alias("tx")
    )
    j = per_gig.join(stored, "gig_id", "left")
    created = j.where(F.col("tx").isNull())
    created = rank_by(created, "first_order", "__rank")
    new_rows = created.select(
        (_last_id(t, "transactions", "transaction_id") + F.col("__rank")).alias("transaction_id"), "gig_id",
        F.col("first_amount").cast(MONEY).alias("amount"), F.lit("Pending").alias("payment_status"), "completed_at",
    )
    refreshed = j.where(F.col("tx").isNotNull()).select("gig_id", "completed_at")
    ledger = t["transactions"].join(refreshed.withColumnRenamed("completed_at", "__new_at"), "gig_id", "left")
    ledger = ledger.select(
        "transaction_id", "gig_id", "amount", "payment_status",
        F.coalesce("__new_at", "completed_at").alias("completed_at"),
    ).unionByName(new_rows)
    touched = j.select(
        "gig_id",
        F.coalesce(F.col("tx.amount"), F.col("first_amount").cast(MONEY)).alias("amount"),
        F.coalesce(F.col("tx.payment_status"), F.lit("Pending")).alias("payment_status"),
        "completed_at",
        F.col("tx").isNull().alias("created"),
    )
    return touched, ledger


def status_events(t: Tables, updates: DataFrame, accepts: DataFrame | None = None,
                   disputes: DataFrame | None = None) -> DataFrame:
    """Per gig, the ordered status targets of accepted bids, raised disputes and authorized updates,
    with the status before each."""
    events = updates.select(
        F.col("target_gig").alias("gig_id"), "seq", F.col("new_status").alias("target"), F.lit("update").alias("kind")
    )
    if accepts is not None:
        events = events.unionByName(accepts.select(
            F.col("bid_gig").alias("gig_id"), "seq", F.lit("In Progress").alias("target"), F.lit("accept").alias("kind")
        ))
    if disputes is not None:
        events = events.unionByName(disputes.select(
            "gig_id", "seq", F.lit("Disputed").alias("target"), F.lit("dispute").alias("kind")
        ))
    stored = t["gigs"].select("gig_id", F.col("status").alias("stored_status"))
    events = previous_in_group(events, "gig_id", "seq", "target", "prev_target")
    return events.join(stored, "gig_id", "left").withColumn("before", F.coalesce("prev_target", "stored_status"))


def _updates(t: Tables, participants: DataFrame) -> DataFrame:
    cmds = staged(t, "update_status").withColumn("target_gig", whole("gig_id"))
    cmds = cmds.withColumn("new_status", F.when(kind("status") == "string", text("status")))
    cmds = cmds.join(participants.select(
        F.col("gig_id").alias("target_gig"), F.col("user_id").alias("actor_id"), F.lit(True).alias("participant")
    ), ["target_gig", "actor_id"], "left")
    reason = first_reason(
        *base_reasons("update_status"),
        ("invalid_value", F.col("target_gig").isNull() | ~F.coalesce(F.col("new_status").isin(*SETTABLE_STATUSES), F.lit(False))),
        ("forbidden", ~F.coalesce("participant", F.lit(False))),
    )
    return cmds.withColumn("reason", reason)


def finish_statuses(cmds: DataFrame, events: DataFrame) -> DataFrame:
    """Refuse a Disputed update on a gig already Disputed, and flag updates that enter Completed."""
    upd = events.where(F.col("kind") == "update").select(
        F.col("gig_id").alias("target_gig"), "seq", "before"
    )
    cmds = cmds.join(upd, ["target_gig", "seq"], "left")
    no_change = (F.col("new_status") == "Disputed") & (F.col("before") == "Disputed")
    cmds = cmds.withColumn("reason", F.when(F.col("reason").isNull() & F.coalesce(no_change, F.lit(False)), F.lit("no_change")).otherwise(F.col("reason")))
    applied = F.col("reason").isNull()
    cmds = cmds.withColumn("settled", F.when(applied, (F.col("new_status") == "Completed") & ~F.coalesce(F.col("before") == "Completed", F.lit(False))))
    return cmds


def gigs_after_statuses(t: Tables, applied_events: DataFrame) -> DataFrame:
    """Gigs with the last applied target and the latest Submitted and Completed stamps."""
    last = applied_events.groupBy("gig_id").agg(
        F.max_by("target", "seq").alias("new_status"),
        F.max_by(F.when(F.col("target") == "Submitted", F.col("ts")), F.when(F.col("target") == "Submitted", F.col("seq"))).alias("sub_at"),
        F.max(F.when(F.col("target") == "Submitted", F.col("seq"))).alias("sub_seq"),
        F.max_by(F.when(F.col("target") == "Completed", F.col("ts")), F.when(F.col("target") == "Completed", F.col("seq"))).alias("comp_at"),
        F.max(F.when(F.col("target") == "Completed", F.col("seq"))).alias("comp_seq"),
    )
    gigs = t["gigs"].join(last, "gig_id", "left")
    cols = []
    for c in SCHEMAS["gigs"].fieldNames():
        if c == "status":
            cols.append(F.coalesce("new_status", "status").alias(c))
        elif c == "submitted_at":
            cols.append(F.when(F.col("sub_seq").isNotNull(), F.col("sub_at")).otherwise(F.col(c)).alias(c))
        elif c == "completed_at":
            cols.append(F.when(F.col("comp_seq").isNotNull(), F.col("comp_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return gigs.select(*cols)


def update_statuses(t: Tables) -> Result:
    """Participants set Submitted, Completed or Disputed; entering Completed settles the gig."""
    cmds = _updates(t, gig_participants(t))
    candidates = cmds.where(F.col("reason").isNull())
    events = status_events(t, candidates)
    cmds = checkpointed(finish_statuses(cmds, events))
    outcomes = cmds.select("seq", outcome_of(), F.col("target_gig").alias("gig_id"), "settled")
    applied = cmds.where(F.col("reason").isNull()).select(
        F.col("target_gig").alias("gig_id"), "seq", "ts", F.col("new_status").alias("target")
    )
    new_gigs = gigs_after_statuses(t, applied)
    firings = cmds.where(F.col("settled")).select(F.col("target_gig").alias("gig_id"), F.col("seq").alias("order"), F.col("ts").alias("at"))
    amounts = firings.join(expected_settlement(t), "gig_id").select("gig_id", "order", F.col("expected_amount").alias("amount"))
    _, ledger = settle(t, firings, amounts)
    return outcomes, {"gigs": new_gigs, "transactions": ledger}


# ---------------------------------------------------------------- reviews and disputes

def add_reviews(t: Tables) -> Result:
    """Add ratings on Completed gigs when the rating is 1-5 and that direction is new."""
    cmds = staged(t, "review").withColumns({"target_gig": whole("gig_id"), "reviewee": whole("reviewee_id"), "stars": whole("rating")})
    gigs = t["gigs"].select(F.col("gig_id").alias("target_gig"), F.col("status").alias("gig_status"))
    users = t["users"].select(F.col("user_id").alias("reviewee"), F.lit(True).alias("reviewee_known"))
    stored = t["reviews"].select(
        F.col("gig_id").alias("target_gig"), F.col("reviewer_id").alias("actor_id"), F.col("reviewee_id").alias("reviewee")
    ).distinct().withColumn("review_exists", F.lit(True))
    cmds = cmds.join(gigs, "target_gig", "left").join(users, "reviewee", "left").join(stored, ["target_gig", "actor_id", "reviewee"], "left")
    reason = first_reason(
        *base_reasons("review"),
        ("invalid_value", F.col("target_gig").isNull() | F.col("reviewee").isNull() | ~F.coalesce(F.col("stars").between(1, 5), F.lit(False))),
        ("gig_not_completed", ~F.coalesce(F.col("gig_status") == "Completed", F.lit(False))),
        ("unknown_reference", F.col("reviewee_known").isNull()),
        ("duplicate", F.col("review_exists")),
    )
    cmds = first_wins(cmds.withColumn("reason", reason), ["target_gig", "actor_id", "reviewee"], "duplicate")
    cmds = checkpointed(reserve_ids(t, "review", cmds, "reviews", "review_id", "reserved_id"))
    applied = F.col("reason").isNull()
    outcomes = cmds.select("seq", outcome_of(), F.when(applied, F.col("reserved_id")).alias("review_id"))
    return outcomes, {"reviews": t["reviews"].unionByName(added_reviews(cmds.where(applied)))}


def added_reviews(applied: DataFrame) -> DataFrame:
    """The rows that applied review requests add."""
    return applied.select(
        F.col("reserved_id").alias("review_id"), F.col("target_gig").alias("gig_id"), F.col("actor_id").alias("reviewer_id"),
        F.col("reviewee").alias("reviewee_id"), F.col("stars").cast("int").alias("rating"), text("comment").alias("comment"),
        F.col("ts").alias("created_at"),
    )


def raise_disputes(t: Tables) -> Result:
    """Add Open disputes and set their gigs to Disputed, whatever their state."""
    cmds = with_target_gig(t, staged(t, "dispute").withColumn("target_gig", whole("gig_id")))
    reason = first_reason(
        *base_reasons("dispute"),
        ("invalid_value", F.col("target_gig").isNull()),
        ("unknown_reference", F.col("gig_client").isNull()),
    )
    cmds = checkpointed(reserve_ids(t, "dispute", cmds.withColumn("reason", reason), "disputes", "dispute_id", "reserved_id"))
    applied = F.col("reason").isNull()
    outcomes = cmds.select("seq", outcome_of(), F.when(applied, F.col("reserved_id")).alias("dispute_id"), F.col("target_gig").alias("gig_id"))
    done = cmds.where(applied)
    added = done.select(
        F.col("reserved_id").alias("dispute_id"), F.col("target_gig").alias("gig_id"), F.col("actor_id").alias("raised_by"),
        text("reason").alias("reason"), F.lit("Open").alias("status"), F.lit(None).cast("long").alias("resolved_by"),
        F.lit(None).cast("string").alias("resolution"), F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
    )
    disputed = done.select(F.col("target_gig").alias("gig_id")).distinct().withColumn("hit", F.lit(True))
    gigs_new = t["gigs"].join(disputed, "gig_id", "left").select(*[
        F.when(F.col("hit"), F.lit("Disputed")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
        for c in SCHEMAS["gigs"].fieldNames()
    ])
    return outcomes, {"disputes": t["disputes"].unionByName(added), "gigs": gigs_new}


def resolve_disputes(t: Tables) -> Result:
    """Mark disputes Resolved with text, resolver and time; the last applied resolution wins.

    Returns (changed disputes, tables) and leaves the per-command verdicts to
    ``resolution_rejects``.
    """
    return apply_resolutions(t, checkpointed(judged_resolutions(t)))


def apply_resolutions(t: Tables, cmds: DataFrame) -> Result:
    """The disputes that judged resolutions change, and all disputes after them."""
    applied = cmds.where(F.col("reason").isNull())
    last = applied.groupBy(F.col("target").alias("dispute_id")).agg(F.max_by(F.struct(
        F.col("seq").alias("last_seq"), text("resolution").alias("resolution"),
        F.col("actor_id").alias("resolved_by"), F.col("ts").alias("resolved_at"),
    ), "seq").alias("r"))
    changed = last.select("dispute_id", "r.last_seq", "r.resolution", "r.resolved_by", "r.resolved_at")
    renamed = changed.select("dispute_id", *[F.col(c).alias(f"new_{c}") for c in changed.columns if c != "dispute_id"])
    disputes = t["disputes"].join(renamed, "dispute_id", "left")
    hit = F.col("new_last_seq").isNotNull()
    cols = []
    for c in SCHEMAS["disputes"].fieldNames():
        if c == "status":
            cols.append(F.when(hit, F.lit("Resolved")).otherwise(F.col(c)).alias(c))
        elif c in ("resolution", "resolved_by", "resolved_at"):
            cols.append(F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return changed, {"disputes": disputes.select(*cols)}


def judged_resolutions(t: Tables) -> DataFrame:
    cmds = staged(t, "resolve_dispute").withColumn("target", whole("dispute_id"))
    known = t["disputes"].select(F.col("dispute_id").alias("target")).distinct().withColumn("known", F.lit(True))
    cmds = cmds.join(known, "target", "left")
    if "dispute_spans" in t.keys():
        # Disputes of the same log exist from their own request on, and until their gig is deleted.
        spans = t["dispute_spans"].select(F.col("dispute_id").alias("target"), "born", "gone")
        cmds = cmds.join(spans, "target", "left").withColumn(
            "known", F.when(F.col("seq").between(F.col("born") + 1, F.col("gone") - 1), F.col("known"))).drop("born", "gone")
    reason = first_reason(
        *base_reasons("resolve_dispute"),
        ("invalid_value", F.col("target").isNull()),
        ("unknown_reference", F.col("known").isNull()),
    )
    return cmds.withColumn("reason", reason)


def resolution_rejects(t: Tables) -> DataFrame:
    return judged_resolutions(t).where(F.col("reason").isNotNull()).select("seq", "action", "reason")


# ---------------------------------------------------------------- interleaved acceptances and status changes

def accept_and_settle(t: Tables, with_disputes: bool = False) -> Result:
    """Apply acceptance and status requests together, in seq order.

    Acceptances depend only on the stored bids and gigs, so they are judged
    first.  A status request may then be made by the client or by anyone
    whose bid was Accepted in the stored table or by an applied acceptance
    with a lower seq.  Every applied acceptance moves its gig to In Progress,
    so the status before each request is a lag over both kinds of events.
    A settlement pays the highest Accepted price at the moment the gig
    enters Completed: the stored Accepted prices and those accepted earlier.
    With ``with_disputes``, dispute requests join the same timeline: each
    applied one moves its gig to Disputed at its seq (so a later Disputed
    update is ``no_change``) and adds an Open dispute.
    Returns one outcome row per command (seq, action, outcome, gig_id,
    settled) and the new bids, gigs and transactions (and disputes).
    """
    accepts = checkpointed(_accepts(t))
    applied_accepts = accepts.where(F.col("reason").isNull())
    # Earliest applied acceptance per (gig, freelancer): from then on they take part.
    won = applied_accepts.groupBy(F.col("bid_gig").alias("target_gig"), F.col("bid_freelancer").alias("actor_id")).agg(
        F.min("seq").alias("won_at")
    )
    stored = gig_participants(t).select(
        F.col("gig_id").alias("target_gig"), F.col("user_id").alias("actor_id"), F.lit(True).alias("stored_participant")
    )
    cmds = staged(t, "update_status").withColumn("target_gig", whole("gig_id"))
    cmds = cmds.withColumn("new_status", F.when(kind("status") == "string", text("status")))
    cmds = cmds.join(stored, ["target_gig", "actor_id"], "left").join(won, ["target_gig", "actor_id"], "left")
    participant = F.coalesce("stored_participant", F.lit(False)) | F.coalesce(F.col("won_at") < F.col("seq"), F.lit(False))
    reason = first_reason(
        *base_reasons("update_status"),
        ("invalid_value", F.col("target_gig").isNull() | ~F.coalesce(F.col("new_status").isin(*SETTABLE_STATUSES), F.lit(False))),
        ("forbidden", ~participant),
    )
    cmds = cmds.withColumn("reason", reason)
    raised = dispute_tables = None
    if with_disputes:
        raised, dispute_tables = raise_disputes(t)
        raised = checkpointed(raised.join(t["commands"].select("seq", "ts").distinct(), "seq"))
    applied_raised = raised.where(F.col("outcome") == "applied") if raised is not None else None
    events = status_events(t, cmds.where(F.col("reason").isNull()), applied_accepts, applied_raised)
    cmds = checkpointed(finish_statuses(cmds, events))

    # Highest Accepted price before each firing: stored winners, then a running maximum over acceptances.
    firing = cmds.where(F.col("settled")).select(F.col("target_gig").alias("gig_id"), "seq", "ts")
    price_events = applied_accepts.select(F.col("bid_gig").alias("gig_id"), "seq", F.col("bid_price").alias("price")).unionByName(
        firing.select("gig_id", "seq", F.lit(None).cast(MONEY).alias("price"))
    )
    prior = running_max_before(price_events, "gig_id", "seq", "price", "accepted_before")
    stored_top = t["bids"].where(F.col("status") == "Accepted").groupBy("gig_id").agg(F.max("proposed_price").alias("stored_top"))
    budgets = t["gigs"].select("gig_id", "budget")
    amounts = (
        firing.join(prior.where(F.col("price").isNull()).select("gig_id", "seq", "accepted_before"), ["gig_id", "seq"], "left")
        .join(stored_top, "gig_id", "left").join(budgets, "gig_id", "left")
        .select("gig_id", F.col("seq").alias("order"),
                F.coalesce(F.greatest("accepted_before", "stored_top"), F.col("budget")).cast(MONEY).alias("amount"))
    )
    firings = firing.select("gig_id", F.col("seq").alias("order"), F.col("ts").alias("at"))
    _, ledger = settle(t, firings, amounts)

    after_accepts = apply_acceptances(t, applied_accepts)
    statuses = events.join(
        cmds.where(F.col("reason").isNull()).select(F.col("target_gig").alias("gig_id"), "seq", F.lit(True).alias("ok")),
        ["gig_id", "seq"], "left",
    ).where((F.col("kind") != "update") | F.col("ok"))
    times = accepts.select("seq", "ts").unionByName(cmds.select("seq", "ts"))
    if raised is not None:
        times = times.unionByName(raised.select("seq", "ts"))
    stamped = statuses.join(times, "seq").select("gig_id", "seq", "ts", "target")
    new_gigs = gigs_after_statuses(t, stamped)

    outcomes = accepts.select(
        "seq", "action", outcome_of(), F.col("known_gig").alias("gig_id"), F.lit(None).cast("boolean").alias("settled")
    ).unionByName(cmds.select("seq", "action", outcome_of(), F.col("target_gig").alias("gig_id"), "settled"))
    tables = {"bids": after_accepts["bids"], "gigs": new_gigs, "transactions": ledger}
    if raised is not None:
        outcomes = outcomes.unionByName(raised.select(
            "seq", F.lit("dispute").alias("action"), "outcome", "gig_id", F.lit(None).cast("boolean").alias("settled")
        ))
        tables["disputes"] = dispute_tables["disputes"]
    return outcomes, tables
