"""A log of mixed requests, applied as if one at a time in ``seq`` order, without walking through it.

No request ever opens a gig again, so each kind of change can be found as a span
of ``seq`` in which something holds, and every request is judged by the spans it
falls into:

1. accounts and gigs exist from their creation, gigs until their first valid deletion;
2. bids are followed as if their gig stayed open, from creation to withdrawal;
3. a gig closes at its first status event, and later bids on it are refused;
4. acceptances, status requests and disputes form one timeline of statuses per gig;
5. reviews look up the status just before them, resolutions the dispute's span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import kind, money_of, text, whole
from gigloom.functions.ordering import running_max_before
from gigloom.operators import changes
from gigloom.operators.changes import base_reasons, first_reason, outcome_of, staged
from gigloom.operators.lookups import distinct_bids
from gigloom.schemas import SETTABLE_STATUSES
from gigloom.session import checkpointed
from gigloom.sources.tables import Tables

# Bounds of spans: stored rows exist before any request, and what nothing ends lasts.
START, END = -(1 << 62), 1 << 62

GIG_TABLES = ("gigs", "gig_skill_required", "bids", "transactions", "reviews", "disputes")


def _applied(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNull())


def _within(born: str, gone: str) -> Column:
    return (F.col(born) < F.col("seq")) & (F.col("seq") < F.col(gone))


def _refuse(df: DataFrame, cond: Column, reason: str) -> DataFrame:
    """Give ``reason`` to requests without one where ``cond`` holds."""
    hit = F.col("reason").isNull() & F.coalesce(cond, F.lit(False))
    return df.withColumn("reason", F.when(hit, F.lit(reason)).otherwise(F.col("reason")))


def _gig_spans(gigs: DataFrame, created: DataFrame, deleted: DataFrame | None) -> DataFrame:
    spans = gigs.select("gig_id", "client_id", "status", "budget").join(created, "gig_id", "left").withColumn(
        "born", F.coalesce("born", F.lit(START)))
    if deleted is None:
        return spans.withColumn("gone", F.lit(END))
    return spans.join(deleted, "gig_id", "left").withColumn("gone", F.coalesce("gone", F.lit(END)))


def _bid_requests(t: Tables) -> DataFrame:
    """New bids with the id each would take, judged by everything but closing and earlier bids."""
    cmds = changes.with_target_gig(t, staged(t, "create_bid").withColumn("target_gig", whole("gig_id")))
    reason = first_reason(
        *base_reasons("create_bid"),
        ("invalid_value", F.col("target_gig").isNull() | money_of("proposed_price").isNull()),
        ("gig_unavailable", F.col("gig_client").isNull() | (F.col("gig_status") != "Open") | (F.col("gig_client") == F.col("actor_id"))),
    )
    return changes.reserve_ids(t, "create_bid", cmds.withColumn("reason", reason), "bids", "bid_id", "reserved_id")


def _bid_spans(t: Tables, requests: DataFrame) -> DataFrame:
    """Stored and requested bids, each from its creation to its gig's deletion."""
    stored = distinct_bids(t).select(
        "bid_id", "gig_id", "freelancer_id", "proposed_price", "status", F.lit(START).alias("made"))
    asked = _applied(requests).select(
        F.col("reserved_id").alias("bid_id"), F.col("target_gig").alias("gig_id"), F.col("actor_id").alias("freelancer_id"),
        money_of("proposed_price").alias("proposed_price"), F.lit("Pending").alias("status"), F.col("seq").alias("made"))
    return stored.unionByName(asked).join(t["gig_spans"].select("gig_id", "client_id", "gone"), "gig_id", "left").withColumn(
        "gone", F.coalesce("gone", F.lit(END)))


def _withdrawals(t: Tables, bids: DataFrame) -> DataFrame:
    cmds = staged(t, "delete_bid").withColumn("target_bid", whole("bid_id")).join(bids.select(
        F.col("bid_id").alias("target_bid"), "freelancer_id", "made", "gone"), "target_bid", "left")
    owner = _within("made", "gone") & ((F.col("actor_id") == F.col("freelancer_id")) | F.col("actor_admin"))
    reason = first_reason(
        *base_reasons("delete_bid"),
        ("invalid_value", F.col("target_bid").isNull()),
        ("forbidden", ~F.coalesce(owner, F.lit(False))),
    )
    return changes.first_wins(cmds.withColumn("reason", reason), ["target_bid"], "forbidden")


def _without_rivals(bids: DataFrame) -> DataFrame:
    """The ``made`` of requested bids whose freelancer has no other bid on the gig at that moment.

    Whether a bid counts depends on whether the one before it did, so the spans of one freelancer's
    bids on one gig are folded in order; a group holds two numbers for each such request.
    """
    pairs = bids.groupBy("gig_id", "freelancer_id").agg(
        F.max(F.when(F.col("made") == START, F.col("until"))).alias("busy"),
        F.array_sort(F.collect_list(F.when(F.col("made") > START, F.struct("made", "until")))).alias("tries"),
    ).where(F.size("tries") > 0)
    first = F.struct(F.coalesce("busy", F.lit(START)).alias("busy"), F.array().cast("array<bigint>").alias("won"))
    folded = F.aggregate("tries", first, lambda state, bid: F.when(
        bid["made"] > state["busy"],
        F.struct(bid["until"].alias("busy"), F.array_append(state["won"], bid["made"]).alias("won")),
    ).otherwise(state))
    return pairs.select(F.explode(folded["won"]).alias("made"))


def _acceptances(t: Tables, bids: DataFrame) -> DataFrame:
    cmds = staged(t, "accept_bid").withColumn("target_bid", whole("bid_id")).join(bids.select(
        F.col("bid_id").alias("target_bid"), F.col("gig_id").alias("bid_gig"), "client_id", "proposed_price", "made", "until",
    ), "target_bid", "left")
    reason = first_reason(
        *base_reasons("accept_bid"),
        ("invalid_value", F.col("target_bid").isNull()),
        ("forbidden", ~F.coalesce(_within("made", "until") & (F.col("actor_id") == F.col("client_id")), F.lit(False))),
    )
    return cmds.withColumn("reason", reason)


def _take_part(cmds: DataFrame, accepted: DataFrame) -> DataFrame:
    """Refuse status requests of anyone but the client and freelancers with an accepted bid at that moment."""
    spans = accepted.groupBy(F.col("gig_id").alias("target_gig"), F.col("freelancer_id").alias("actor_id")).agg(
        F.collect_list(F.struct("since", "until")).alias("spans"))
    holds = F.exists("spans", lambda s: (s["since"] < F.col("seq")) & (F.col("seq") < s["until"]))
    allowed = F.col("gig_client").isNotNull() & ((F.col("actor_id") == F.col("gig_client")) | F.coalesce(holds, F.lit(False)))
    return _refuse(cmds.join(spans, ["target_gig", "actor_id"], "left"), ~F.coalesce(allowed, F.lit(False)), "forbidden").drop("spans")


def _status_requests(t: Tables) -> DataFrame:
    cmds = staged(t, "update_status").withColumn("target_gig", whole("gig_id"))
    cmds = changes.with_target_gig(t, cmds.withColumn("new_status", F.when(kind("status") == "string", text("status"))))
    return cmds.withColumn("reason", first_reason(
        *base_reasons("update_status"),
        ("invalid_value", F.col("target_gig").isNull() | ~F.coalesce(F.col("new_status").isin(*SETTABLE_STATUSES), F.lit(False))),
    ))


def _settlement_amounts(t: Tables, firing: DataFrame, accepted: DataFrame, edits: DataFrame) -> DataFrame:
    """What each gig's first completion pays: the highest price accepted at that moment, else the budget at that moment."""
    first = firing.groupBy("gig_id").agg(F.min("seq").alias("seq"))
    price = accepted.join(first, "gig_id").where(_within("since", "until")).groupBy("gig_id").agg(F.max("proposed_price").alias("price"))
    budget = _applied(edits).select(F.col("target_gig").alias("gig_id"), F.col("seq").alias("edited"), money_of("budget").alias("edit")).join(
        first, "gig_id").where("edited < seq").groupBy("gig_id").agg(F.max_by("edit", "edited").alias("edit"))
    return first.join(price, "gig_id", "left").join(budget, "gig_id", "left").join(t["gig_spans"].select("gig_id", "budget"), "gig_id").select(
        "gig_id", F.col("seq").alias("order"), F.coalesce("price", "edit", "budget").alias("amount"))


def _reviews(t: Tables, events: DataFrame) -> DataFrame:
    """Reviews judged by their gig's status just before them."""
    cmds = staged(t, "review").withColumns({"target_gig": whole("gig_id"), "reviewee": whole("reviewee_id"), "stars": whole("rating")})
    cmds = checkpointed(changes.with_target_gig(t, cmds))
    latest = F.struct(F.col("seq").alias("at"), F.col("target").alias("status"))
    line = events.select("gig_id", "seq", latest.alias("latest"), F.lit(False).alias("asks")).unionByName(
        cmds.where(F.col("gig_client").isNotNull()).select(
            F.col("target_gig").alias("gig_id"), "seq", F.lit(None).cast("struct<at:bigint,status:string>").alias("latest"), F.lit(True).alias("asks")))
    before = running_max_before(line, "gig_id", "seq", "latest", "before").where("asks").select("seq", F.col("before.status").alias("moved_to"))
    people = t["users"].select(F.col("user_id").alias("reviewee")).join(
        t["user_since"].select(F.col("user_id").alias("reviewee"), "since_seq"), "reviewee", "left").withColumn(
        "since_seq", F.coalesce("since_seq", F.lit(START)))
    stored = t["reviews"].select(
        F.col("gig_id").alias("target_gig"), F.col("reviewer_id").alias("actor_id"), F.col("reviewee_id").alias("reviewee"),
    ).distinct().withColumn("review_exists", F.lit(True))
    cmds = cmds.join(before, "seq", "left").join(people, "reviewee", "left").join(stored, ["target_gig", "actor_id", "reviewee"], "left")
    completed = F.col("gig_client").isNotNull() & (F.coalesce("moved_to", "gig_status") == "Completed")
    reason = first_reason(
        *base_reasons("review"),
        ("invalid_value", F.col("target_gig").isNull() | F.col("reviewee").isNull() | ~F.coalesce(F.col("stars").between(1, 5), F.lit(False))),
        ("gig_not_completed", ~F.coalesce(completed, F.lit(False))),
        ("unknown_reference", ~F.coalesce(F.col("since_seq") < F.col("seq"), F.lit(False))),
        ("duplicate", F.col("review_exists")),
    )
    cmds = changes.first_wins(cmds.withColumn("reason", reason), ["target_gig", "actor_id", "reviewee"], "duplicate")
    return changes.reserve_ids(t, "review", cmds, "reviews", "review_id", "reserved_id")


def apply_in_order(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply all requests of ``t["commands"]``; returns (seq, action, outcome) and the new tables."""
    registered, made = changes.register_users(t)
    registered = checkpointed(registered)
    since = registered.where("outcome = 'applied'").select("user_id", F.col("seq").alias("since_seq"))
    t = t.replace(users=checkpointed(made["users"]), user_since=since)

    created, made = changes.create_gigs(t)
    created = checkpointed(created)
    born = created.where("outcome = 'applied'").select("gig_id", F.col("seq").alias("born"))
    t = t.replace(gigs=checkpointed(made["gigs"]), gig_skill_required=made["gig_skill_required"])
    deletions = checkpointed(changes.judged_deletions(t.replace(gig_spans=_gig_spans(t["gigs"], born, None))))
    gone = _applied(deletions).select(F.col("target_gig").alias("gig_id"), F.col("seq").alias("gone"))
    t = t.replace(gig_spans=checkpointed(_gig_spans(t["gigs"], born, gone)))
    edits = checkpointed(changes.judged_edits(t))

    # Bids as if every gig stayed open.
    asked = checkpointed(_bid_requests(t))
    bids = checkpointed(_bid_spans(t, asked))
    withdrawals = checkpointed(_withdrawals(t, bids))
    ends = _applied(withdrawals).select(F.col("target_bid").alias("bid_id"), F.col("seq").alias("withdrawn"))
    bids = checkpointed(bids.join(ends, "bid_id", "left").withColumn("until", F.least("gone", F.coalesce("withdrawn", F.lit(END)))))
    bids = checkpointed(bids.where(F.col("made") == START).unionByName(
        bids.where(F.col("made") > START).join(_without_rivals(bids), "made", "left_semi")))

    # The first status event closes a gig; what was bid later never existed.
    accepts = checkpointed(_acceptances(t, bids))
    disputes, dispute_tables = changes.raise_disputes(t)
    disputes = checkpointed(disputes.join(t["commands"].select("seq", "ts").dropDuplicates(["seq"]), "seq"))
    raised = disputes.where("outcome = 'applied'")
    updates = checkpointed(_status_requests(t))
    held = bids.where("status = 'Accepted'").withColumn("since", F.lit(START))
    closed = _applied(accepts).select(F.col("bid_gig").alias("gig_id"), "seq").unionByName(raised.select("gig_id", "seq")).unionByName(
        _applied(_take_part(updates, held)).select(F.col("target_gig").alias("gig_id"), "seq")
    ).groupBy("gig_id").agg(F.min("seq").alias("closed"))
    bids = checkpointed(bids.join(closed, "gig_id", "left").where(F.col("made") < F.coalesce("closed", F.lit(END))).drop("closed"))
    real = bids.select(F.col("bid_id").alias("target_bid"), F.lit(True).alias("real"))
    accepts = checkpointed(_refuse(accepts.join(real, "target_bid", "left"), F.col("real").isNull(), "forbidden"))
    withdrawals = _refuse(withdrawals.join(real, "target_bid", "left"), F.col("real").isNull(), "forbidden")
    asked = asked.join(closed.withColumnRenamed("gig_id", "target_gig"), "target_gig", "left").join(
        bids.select(F.col("bid_id").alias("reserved_id"), F.lit(True).alias("stands"), "made").where(F.col("made") > START).drop("made"),
        "reserved_id", "left")
    asked = checkpointed(_refuse(_refuse(asked, F.col("closed") < F.col("seq"), "gig_unavailable"), F.col("stands").isNull(), "duplicate"))

    # One timeline of statuses per gig.
    first_accept = _applied(accepts).groupBy(F.col("target_bid").alias("bid_id")).agg(F.min("seq").alias("accepted_at"))
    accepted = checkpointed(bids.join(first_accept, "bid_id", "left").withColumn(
        "since", F.when(F.col("status") == "Accepted", F.lit(START)).otherwise(F.col("accepted_at"))).where(F.col("since").isNotNull()))
    updates = checkpointed(_take_part(updates, accepted))
    events = checkpointed(changes.status_events(t, _applied(updates), _applied(accepts), raised))
    updates = checkpointed(changes.finish_statuses(updates, events))
    firing = updates.where("settled").select(F.col("target_gig").alias("gig_id"), "seq", "ts")
    _, ledger = changes.settle(
        t, firing.select("gig_id", F.col("seq").alias("order"), F.col("ts").alias("at")), _settlement_amounts(t, firing, accepted, edits))
    times = _applied(accepts).select("seq", "ts").unionByName(_applied(updates).select("seq", "ts")).unionByName(raised.select("seq", "ts"))
    moves = events.join(times, "seq").select("gig_id", "seq", "ts", "target")

    reviews = checkpointed(_reviews(t, events))
    spans = t["disputes"].select("dispute_id", "gig_id", F.lit(START).alias("born")).unionByName(
        raised.select("dispute_id", "gig_id", F.col("seq").alias("born"))).join(gone, "gig_id", "left").withColumn(
        "gone", F.coalesce("gone", F.lit(END)))
    with_disputes = t.replace(disputes=checkpointed(dispute_tables["disputes"]), dispute_spans=spans)
    resolutions = checkpointed(changes.judged_resolutions(with_disputes))
    _, resolved = changes.apply_resolutions(with_disputes, resolutions)

    new_bids = t["bids"].unionByName(changes.added_bids(_applied(asked)))
    edited = changes.apply_edits(t, edits)[1]
    tables = {
        "users": t["users"], "skills": t["skills"], "user_skills": t["user_skills"],
        "gigs": changes.gigs_after_statuses(t.replace(gigs=edited["gigs"]), moves),
        "gig_skill_required": edited["gig_skill_required"],
        "bids": changes.apply_acceptances(t.replace(bids=new_bids), _applied(accepts))["bids"].join(
            _applied(withdrawals).select(F.col("target_bid").alias("bid_id")), "bid_id", "left_anti"),
        "transactions": ledger,
        "reviews": t["reviews"].unionByName(changes.added_reviews(_applied(reviews))),
        "disputes": resolved["disputes"],
    }
    for name in GIG_TABLES:
        tables[name] = tables[name].join(gone, "gig_id", "left_anti").select(*t[name].columns)
    outcomes = registered.select("seq", F.lit("register").alias("action"), "outcome").unionByName(
        created.select("seq", F.lit("create_gig").alias("action"), "outcome")).unionByName(
        disputes.select("seq", F.lit("dispute").alias("action"), "outcome"))
    for judged in (deletions, edits, asked, withdrawals, accepts, updates, reviews, resolutions):
        outcomes = outcomes.unionByName(judged.select("seq", "action", outcome_of()))
    return outcomes, tables
