"""A brute-force reference: applies request-log commands one at a time, in seq order, in plain Python.

It reads the same Parquet tables through DuckDB and is meant for small table
versions only; tests compare the Spark jobs with it row for row.
"""

from __future__ import annotations

import json
import os
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

TRIM = " \t\n\r\x00\x0b"
REQUIRED = {
    "register": ("name", "email", "department", "batch"),
    "create_gig": ("title", "description", "budget", "deadline", "skills"),
    "edit_gig": ("gig_id", "title", "description", "budget", "deadline"),
    "delete_gig": ("gig_id",),
    "delete_bid": ("bid_id",),
    "create_bid": ("gig_id", "proposed_price", "message"),
    "accept_bid": ("bid_id",),
    "update_status": ("gig_id", "status"),
    "review": ("gig_id", "reviewee_id", "rating", "comment"),
    "dispute": ("gig_id", "reason"),
    "resolve_dispute": ("dispute_id", "resolution"),
}
COLOURS = ("coral", "blue", "mint", "yellow", "navy")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
EMAIL = re.compile(
    r"(?=[^@]{1,64}@)[A-Za-z0-9_%+-]+(\.[A-Za-z0-9_%+-]+)*@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{2,63}"
)
ABSENT = object()


def load(folder: str) -> dict[str, list[dict]]:
    con = duckdb.connect()
    out = {}
    for name in ("users", "skills", "gigs", "gig_skill_required", "bids", "transactions", "reviews", "disputes", "commands"):
        rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
        cols = [d[0] for d in rel.description]
        out[name] = [dict(zip(cols, r)) for r in rel.fetchall()]
    return out


def body_of(text):
    try:
        v = json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def is_missing(v) -> bool:
    return v is ABSENT or v is None or v is False or (isinstance(v, str) and v.strip(TRIM) == "")


def first_missing(body, action):
    for f in REQUIRED[action]:
        if is_missing(body.get(f, ABSENT)):
            return f
    return None


def whole(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str):
        t = v.strip(TRIM)
        if re.fullmatch(r"[+-]?[0-9]+", t):
            n = int(t)
            return n if -(2**63) <= n < 2**63 else None
    return None


def money(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str):
        t = v.strip(TRIM)
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return None
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
    else:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("100000000") else None


def deadline(v):
    if not isinstance(v, str):
        return None
    t = v.strip(TRIM)
    layouts = (
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", (1, 2, 3)),
        (r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", (1, 2, 3)),
        (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (3, 1, 2)),
        (r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", (3, -1, 2)),
        (r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})", (3, -2, 1)),
        (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])", (1, 2, 3)),
    )
    for rx, (yg, mg, dg) in layouts:
        m = re.fullmatch(rx, t)
        if not m:
            continue
        if mg > 0:
            month = int(m.group(mg))
        else:
            name = m.group(-mg).lower()
            month = MONTHS.index(name) + 1 if name in MONTHS else 0
        try:
            return date(int(m.group(yg)), month, int(m.group(dg)))
        except ValueError:
            return None
    return None


def skills_list(v):
    """The list of skill ids when it is an array of JSON integers, else None."""
    if not isinstance(v, list) or any(isinstance(x, bool) or not isinstance(x, int) for x in v):
        return None
    if any(not (-(2**63) <= x < 2**63) for x in v):
        return None
    return v


def distinct_commands(db, action):
    seen = {}
    for c in db["commands"]:
        if c["action"] == action and c["seq"] not in seen:
            seen[c["seq"]] = c
    return [seen[s] for s in sorted(seen)]


class Market:
    def __init__(self, db):
        self.db = db
        self.users = {u["user_id"]: u for u in db["users"]}
        self.skill_ids = {s["skill_id"] for s in db["skills"]}
        self.gigs = {g["gig_id"]: dict(g) for g in db["gigs"]}
        self.bids = {}
        for b in db["bids"]:
            self.bids.setdefault(b["bid_id"], dict(b))
        self.transactions = {}
        for tx in sorted(db["transactions"], key=lambda r: r["transaction_id"]):
            self.transactions.setdefault(tx["gig_id"], dict(tx))

    def actor_ok(self, c):
        return c["actor_id"] is not None and c["actor_id"] in self.users

    def is_admin(self, uid):
        return uid in self.users and self.users[uid]["role_flag"] == "admin"

    def participants(self, gig_id):
        g = self.gigs.get(gig_id)
        if g is None:
            return set()
        out = {g["client_id"]}
        out |= {b["freelancer_id"] for b in self.bids.values() if b["gig_id"] == gig_id and b["status"] == "Accepted"}
        return out


def register(db):
    m = Market(db)
    taken = {u["email"].lower() for u in db["users"] if u["email"] is not None}
    top = max(m.users)
    out = []
    for rank, c in enumerate(distinct_commands(db, "register"), 1):
        b = body_of(c["body"])
        uid = top + rank
        if b is None:
            r = "malformed"
        elif first_missing(b, "register"):
            r = "missing_field"
        elif not (isinstance(b["email"], str) and EMAIL.fullmatch(b["email"])) or whole(b["batch"]) is None:
            r = "invalid_value"
        elif b["email"].lower() in taken:
            r = "duplicate"
        else:
            r = None
            taken.add(b["email"].lower())
        out.append((c["seq"], r or "applied", uid if r is None else None, COLOURS[uid % 5] if r is None else None))
    return out


def _skill_verdict(m, arr):
    ids = [x for x in arr if x > 0]
    if any(x not in m.skill_ids for x in ids):
        return "unknown_reference", ids
    if len(set(ids)) < len(ids):
        return "duplicate", ids
    return None, ids


def create_gigs(db):
    m = Market(db)
    cmds = distinct_commands(db, "create_gig")
    bodies = {c["seq"]: body_of(c["body"]) for c in cmds}
    new_ids = {s: (whole(b.get("new_id")) if b is not None else None) for s, b in bodies.items()}
    new_ids = {s: (v if v is not None and v > 0 else None) for s, v in new_ids.items()}
    ceiling = max([*m.gigs, *[v for s, v in new_ids.items() if v is not None and bodies[s] is not None]])
    auto, n = {}, 0
    for c in cmds:
        if bodies[c["seq"]] is not None and new_ids[c["seq"]] is None:
            n += 1
            auto[c["seq"]] = ceiling + n
    used = set(m.gigs)
    out = []
    for c in cmds:
        b = bodies[c["seq"]]
        gid = None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "create_gig"):
            r = "missing_field"
        elif money(b["budget"]) is None or deadline(b["deadline"]) is None or skills_list(b["skills"]) is None:
            r = "invalid_value"
        else:
            r, ids = _skill_verdict(m, skills_list(b["skills"]))
            nid = new_ids[c["seq"]]
            if r is None and nid is not None and nid in used:
                r = "duplicate"
            if r is None:
                gid = nid if nid is not None else auto[c["seq"]]
                used.add(gid)
        out.append((c["seq"], r or "applied", gid, len(set(x for x in skills_list(b["skills"]) if x > 0)) if r is None else 0))
    return out


def edit_gigs(db):
    m = Market(db)
    out, last_skills = [], {}
    for c in distinct_commands(db, "edit_gig"):
        b = body_of(c["body"])
        gid = whole(b.get("gig_id", ABSENT)) if b is not None else None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "edit_gig"):
            r = "missing_field"
        else:
            present = b.get("skills", ABSENT) not in (ABSENT, None)
            if gid is None or money(b["budget"]) is None or deadline(b["deadline"]) is None or (present and skills_list(b["skills"]) is None):
                r = "invalid_value"
            elif gid not in m.gigs or not (c["actor_id"] == m.gigs[gid]["client_id"] or m.is_admin(c["actor_id"])):
                r = "forbidden"
            else:
                r = None
                if present:
                    r, ids = _skill_verdict(m, skills_list(b["skills"]))
                    if r is None:
                        last_skills[gid] = (c["seq"], sorted(set(ids)))
        out.append((c["seq"], r or "applied", gid))
    return out, sorted((g, s, ids) for g, (s, ids) in last_skills.items())


def delete_gigs(db):
    m = Market(db)
    deleted = set()
    out = []
    for c in distinct_commands(db, "delete_gig"):
        b = body_of(c["body"])
        gid = whole(b.get("gig_id", ABSENT)) if b is not None else None
        counts = (None,) * 5
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "delete_gig"):
            r = "missing_field"
        elif gid is None:
            r = "invalid_value"
        elif gid not in m.gigs or gid in deleted or not (c["actor_id"] == m.gigs[gid]["client_id"] or m.is_admin(c["actor_id"])):
            r = "forbidden"
        else:
            r = None
            deleted.add(gid)

            def n(rows):
                return len({tuple(x.items()) for x in rows if x["gig_id"] == gid})
            counts = (n(db["gig_skill_required"]), len({x["bid_id"] for x in db["bids"] if x["gig_id"] == gid}),
                      n(db["transactions"]), n(db["reviews"]), n(db["disputes"]))
        out.append((c["seq"], r or "applied", gid, *counts))
    return out


def create_bids(db):
    m = Market(db)
    pairs = {(b["gig_id"], b["freelancer_id"]) for b in db["bids"]}
    top = max(m.bids)
    out = []
    for rank, c in enumerate(distinct_commands(db, "create_bid"), 1):
        b = body_of(c["body"])
        bid = None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "create_bid"):
            r = "missing_field"
        elif whole(b["gig_id"]) is None or money(b["proposed_price"]) is None:
            r = "invalid_value"
        else:
            gid = whole(b["gig_id"])
            g = m.gigs.get(gid)
            if g is None or g["status"] != "Open" or g["client_id"] == c["actor_id"]:
                r = "gig_unavailable"
            elif (gid, c["actor_id"]) in pairs:
                r = "duplicate"
            else:
                r = None
                pairs.add((gid, c["actor_id"]))
                bid = top + rank
        out.append((c["seq"], r or "applied", bid))
    return out


def withdraw_bids(db):
    m = Market(db)
    out = []
    for c in distinct_commands(db, "delete_bid"):
        b = body_of(c["body"])
        bid = whole(b.get("bid_id", ABSENT)) if b is not None else None
        status = None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "delete_bid"):
            r = "missing_field"
        elif bid is None:
            r = "invalid_value"
        elif bid not in m.bids or not (c["actor_id"] == m.bids[bid]["freelancer_id"] or m.is_admin(c["actor_id"])):
            r = "forbidden"
        else:
            r = None
            status = m.bids.pop(bid)["status"]
        out.append((c["seq"], r or "applied", bid, status))
    return out


def accept(m, c, b):
    """Apply one acceptance to the state; returns (reason, bid_id, gig_id, rejected)."""
    bid = whole(b.get("bid_id", ABSENT)) if b is not None else None
    if b is None:
        return "malformed", bid, None, None
    if not m.actor_ok(c):
        return "unknown_actor", bid, m.bids[bid]["gig_id"] if bid in m.bids and m.bids[bid]["gig_id"] in m.gigs else None, None
    if first_missing(b, "accept_bid"):
        return "missing_field", bid, None, None
    if bid is None:
        return "invalid_value", None, None, None
    row = m.bids.get(bid)
    g = m.gigs.get(row["gig_id"]) if row else None
    if g is None or c["actor_id"] != g["client_id"]:
        return "forbidden", bid, row["gig_id"] if g is not None else None, None
    rejected = 0
    for other in m.bids.values():
        if other["gig_id"] == row["gig_id"] and other["bid_id"] != bid and other["status"] == "Pending":
            other["status"] = "Rejected"
            rejected += 1
    row["status"] = "Accepted"
    g["status"] = "In Progress"
    return None, bid, row["gig_id"], rejected


def accept_bids(db):
    m = Market(db)
    out = []
    for c in distinct_commands(db, "accept_bid"):
        r, bid, gid, rej = accept(m, c, body_of(c["body"]))
        out.append((c["seq"], r or "applied", bid, gid, rej))
    return out


def expected_amount(m, gid):
    prices = [b["proposed_price"] for b in m.bids.values() if b["gig_id"] == gid and b["status"] == "Accepted"]
    return max(prices) if prices else m.gigs[gid]["budget"]


def update_status(m, c, b, ledger):
    gid = whole(b.get("gig_id", ABSENT)) if b is not None else None
    if b is None:
        return "malformed", gid, None
    if not m.actor_ok(c):
        return "unknown_actor", gid, None
    if first_missing(b, "update_status"):
        return "missing_field", gid, None
    st = b["status"]
    if gid is None or not isinstance(st, str) or st not in ("Submitted", "Completed", "Disputed"):
        return "invalid_value", gid, None
    if c["actor_id"] not in m.participants(gid):
        return "forbidden", gid, None
    g = m.gigs[gid]
    if st == "Disputed" and g["status"] == "Disputed":
        return "no_change", gid, None
    settled = st == "Completed" and g["status"] != "Completed"
    g["status"] = st
    if st == "Submitted":
        g["submitted_at"] = c["ts"]
    if st == "Completed":
        g["completed_at"] = c["ts"]
    if settled:
        if gid in m.transactions:
            m.transactions[gid]["completed_at"] = c["ts"]
        else:
            m.transactions[gid] = {"gig_id": gid, "amount": expected_amount(m, gid), "payment_status": "Pending", "completed_at": c["ts"]}
        ledger.append(gid)
    return None, gid, settled


def update_statuses(db):
    m = Market(db)
    out, ledger = [], []
    for c in distinct_commands(db, "update_status"):
        r, gid, settled = update_status(m, c, body_of(c["body"]), ledger)
        out.append((c["seq"], r or "applied", gid, settled))
    return out, m


def add_reviews(db):
    m = Market(db)
    seen = {(r["gig_id"], r["reviewer_id"], r["reviewee_id"]) for r in db["reviews"]}
    top = max(r["review_id"] for r in db["reviews"])
    out = []
    for rank, c in enumerate(distinct_commands(db, "review"), 1):
        b = body_of(c["body"])
        rid = None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "review"):
            r = "missing_field"
        elif whole(b["gig_id"]) is None or whole(b["reviewee_id"]) is None or whole(b["rating"]) is None or not 1 <= whole(b["rating"]) <= 5:
            r = "invalid_value"
        elif whole(b["gig_id"]) not in m.gigs or m.gigs[whole(b["gig_id"])]["status"] != "Completed":
            r = "gig_not_completed"
        elif whole(b["reviewee_id"]) not in m.users:
            r = "unknown_reference"
        elif (whole(b["gig_id"]), c["actor_id"], whole(b["reviewee_id"])) in seen:
            r = "duplicate"
        else:
            r = None
            seen.add((whole(b["gig_id"]), c["actor_id"], whole(b["reviewee_id"])))
            rid = top + rank
        out.append((c["seq"], r or "applied", rid))
    return out


def raise_disputes(db):
    m = Market(db)
    top = max(d["dispute_id"] for d in db["disputes"])
    out = []
    for rank, c in enumerate(distinct_commands(db, "dispute"), 1):
        b = body_of(c["body"])
        gid = whole(b.get("gig_id", ABSENT)) if b is not None else None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "dispute"):
            r = "missing_field"
        elif gid is None:
            r = "invalid_value"
        elif gid not in m.gigs:
            r = "unknown_reference"
        else:
            r = None
        out.append((c["seq"], r or "applied", top + rank if r is None else None, gid))
    return out


def resolve_disputes(db):
    m = Market(db)
    known = {d["dispute_id"] for d in db["disputes"]}
    changed, rejects = {}, []
    for c in distinct_commands(db, "resolve_dispute"):
        b = body_of(c["body"])
        did = whole(b.get("dispute_id", ABSENT)) if b is not None else None
        if b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, "resolve_dispute"):
            r = "missing_field"
        elif did is None:
            r = "invalid_value"
        elif did not in known:
            r = "unknown_reference"
        else:
            r = None
            changed[did] = (did, c["seq"], b["resolution"] if isinstance(b["resolution"], str) else json.dumps(b["resolution"]), c["actor_id"], c["ts"])
        if r:
            rejects.append((c["seq"], "resolve_dispute", r))
    return sorted(changed.values()), rejects


def dispute(m, c, b):
    gid = whole(b.get("gig_id", ABSENT)) if b is not None else None
    if b is None:
        return "malformed", gid
    if not m.actor_ok(c):
        return "unknown_actor", gid
    if first_missing(b, "dispute"):
        return "missing_field", gid
    if gid is None:
        return "invalid_value", gid
    if gid not in m.gigs:
        return "unknown_reference", gid
    m.gigs[gid]["status"] = "Disputed"
    return None, gid


def accept_and_settle(db, with_disputes=False):
    """Acceptances and status requests (and disputes) applied together in seq order."""
    m = Market(db)
    cmds = distinct_commands(db, "accept_bid") + distinct_commands(db, "update_status")
    if with_disputes:
        cmds += distinct_commands(db, "dispute")
    cmds = sorted(cmds, key=lambda c: c["seq"])
    out, ledger = [], []
    for c in cmds:
        b = body_of(c["body"])
        if c["action"] == "accept_bid":
            r, bid, gid, rej = accept(m, c, b)
            out.append((c["seq"], "accept_bid", r or "applied", gid, None))
        elif c["action"] == "dispute":
            r, gid = dispute(m, c, b)
            out.append((c["seq"], "dispute", r or "applied", gid, None))
        else:
            r, gid, settled = update_status(m, c, b, ledger)
            out.append((c["seq"], "update_status", r or "applied", gid, settled))
    return out, m


def apply_log(db):
    """All requests of the log, one at a time in seq order; returns (outcomes, the market after them)."""
    m = Market(db)
    seen = {}
    for c in db["commands"]:
        seen.setdefault(c["seq"], c)
    of = {a: [c for c in distinct_commands(db, a)] for a in REQUIRED}
    rank = {c["seq"]: i for cmds in of.values() for i, c in enumerate(cmds, 1)}
    made_gigs = {s: (gid, r) for s, r, gid, _ in create_gigs({**db, "users": [*db["users"], *(
        {"user_id": u, "role_flag": "student"} for _, r, u, _ in register(db) if r == "applied")]})}
    joined = {s: (r, uid) for s, r, uid, _ in register(db)}
    top = {"create_bid": max(m.bids, default=0), "review": max((r["review_id"] for r in db["reviews"]), default=0),
           "dispute": max((d["dispute_id"] for d in db["disputes"]), default=0)}
    skills = {}
    for r in db["gig_skill_required"]:
        skills.setdefault(r["gig_id"], set()).add(r["skill_id"])
    m.skills, m.reviews = skills, {r["review_id"]: (r["gig_id"], r["reviewer_id"], r["reviewee_id"]) for r in db["reviews"]}
    m.disputes = {d["dispute_id"]: dict(d) for d in db["disputes"]}
    out = []
    for seq in sorted(seen):
        c = seen[seq]
        a = c["action"]
        if a not in REQUIRED:
            continue
        b = body_of(c["body"])

        def field(name):
            return whole(b.get(name, ABSENT))
        if a == "register":
            r, uid = joined[seq]
            if r == "applied":
                m.users[uid] = {"user_id": uid, "role_flag": "student"}
        elif b is None:
            r = "malformed"
        elif not m.actor_ok(c):
            r = "unknown_actor"
        elif first_missing(b, a):
            r = "missing_field"
        elif a == "create_gig":
            gid, r = made_gigs[seq]
            if r == "applied":
                m.gigs[gid] = {"gig_id": gid, "client_id": c["actor_id"], "status": "Open", "budget": money(b["budget"]),
                               "title": b["title"], "submitted_at": None, "completed_at": None}
                m.skills[gid] = {x for x in b["skills"] if x > 0}
        elif a in ("edit_gig", "delete_gig"):
            gid, r = field("gig_id"), "applied"
            ids = b.get("skills") if a == "edit_gig" else None
            if gid is None or a == "edit_gig" and (
                    money(b["budget"]) is None or deadline(b["deadline"]) is None or ids is not None and skills_list(ids) is None):
                r = "invalid_value"
            elif gid not in m.gigs or not (c["actor_id"] == m.gigs[gid]["client_id"] or m.is_admin(c["actor_id"])):
                r = "forbidden"
            elif a == "edit_gig":
                r = (_skill_verdict(m, ids)[0] if ids is not None else None) or "applied"
                if r == "applied":
                    m.gigs[gid] |= {"budget": money(b["budget"]), "title": b["title"]}
                    if ids is not None:
                        m.skills[gid] = {x for x in ids if x > 0}
            else:
                del m.gigs[gid]
                m.skills.pop(gid, None)
                m.transactions.pop(gid, None)
                m.bids = {k: x for k, x in m.bids.items() if x["gig_id"] != gid}
                m.reviews = {k: x for k, x in m.reviews.items() if x[0] != gid}
                m.disputes = {k: x for k, x in m.disputes.items() if x["gig_id"] != gid}
        elif a == "create_bid":
            gid, r = field("gig_id"), "applied"
            g = m.gigs.get(gid)
            if gid is None or money(b["proposed_price"]) is None:
                r = "invalid_value"
            elif g is None or g["status"] != "Open" or g["client_id"] == c["actor_id"]:
                r = "gig_unavailable"
            elif any(x["gig_id"] == gid and x["freelancer_id"] == c["actor_id"] for x in m.bids.values()):
                r = "duplicate"
            else:
                bid = top[a] + rank[seq]
                m.bids[bid] = {"bid_id": bid, "gig_id": gid, "freelancer_id": c["actor_id"], "status": "Pending",
                               "proposed_price": money(b["proposed_price"])}
        elif a == "delete_bid":
            bid, r = field("bid_id"), "applied"
            if bid is None:
                r = "invalid_value"
            elif bid not in m.bids or not (c["actor_id"] == m.bids[bid]["freelancer_id"] or m.is_admin(c["actor_id"])):
                r = "forbidden"
            else:
                del m.bids[bid]
        elif a == "accept_bid":
            r = accept(m, c, b)[0] or "applied"
        elif a == "update_status":
            r = update_status(m, c, b, [])[0] or "applied"
        elif a == "dispute":
            r = dispute(m, c, b)[0] or "applied"
            if r == "applied":
                m.disputes[top[a] + rank[seq]] = {"gig_id": field("gig_id"), "status": "Open"}
        elif a == "review":
            key, r = (field("gig_id"), c["actor_id"], field("reviewee_id")), "applied"
            if None in key or field("rating") is None or not 1 <= field("rating") <= 5:
                r = "invalid_value"
            elif key[0] not in m.gigs or m.gigs[key[0]]["status"] != "Completed":
                r = "gig_not_completed"
            elif key[2] not in m.users:
                r = "unknown_reference"
            elif key in m.reviews.values():
                r = "duplicate"
            else:
                m.reviews[top[a] + rank[seq]] = key
        else:
            did = field("dispute_id")
            r = "invalid_value" if did is None else "applied" if did in m.disputes else "unknown_reference"
            if r == "applied":
                m.disputes[did] |= {"status": "Resolved", "resolved_by": c["actor_id"]}
        out.append((seq, a, r))
    return out, m
