"""Bulk change jobs equal applying the same commands one at a time (the brute-force reference)."""

import pytest

from gigloom.operators import changes
from gigloom.sources.tables import load_tables
from tests import sequential as S
from tests.compare import same_rows, spark_rows

CASES = {
    "register_users": (lambda t: changes.register_users(t)[0], S.register),
    "create_gigs": (lambda t: changes.create_gigs(t)[0], S.create_gigs),
    "edit_gigs": (lambda t: changes.edit_gigs(t)[0], lambda db: S.edit_gigs(db)[0]),
    "replace_gig_skills": (lambda t: changes.replace_gig_skills(t)[0], lambda db: S.edit_gigs(db)[1]),
    "delete_gigs": (lambda t: changes.delete_gigs(t)[0], S.delete_gigs),
    "create_bids": (lambda t: changes.create_bids(t)[0], S.create_bids),
    "withdraw_bids": (lambda t: changes.withdraw_bids(t)[0], S.withdraw_bids),
    "accept_bids": (lambda t: changes.accept_bids(t)[0], S.accept_bids),
    "update_statuses": (lambda t: changes.update_statuses(t)[0], lambda db: S.update_statuses(db)[0]),
    "add_reviews": (lambda t: changes.add_reviews(t)[0], S.add_reviews),
    "raise_disputes": (lambda t: changes.raise_disputes(t)[0], S.raise_disputes),
    "resolve_disputes": (lambda t: changes.resolve_disputes(t)[0], lambda db: S.resolve_disputes(db)[0]),
}


def _tuples(rows):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_equals_one_at_a_time(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got_fn, want_fn = CASES[name]
    ok, msg = same_rows(spark_rows(got_fn(load_tables(spark, folder))), _tuples(want_fn(S.load(folder))))
    assert ok, msg


def test_status_updates_leave_ledger_consistent(spark, small):
    """After the status job, the written ledger holds what the one-at-a-time reference holds."""
    t = load_tables(spark, small)
    _, tables = changes.update_statuses(t)
    _, market = S.update_statuses(S.load(small))
    got = {r["gig_id"]: (r["amount"], r["completed_at"]) for r in tables["transactions"].collect()}
    want = {g: (tx["amount"], tx["completed_at"]) for g, tx in market.transactions.items()}
    assert got == want
    gigs = {r["gig_id"]: (r["status"], r["submitted_at"], r["completed_at"]) for r in tables["gigs"].collect()}
    assert gigs == {g: (x["status"], x["submitted_at"], x["completed_at"]) for g, x in market.gigs.items()}


@pytest.mark.parametrize("scale,disputes", [("sf0.001", False), ("odd", False), ("sf0.001", True), ("odd", True)])
def test_accept_and_settle_equals_one_at_a_time(spark, data_dir, scale, disputes):
    folder = f"{data_dir}/{scale}"
    out, tables = changes.accept_and_settle(load_tables(spark, folder), with_disputes=disputes)
    want, market = S.accept_and_settle(S.load(folder), with_disputes=disputes)
    ok, msg = same_rows(spark_rows(out), want)
    assert ok, msg
    ledger = {r["gig_id"]: (r["amount"], r["completed_at"]) for r in tables["transactions"].collect()}
    assert ledger == {g: (tx["amount"], tx["completed_at"]) for g, tx in market.transactions.items()}
    statuses = {r["gig_id"]: (r["status"], r["completed_at"]) for r in tables["gigs"].collect()}
    assert statuses == {g: (x["status"], x["completed_at"]) for g, x in market.gigs.items()}
    assert {r["bid_id"]: r["status"] for r in tables["bids"].collect()} == {b: x["status"] for b, x in market.bids.items()}
