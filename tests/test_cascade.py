"""Purge counts equal a brute-force count in DuckDB over the distinct rows of each table."""

from gigloom.operators.cascade import cascade_delete
from gigloom.sources.tables import load_tables
from tests.compare import duck


def test_purge_counts_match_brute_force(spark, small):
    ids = "(1, 3)"
    out, new = cascade_delete(load_tables(spark, small), "users", [1, 3])
    got = {r.table_name: (r.rows_removed, r.rows_nulled) for r in out.collect()}
    con = duck(small)
    gone = f"(SELECT gig_id FROM gigs WHERE client_id IN {ids})"

    def n(table, cond):
        return con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {cond}").fetchone()[0]

    want = {
        "users": n("users", f"user_id IN {ids}"),
        "skills": 0,
        "user_skills": n("user_skills", f"user_id IN {ids}"),
        "gigs": n("gigs", f"client_id IN {ids}"),
        "gig_skill_required": n("gig_skill_required", f"gig_id IN {gone}"),
        "bids": n("bids", f"gig_id IN {gone} OR freelancer_id IN {ids}"),
        "transactions": n("transactions", f"gig_id IN {gone}"),
        "reviews": n("reviews", f"gig_id IN {gone} OR reviewer_id IN {ids} OR reviewee_id IN {ids}"),
        "disputes": n("disputes", f"gig_id IN {gone} OR raised_by IN {ids}"),
    }
    assert {k: v[0] for k, v in got.items()} == want
    nulled = n("disputes", f"NOT (gig_id IN {gone} OR raised_by IN {ids}) AND resolved_by IN {ids}")
    assert got["disputes"][1] == nulled
    assert new["disputes"].where("resolved_by IN (1, 3)").count() == 0
    assert new["users"].where("user_id IN (1, 3)").count() == 0
