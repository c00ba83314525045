"""Matching, skill mentions, price quartiles and status periods against small versions of their own."""

import re
from collections import Counter

import pytest

from gigloom.operators import history, matching, metrics
from gigloom.schemas import SCHEMAS
from gigloom.sources.tables import Tables, load_tables
from tests.compare import duck, same_rows, spark_rows, sql_rows


@pytest.mark.parametrize("narrow", [8, 2])
def test_wide_and_narrow_skill_sets_match_alike(spark, medium, monkeypatch, narrow):
    monkeypatch.setattr(matching, "NARROW_SET", narrow)
    ok, msg = same_rows(spark_rows(matching.match_freelancers(load_tables(spark, medium))), sql_rows(duck(medium), matching.MATCHED_FREELANCERS_SQL))
    assert ok, msg


def mentions(gigs, required, skills):
    """Every skill name tried at every word of every text."""
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    names = {i: words(name) for i, name in skills}
    found = Counter()
    for gig, *texts in gigs:
        has = [names[s] for g, s in required if g == gig and s in names]
        for text in map(words, texts):
            for skill, name in names.items():
                if name and name not in has:
                    found[gig, skill] += sum(text[i:i + len(name)] == name for i in range(len(text)))
    return sorted((*k, n) for k, n in found.items() if n)


def columns(spark, folder, table, *names):
    return [tuple(r) for r in load_tables(spark, folder)[table].select(*names).collect()]


def test_named_skills_equal_brute_force(spark, small):
    want = mentions(columns(spark, small, "gigs", "gig_id", "title", "description"), columns(spark, small, "gig_skill_required", "gig_id", "skill_id"),
                    columns(spark, small, "skills", "skill_id", "skill_name"))
    assert sorted(spark_rows(matching.suggest_gig_skills(load_tables(spark, small)))) == want


def test_names_in_awkward_texts(spark):
    # Made-up texts: case, punctuation, accents, overlapping names, names across title and description, required skills.
    skills = [(1, "Web Design"), (2, "web  design!"), (3, "Design"), (4, "Café Art"), (5, "?!"), (6, "a a")]
    gigs = [(1, "WEB-design, web design", "cafe art"), (2, "web", "design"), (3, "", "café_ART a a a"), (4, "Web design", None), (5, "webdesign", "")]
    required = [(4, 1), (4, 1), (3, 99)]
    frame = lambda name, rows, cols: spark.createDataFrame(rows, cols)
    t = Tables(spark, frames={"skills": frame("skills", skills, "skill_id long, skill_name string"),
                              "gigs": frame("gigs", gigs, "gig_id long, title string, description string"),
                              "gig_skill_required": frame("gig_skill_required", required, "gig_id long, skill_id long")})
    got = sorted(spark_rows(matching.suggest_gig_skills(t)))
    assert got == mentions(gigs, required, skills)
    assert (1, 1, 2) in got and (3, 6, 2) in got and not any(s == 1 for g, s, _ in got if g in (2, 4, 5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_market_report(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r[0]: r[1:] for r in spark_rows(metrics.skill_market_report(load_tables(spark, folder)))}
    want = {r[0]: r[1:] for r in sql_rows(duck(folder), metrics.SKILL_MARKET_SQL)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:4] == row[:4] and got[key][4:] == pytest.approx(row[4:])


def test_status_periods_in_any_input_order(spark, small):
    t = load_tables(spark, small)
    log = t["gig_status_log"]
    again = history.gig_status_history(t.replace(gig_status_log=log.orderBy("new_status", "change_id").union(log.limit(50))))
    assert sorted(map(repr, spark_rows(again))) == sorted(map(repr, spark_rows(history.gig_status_history(t))))


def test_status_periods_of_one_gig(spark):
    # Made-up changes: a repeat, a tie, a deletion and a return, given out of order.
    day = "2025-03-%02d 10:00:00"
    changes = [(5, "Completed", day % 9), (1, "Open", day % 1), (2, "Open", day % 2), (3, "Submitted", day % 3), (4, "In Progress", day % 3),
               (6, None, day % 10), (7, None, day % 11), (8, "Open", day % 12), (1, "Open", day % 1)]
    log = spark.createDataFrame([(c, 7, None, s, at) for c, s, at in changes], "change_id long, gig_id long, old_status string, new_status string, at string")
    log = log.selectExpr("change_id", "gig_id", "old_status", "new_status", "cast(at as timestamp_ntz) changed_at")
    assert log.schema == SCHEMAS["gig_status_log"]
    got = [(r.status, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in history.gig_status_history(Tables(spark, frames={"gig_status_log": log})).orderBy("valid_from").collect()]
    assert got == [("Open", 1, 3), ("In Progress", 3, 9), ("Completed", 9, 10), ("Open", 12, None)]
