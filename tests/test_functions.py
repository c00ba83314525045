"""Column helpers: deadlines, LIKE patterns, exact rounding, emails and order-dependent steps."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gigloom.functions import numbers
from gigloom.functions.dates import parse_deadline
from gigloom.functions.numbers import half_up_ratio
from gigloom.functions.ordering import first_per_key, previous_in_group, rank_by, running_max_before
from gigloom.functions.text import initials, like_regex
from gigloom.operators.quality import is_well_formed_email


def test_deadline_layouts(spark):
    cases = {
        "2026-08-05": date(2026, 8, 5), "2026/8/5": date(2026, 8, 5), "8/5/2026": date(2026, 8, 5),
        "Aug 5, 2026": date(2026, 8, 5), "aug 05, 2026": date(2026, 8, 5), "5 AUG 2026": date(2026, 8, 5),
        "2026-08-05 13:45:00": date(2026, 8, 5), " \t2026-08-05\n": date(2026, 8, 5),
        "2026-02-30": None, "next friday": None, "": None, "2026-08-05 25:00:00": None, "Sept 5, 2026": None,
        "2024-02-29": date(2024, 2, 29), "2023-02-29": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", parse_deadline(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_like_pattern_has_no_escape(spark):
    df = spark.createDataFrame([("50% off",), ("a_b",), ("axb",), ("back\\slash",), ("line\nbreak",)], "s string")

    def hits(p):
        return {r.s for r in df.where(F.col("s").rlike(like_regex(p))).collect()}

    assert hits("%\\%") == {"back\\slash"}
    assert hits("%a_b%") == {"a_b", "axb"}
    assert hits("%0%%") == {"50% off"}
    assert hits("%line%") == {"line\nbreak"}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "x long, n long")
    got = [r.q for r in df.select(half_up_ratio(F.col("x"), F.col("n"), 100).alias("q")).collect()]
    assert got == [(200 * x + n) // (2 * n) for x, n in pairs]


def test_initials(spark):
    df = spark.createDataFrame([("Ana Bell",), ("  Ana  Bell ",), ("",), ("Ünal Öz",)], "n string")
    assert [r.i for r in df.select(initials(F.col("n")).alias("i")).collect()] == ["AB", "AB", "", "ÜÖ"]


def test_email_form(spark):
    # Made-up addresses for the test.
    good = ["a@b.co", "first.last+tag@mail.uni.example", "x_y%z@a-b.example"]
    bad = ["a@@b.co", "ab.co", " a@b.co", "a@b.c", ".a@b.co", "a.@b.co", "a..b@c.co", "é@b.co", "a@-b.co", "a@b.co\n", "a" * 65 + "@b.co"]
    df = spark.createDataFrame([(e,) for e in good + bad], "e string")
    ok = {r.e: r.ok for r in df.select("e", is_well_formed_email(F.col("e")).alias("ok")).collect()}
    assert all(ok[e] for e in good) and not any(ok[e] for e in bad)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 500), min_size=1, max_size=60, unique=True), st.integers(1, 4))
def test_rank_is_partition_independent(spark, seqs, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    got = {r.seq: r.rank for r in rank_by(df, "seq", "rank", width=7).collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs), 1)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 9)), min_size=1, max_size=40))
def test_bucketed_lag_and_running_max_equal_plain_windows(spark, rows):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, seq long, v long")
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select(
        "seq", F.lag("v").over(w).alias("p"), F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")
    )
    lagged = previous_in_group(df, "k", "seq", "v", "p", width=3)
    maxed = running_max_before(df, "k", "seq", "v", "m", width=3)
    assert {r.seq: r.p for r in lagged.collect()} == {r.seq: r.p for r in want.collect()}
    assert {r.seq: r.m for r in maxed.collect()} == {r.seq: r.m for r in want.collect()}


def test_first_per_key_handles_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 4), ("b", 5)], "k string, seq long")
    got = {r.seq: r.win for r in first_per_key(df, ["k"], "seq", "win").collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_sql_rating_function_matches_operator(spark, small):
    from gigloom.functions.sql_functions import register_rating_function
    from gigloom.operators.metrics import average_rating
    from gigloom.sources.tables import load_tables

    t = load_tables(spark, small)
    register_rating_function(spark, t["reviews"])
    t["users"].createOrReplaceTempView("gigloom_users")
    got = {r.user_id: r.r for r in spark.sql("SELECT user_id, average_rating_of(user_id) AS r FROM gigloom_users").collect()}
    assert got == {r.user_id: r.average_rating for r in average_rating(t).collect()}


def test_money_rounds_once(spark):
    # Made-up amounts just below and at half a cent.
    texts = {"12.34499999999999": "12.34", "12.345": "12.35", "12.3449999999999999999999999999999999": "12.34",
             "-0.005": "-0.01", "99999999.994": "99999999.99", "99999999.995": None, "1e3": "1000.00", "x": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", numbers.money(F.lit("string"), F.col("t")).cast("string").alias("m")).collect()
    assert {r.t: r.m for r in rows} == texts
