"""The mixed-log job equals applying its requests one at a time; single-action logs equal their own job."""

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gigloom.operators import changes
from gigloom.plans.command_log import apply_log
from gigloom.schemas import MARKET_TABLES, SCHEMAS
from gigloom.sources.tables import load_tables, read_table, table_path
from gigloom.streaming.command_log import latest_tables, run_command_stream
from tests import sequential as S
from tests.compare import same_rows, spark_rows


def command_rows(spark, folder, log):
    """One of the two request logs of a folder; of deliveries that differ under one seq, the first to arrive."""
    rows = spark.read.parquet(os.path.join(folder, f"{log}.parquet"))
    if "arrival_no" in rows.columns:
        first = rows.groupBy("seq").agg(F.min("arrival_no").alias("arrival_no"))
        rows = rows.join(first, ["seq", "arrival_no"])
    return rows.select("seq", "ts", "action", "actor_id", "body")


@pytest.mark.parametrize("scale,log", [("sf0.001", "commands"), ("odd", "commands"), ("sf0.001", "command_feed"), ("odd", "command_feed")])
def test_mixed_log_equals_one_at_a_time(spark, data_dir, scale, log):
    folder = f"{data_dir}/{scale}"
    commands = command_rows(spark, folder, log)
    outcomes, tables = apply_log(load_tables(spark, folder), commands)
    db = S.load(folder)
    db["commands"] = [r.asDict() for r in commands.collect()]
    want, market = S.apply_log(db)
    ok, msg = same_rows(spark_rows(outcomes.where(F.col("action").isin(*S.REQUIRED))), want)
    assert ok, msg
    assert outcomes.count() == commands.select("seq").distinct().count()

    def held(name, key, *columns):
        return {r[key]: tuple(r[c] for c in columns) for r in tables[name].collect()}

    def kept(rows, *columns):
        return {k: tuple(r[c] for c in columns) for k, r in rows.items()}
    gig = ("client_id", "title", "status", "budget", "submitted_at", "completed_at")
    assert held("gigs", "gig_id", *gig) == kept(market.gigs, *gig)
    bid = ("gig_id", "freelancer_id", "status", "proposed_price")
    assert held("bids", "bid_id", *bid) == kept(market.bids, *bid)
    assert held("transactions", "gig_id", "amount", "completed_at") == kept(market.transactions, "amount", "completed_at")
    assert held("reviews", "review_id", "gig_id", "reviewer_id", "reviewee_id") == market.reviews
    assert held("disputes", "dispute_id", "gig_id", "status") == kept(market.disputes, "gig_id", "status")
    assert set(held("users", "user_id")) == set(market.users)
    links = {(r.gig_id, r.skill_id) for r in tables["gig_skill_required"].collect()}
    assert links == {(g, s) for g, ids in market.skills.items() for s in ids}


def test_single_action_log_equals_its_own_job(spark, small):
    t = load_tables(spark, small)
    only_bids = read_table(spark, small, "commands").where(F.col("action") == "create_bid")
    outcomes, tables = apply_log(t, only_bids)
    direct, direct_tables = changes.create_bids(t.replace(commands=only_bids))
    got = spark_rows(outcomes.select("seq", "outcome"))
    want = spark_rows(direct.select("seq", "outcome"))
    assert same_rows(got, want)[0]
    assert same_rows(spark_rows(tables["bids"]), spark_rows(direct_tables["bids"]))[0]


class LogFolder:
    """A folder with the tables of another one and a request log that grows file by file."""

    def __init__(self, spark, path, tables):
        self.spark, self.path, self.root, self.parts = spark, str(path), str(path / "state"), 0
        for name in MARKET_TABLES:
            tables[name].write.parquet(table_path(self.path, name))
        os.makedirs(table_path(self.path, "commands"))

    def add(self, rows):
        staging = os.path.join(self.path, "staging", str(self.parts))
        self.spark.createDataFrame(rows, SCHEMAS["commands"]).coalesce(1).write.parquet(staging)
        part, = (n for n in os.listdir(staging) if n.endswith(".parquet"))
        os.rename(os.path.join(staging, part), os.path.join(table_path(self.path, "commands"), f"part-{self.parts}.parquet"))
        self.parts += 1

    def run(self, **options):
        return run_command_stream(self.spark, self.path, self.root, max_files_per_trigger=1, **options)


def test_stream_in_arrival_order_equals_the_whole_log(spark, small, tmp_path):
    """Late, repeated and unreadable requests included; no request is later than the allowed delay."""
    rows = spark.read.parquet(os.path.join(small, "command_feed.parquet")).orderBy("arrival_no").collect()
    # New gigs that ask for no id are numbered above all ids that the log names, which a stream can't know yet.
    rows = [r for r in rows if r.action != "create_gig" or '"new_id"' in r.body]
    newest, delay = rows[0].ts, timedelta(0)
    for r in rows:
        newest = max(newest, r.ts)
        delay = max(delay, newest - r.ts)
    deliveries = [tuple(r)[1:] for r in rows]
    log = LogFolder(spark, tmp_path, load_tables(spark, small))
    third = len(rows) // 3
    log.add(deliveries[:2 * third])
    log.run(delay=delay)
    assert 0 < log.run(delay=delay).count() < 2 * third
    log.add(deliveries[2 * third:])
    streamed = log.run(delay=delay, close=True)

    outcomes, tables = apply_log(load_tables(spark, small), spark.createDataFrame(deliveries, SCHEMAS["commands"]))
    got, want = (Counter(spark_rows(df.select("seq", "action", "outcome"))) for df in (streamed, outcomes))
    # A request delivered again in a later batch has a second outcome.
    assert not want - got and {outcome for _, _, outcome in got - want} <= {"duplicate"}
    final = latest_tables(spark, log.root)
    for name in MARKET_TABLES:
        ok, msg = same_rows(spark_rows(final[name]), spark_rows(tables[name].select(*final[name].columns)))
        assert ok, f"{name}: {msg}"


def files_below(folder):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(folder) for n in names}
