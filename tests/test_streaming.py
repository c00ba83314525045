"""The streaming market totals equal the batch totals, across micro-batches and a restart."""

import os
import tempfile

from gigloom.sources.tables import read_table
from gigloom.streaming.market_stats import MARKET_TOTALS_AFTER_FEED_SQL, batch_market_stats, run_market_stats_stream
from tests.compare import duck, sql_rows


def _split_log(spark, folder, parts):
    """A copy of the tables where the change feed is a folder of ``parts`` files."""
    work = tempfile.mkdtemp(prefix="stream-")
    read_table(spark, folder, "gigs").write.parquet(os.path.join(work, "gigs.parquet"))
    log = read_table(spark, folder, "gig_status_log").orderBy("change_id").collect()
    chunk = (len(log) + parts - 1) // parts
    files = []
    for i in range(parts):
        rows = log[i * chunk:(i + 1) * chunk]
        files.append(spark.createDataFrame(rows, read_table(spark, folder, "gig_status_log").schema))
    return work, files


def _add(df, work, i):
    staging = os.path.join(work, "staging", str(i))
    df.coalesce(1).write.parquet(staging)
    target = os.path.join(work, "gig_status_log.parquet")
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), os.path.join(target, f"part-{i}.parquet"))


def test_stream_equals_batch_across_restart(spark, small):
    work, files = _split_log(spark, small, 3)
    state = os.path.join(work, "state")
    _add(files[0], work, 0)
    _add(files[1], work, 1)
    run_market_stats_stream(spark, work, state, max_files_per_trigger=1).collect()
    _add(files[2], work, 2)
    got = tuple(run_market_stats_stream(spark, work, state, max_files_per_trigger=1).first())
    want = tuple(batch_market_stats(read_table(spark, small, "gigs"), read_table(spark, small, "gig_status_log")).first())
    assert got == want
    assert [got] == sql_rows(duck(small), MARKET_TOTALS_AFTER_FEED_SQL)
