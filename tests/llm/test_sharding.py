import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest

from gigloom.llm import sharding


def test_matrix_fills_shards_evenly():
    matrix = sharding.communication_matrix([5, 0, 100, 3], 8, 1)
    assert [sum(row) for row in matrix] == [5, 0, 100, 3]
    assert sorted(Counter(map(sum, zip(*matrix))).items()) == [(13, 4), (14, 4)]


def test_matrix_of_a_hundred_billion_rows():
    rows = [20_000_000_000, 0, 79_999_999_999, 1]
    matrix = sharding.communication_matrix(rows, 8, 1)
    assert [sum(row) for row in matrix] == rows
    assert set(map(sum, zip(*matrix))) == {12_500_000_000}
    # Within six standard deviations of an even split.
    assert all(0 < abs(sent - 2_500_000_000) < 6 * 42_000 for sent in matrix[0])


def test_counts_follow_the_hypergeometric_law():
    draw, times = np.random.default_rng(3), 20_000
    seen = Counter(sharding._hypergeometric(draw, 7, 9, 6) for _ in range(times))
    for k in range(7):
        chance = comb(7, k) * comb(9, 6 - k) / comb(16, 6)
        assert abs(seen[k] - times * chance) < 5 * (times * chance) ** 0.5 + 1


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_exact_sizes_and_gapless_slots(spark, n):
    # Made-up rows: a third alike, some null, a column named like one of the result.
    docs = spark.range(0, n, 1, 5).selectExpr("if(id % 3 = 0, 1, id) id", "if(id % 7 = 0, null, id) shard")
    rows = sharding.shuffle_into_shards(docs, 8).select("row.id", "row.shard", "shard", "slot").collect()
    assert Counter((r[0], r[1]) for r in rows) == Counter((r.id, r.shard) for r in docs.collect())
    sizes = Counter(r[2] for r in rows)
    assert max(sizes.values(), default=0) - min((sizes[k] for k in range(8)), default=0) <= 1
    for shard, size in sizes.items():
        assert sorted(r[3] for r in rows if r[2] == shard) == list(range(size))


def test_shuffle_is_uniform(spark):
    # Whether two neighbours of the input end in one shard is as likely as chance allows.
    rows = sharding.shuffle_into_shards(spark.range(0, 8000, 1, 4), 8).select("row.id", "shard", "slot").collect()
    shard = {r.id: r.shard for r in rows}
    together = sum(shard[k] == shard[k + 1] for k in range(7999))
    assert abs(together - 1000) < 150
    firsts = sum(r.slot < 500 for r in rows if r.id < 4000)
    assert abs(firsts - 2000) < 200


@pytest.mark.parametrize("texts", [[], ["", None, "é", "same", "same"] + ["long " * 50_000] * 4])
def test_shards_hold_the_whole_documents(spark, tmp_path, texts):
    docs = spark.createDataFrame([(k, text, k) for k, text in enumerate(texts)], "doc_id long, text string, slot int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.sharded_documents_report(spark, str(tmp_path)).collect()
    encoded = [(text or "").encode() for text in texts]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (k, len(text) + 1, zlib.crc32(text)) for k, text in enumerate(encoded)]
    places = [(r.shard, r.slot) for r in rows]
    assert len(set(places)) == len(texts)
    stored = sharding.write_shards(docs, str(tmp_path / "shards"), 8)
    assert sorted(r.row.text or "" for r in stored.collect()) == sorted(text or "" for text in texts)
    assert sorted((r.shard, r.slot) for r in stored.collect()) == sorted(places)
