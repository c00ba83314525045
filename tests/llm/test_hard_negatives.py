import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from gigloom.llm import hard_negatives


def brute_force(rows, every):
    """The rule applied pair by pair, in Python integers."""
    usable = {}
    for vec, label, x in rows:
        if label is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            usable[vec] = (label, [math.floor(256 * c) for c in x])
    out = []
    for anchor, (label, x) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), other, own) for other, (own, y) in usable.items()
                        if other != anchor and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, other) for n, other, own in scored if own != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, k, other, -p, -n) for k, (n, other) in enumerate(inside[:10], 1)]
    return sorted(out)


def made_up_rows():
    # Made-up vectors: groups around centres, copies (ties), zero and unusable rows, two lengths, negative ids.
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(6, 8)) * 0.4
    rows = [(k * 3 - 60, int(draw.integers(0, 4)), (centres[k % 6] + draw.normal(size=8) * 0.1).tolist()) for k in range(500)]
    rows += [(5000 + k, k % 3, rows[7][2]) for k in range(60)] + [(6000 + k, k % 2, [0.0] * 8) for k in range(12)]
    rows += [(7000 + k, k % 2, [0.5, 0.25 * k]) for k in range(12)] + [(7100, 1, []), (7110, 2, [])]
    return rows + [(8000, None, [1.0] * 8), (8010, 1, None), (8020, 1, [None] * 8), (8030, 1, [float("inf")] * 8), (8040, 1, [float("nan")] * 8)]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 AS id", "2 AS x")
    for block, packet in ((1 << 16, 1 << 14), (90, 20)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "PACKET_ROWS", packet)
        usable = hard_negatives.usable_vectors(vectors.union(vectors.limit(9)), F.col("label"))
        got = hard_negatives.mine_hard_negatives(usable, F.col("id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)
    none = hard_negatives.usable_vectors(vectors.limit(0), F.col("label"))
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0


def test_search_stops_before_it_has_read_the_lists(monkeypatch):
    # Made-up vectors with few strong ones: their scores end the search early, with the same result.
    draw = np.random.default_rng(1)
    x = np.r_[draw.integers(-20, 20, (5000, 6)), draw.integers(200, 300, (40, 6))].astype(np.int64)
    lists = hard_negatives.SortedLists(np.arange(len(x)), np.zeros(len(x)), x)
    anchor = np.array([3, 1, 2, 5, 1, 4])
    want = sorted((-int(s), k) for k, s in enumerate(x @ anchor))[:10]
    lists.vectors = Counting(x)
    (ids, scores), = lists.search(anchor, np.ones(len(x), bool), [(-1 << 62, 1 << 62)], 10)
    assert [(-int(s), int(k)) for k, s in zip(ids, scores)] == want
    assert lists.vectors.rows < 500


class Counting:
    """Vectors that count how many of them were scored."""

    def __init__(self, x):
        self.x, self.rows = x, 0

    def __getitem__(self, rows):
        self.rows += len(rows)
        return self.x[rows]
