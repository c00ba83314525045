import numpy as np

from gigloom.llm import vector_links
from gigloom.llm.components import connected_components
from gigloom.session import OUTPUT_DIR_KEY


def brute_force(rows, cosine):
    good = [k for k, (_, v) in enumerate(rows) if v is not None and len(v) == 16 and None not in v
            and np.isfinite(v).all() and any(v)]
    x = np.array([np.array(rows[k][1], float) for k in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= cosine
    label = np.array([rows[k][0] for k in good])
    for _ in good:
        label = np.where(linked, label, 1 << 62).min(axis=1)
    out = [(i, 0, i) for i, _ in rows]
    for k, n, first in zip(good, linked.sum(axis=1), label):
        out[k] = rows[k][0], int(n) - 1, int(first)
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    # Made-up vectors: random ones, near copies, a crowd of one vector, chains, and unusable rows.
    monkeypatch.setattr(vector_links, "LIST_VECTORS", 40)
    monkeypatch.setattr(vector_links, "CHUNK", 50)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 16))
    near = x[:200] + draw.normal(size=(200, 16)) * 0.08
    crowd = x[:1] + draw.normal(size=(150, 16)) * 0.1
    rows = [(k * 11 % 1009, v.tolist()) for k, v in enumerate(np.r_[x, near, crowd, x[5:6].repeat(90, 0), 3 * x[6:7]])]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, 2.0]), (2004, []), (2005, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS list")
    got = sorted(tuple(r) for r in vector_links.link_vectors(vectors).collect())
    want = brute_force(rows, 0.95)
    assert sum(a[1] for a in got) >= 0.97 * sum(a[1] for a in want)
    assert all(a[1] <= b[1] for a, b in zip(got, want))
    assert sum(a[2] == b[2] for a, b in zip(got, want)) >= 0.97 * len(want)
    assert vector_links.link_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    # Made-up vectors of two lengths, each with a near copy, and one of a third length.
    draw = np.random.default_rng(6)
    rows = [(k, draw.normal(size=8 if k < 30 else 12)) for k in range(50)]
    rows += [(100 + k, v * 2 + 0.01) for k, v in rows] + [(200, np.ones(3)), (201, np.ones(3))]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in rows], "vec_id long, embedding array<double>")
    got = {r.id: r.component_id for r in vector_links.link_vectors(vectors, 0.999).collect()}
    assert got == {k: k % 100 if k < 200 else 200 for k, _ in rows}


def test_partners_are_visited_where_vectors_vary_in_few_directions():
    # Made-up vectors of 768 numbers that vary in 10 directions only, each with a partner at a cosine of just over 0.95.
    draw = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    x = unit(draw.normal(size=(4000, 10)))
    aside = draw.normal(size=x.shape)
    aside = unit(aside - (aside * x).sum(axis=1)[:, None] * x)
    turned = np.linalg.qr(draw.normal(size=(768, 10)))[0].T
    x, y = x @ turned, (0.951 * x + np.sqrt(1 - 0.951 ** 2) * aside) @ turned
    quantiser = vector_links.Quantiser.fit(np.r_[x, y], 32 * vector_links.LIST_VECTORS)
    (own, visits, *_), (home, back, *_) = (quantiser.index(v, np.sqrt(0.1)) for v in (x, y))
    each = np.arange(len(x))
    assert (visits[each, home] | back[each, own]).mean() > 0.98


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(5, 5), (60, 3), (3, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)} | {3: 3, 60: 3}


def test_components_of_few_links_are_written_to_few_files(spark, tmp_path):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)], "x long, y long")
    settings = {OUTPUT_DIR_KEY: str(tmp_path), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = connected_components(links)
        assert found.rdd.getNumPartitions() == 1
        assert {r.component for r in found.collect()} == {0}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = sorted(len(list(folder.glob("part-*"))) for folder in (tmp_path / "llm").iterdir())
    # Only the first table, whose size is not known before, has a file for each partition.
    assert len(files) > 2 and files[-2] == 1
