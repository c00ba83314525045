import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import zstandard

from gigloom.llm import blocks, substring_dedup


def brute_force(rows, length):
    """The rule applied position by position, over made-up texts."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = min(doc, first.get(data[i:i + length], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_report_equals_brute_force(spark, tmp_path):
    # Texts are made up: copies, shared passages, overlaps, multi-byte letters, null, empty and short ones.
    a = "The quick brown fox jumps over the lazy dog while sixteen zebras watch from the hill. "
    b = "Überall höre ich Geräusche, ähnlich dem Rauschen großer Flüsse im späten Frühling. "
    rows = [(5, a + b), (3, "x" * 60 + a), (9, a + b), (1, b[:70] + "1"), (7, None), (8, ""), (2, "short"), (4, "short"),
            (6, "y" * 200), (10, "y" * 49), (11, "z" + "y" * 120 + a[10:70]), (12, (a + b) * 3), (12, "again " + a)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in substring_dedup.repeated_substring_report(spark, str(tmp_path)).collect())
    assert got == brute_force(rows, 50)


def test_whole_characters_stay_valid(spark):
    # Made-up texts whose shared part ends inside the bytes of a letter.
    shared = "Ein gemeinsamer Satz, der lang genug ist, um entfernt zu werden ü"
    docs = spark.createDataFrame([(1, shared), (2, shared[:-1] + "ö und mehr")], "doc_id long, text string")
    rows = {r.first_id: r.kept for r in substring_dedup.remaining_texts(docs, 50, whole_characters=True).collect()}
    assert rows[2].decode() == "ö und mehr"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remaining_texts(docs).count() == 0


def test_distinct_keys_of_any_width():
    rng = np.random.default_rng(3)
    for width in (0, 1, 20, 40, 63, 64):
        keys = rng.integers(0, 1 << width, 500, dtype=np.uint64, endpoint=False) if width else np.zeros(500, np.uint64)
        keys = rng.choice(keys[:200], 500)
        docs = rng.integers(0, 3000, 500)
        found = [x.tolist() for x in blocks.distinct_keys(keys, docs)]
        assert found[0] == sorted(set(keys.tolist()))
        for key, least, most in zip(*found):
            assert (least, most) == (docs[keys == key].min(), docs[keys == key].max())


def test_memory_of_a_block_in_which_every_string_repeats():
    # Made-up text of 2 MB.
    text = np.random.default_rng(4).integers(97, 123, 1 << 21, np.uint8).tobytes()
    table = pa.table({"ids": [np.arange(2).tobytes()], "digests": [bytes(range(64))], "texts": [zstandard.compress(text)],
                      "lengths": [np.full(2, len(text) // 2).tobytes()]})
    block = blocks.Block(table)
    n = len(substring_dedup._sample_keys(block, 50, 0)[0])
    got = pa.table({"bucket": [0], "n": [n], "kind": [0], "bits": [np.packbits(np.ones(n, bool)).tobytes()]})
    tracemalloc.start()
    try:
        _, places, keys = substring_dedup._strings(block, got, 50, 0)
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        found, *_ = blocks.distinct_keys(keys, places)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) == len(found) == len(text) - 2 * 49
    assert held < 20 * len(text) and most < 60 * len(text)
