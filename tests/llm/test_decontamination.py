import hashlib
import re

import pytest

from gigloom.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(own) - length + 1):
                if (owners := windows.get(tuple(own[k:k + length]))):
                    hit.update(range(k, k + length))
                    found |= owners
        out.append((doc, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_equals_brute_force(spark, tmp_path, monkeypatch, block_bytes):
    # Made-up items and texts: passages at either end, overlaps, short items, repeats, null and empty texts.
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    a = " ".join(f"alpha{k}" for k in range(25))
    b = "Ünder the Bridge, 12 trolls-play cards until the morning bell rings twice; then sleep."
    items = [("q2", a), ("q10", b), ("q1", "short item here"), ("q3", None), ("q4", "..."), ("q5", a[:90]), ("q1", "short item here"),
             ("q6", "one two three four five"), ("q7", "a b c d e f g h i j")]
    docs = [(1, a), (2, "x " * 30 + a[40:] + " y"), (3, b.upper().replace("Ü", "Ü")), (4, None), (5, ""), (6, "Short, item: HERE"),
            (7, " ".join(a.split()[:9])), (8, (b + " ") * 3 + a), (9, "one two three four six"), (9, "one two three four five one two"),
            (10, "a b c d e f g h i j " * 4), (None, "clean text of no interest at all, long enough to have windows of words")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS items", "2 AS n_hit").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = sorted((tuple(r) for r in decontamination.contamination_report(spark, str(tmp_path)).collect()), key=repr)
    assert got == brute_force(docs, items)


def test_tasks_hold_one_block_of_the_benchmark(spark, monkeypatch):
    # Made-up items that fill several blocks.
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 100)
    items = spark.createDataFrame([(str(k), f"item{k} " * 9) for k in range(5)], "item_id string, text string")
    found = decontamination.find_contamination(spark.createDataFrame([(1, "item3 " * 9)], "doc_id long, text string"), items)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [r["items"] for r in found.collect()] == [["3"]]


def test_real_tables_and_empty_ones(spark, small, odd):
    for folder in (small, odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = sorted((tuple(r) for r in decontamination.contamination_report(spark, folder).collect()), key=repr)
        assert got == brute_force(docs, [(str(k or ""), t) for k, t in items])
    docs = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
