import hashlib
import random

from gigloom.llm import text_index


def brute_force(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(text or "", []).append(doc)
    out = []
    for doc, text in rows:
        copies = groups[text or ""]
        keep = max((d for d in copies if d is not None), default=None)
        out.append((doc, keep, len(copies), doc == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows():
    # Made-up texts: single ones, pairs, one that fills a third of the rows, long ones, null, empty, and texts that differ slightly.
    draw = random.Random(2)
    texts = [f"text {k} " + "ä" * draw.randrange(40) for k in range(250)] + ["A", "a", "a ", "", None, "long " * 20000, "long " * 20000 + "!"]
    picked = texts + draw.choices(texts, k=200) + ["text of a crowd"] * 230
    return list(zip(draw.sample(range(-50, 5000), len(picked)), picked)) + [(None, "no id"), (None, "a")]


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_equals_brute_force_with_long_chains(spark):
    # Keys of 3 bits chain many texts, which only their bytes tell apart.
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS owner", "2 AS digest").repartition(5)
    for key_bits, owner_bytes in ((64, 1 << 14), (3, 1 << 14), (64, 1 << 30)):
        index = text_index.index_texts(docs, key_bits=key_bits, owner_bytes=owner_bytes)
        assert index.count() == len({t or "" for _, t in rows})
        assert collected(text_index.look_up(docs, index)) == brute_force(rows)
    none = docs.limit(0)
    assert text_index.look_up(none, text_index.index_texts(none)).count() == 0


def test_index_takes_in_later_documents(spark):
    rows = made_up_rows()
    first, later = (spark.createDataFrame(part, "doc_id long, text string") for part in (rows[:300], rows[300:]))
    index = text_index.index_texts(later, index=text_index.index_texts(first, owner_bytes=1 << 13))
    assert collected(text_index.look_up(first.union(later), index)) == brute_force(rows)


def test_directory_doubles_and_splits_only_full_buckets():
    # Made-up digests: many begin with a one bit, few with a zero bit.
    directory = text_index.Directory(bucket_bytes=2000)
    digests = [hashlib.sha256(b"%d" % k).digest() for k in range(400)]
    digests = [d for d in digests if d[0] >= 128 or d[1] < 16]
    for d in digests:
        directory.add(d, d, 1, 1)
    buckets = list(directory.buckets())
    assert len(directory.places) == 1 << directory.depth and all(b.size <= 2000 for b in buckets)
    assert sorted(e[0] for b in buckets for e in b.entries()) == sorted(digests)
    assert sum(1 << (directory.depth - b.depth) for b in buckets) == len(directory.places)
    assert min(b.depth for b in buckets) < directory.depth
