import random
import re

from gigloom.llm import ngram_join


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = [doc for doc, _ in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((doc, len(s), first) for (doc, _), s, first in zip(rows, sets, label))


def test_equals_brute_force(spark, tmp_path, monkeypatch):
    # Made-up texts: a crowd of edited copies, small groups, pairs at the limit, shared passages, short and empty texts.
    monkeypatch.setattr(ngram_join, "GROUP_TEXTS", 30)
    draw = random.Random(2)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            text[draw.randrange(len(text))] = words(1)[0]
        return text

    base, passage = words(90), words(40)
    texts = [base] + [edited(base, draw.randint(1, 5)) for _ in range(120)]
    for _ in range(25):
        own = words(draw.randint(3, 70))
        texts += [own] + [edited(own, draw.randint(0, 3)) for _ in range(draw.randint(0, 3))]
    texts += [words(9) + passage + words(draw.randint(0, 12)) for _ in range(40)]
    rows = [(k * 17 % 1009, draw.choice([" ", "\n", " \t"]).join(t)) for k, t in enumerate(texts)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, ""), (2004, "One two"), (2005, "one  two "), (2006, "one"), (2007, base[0] * 9999)]
    rows += [(3000, rows[3][1].upper()), (3001, rows[3][1]), (3001, rows[3][1])]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS digest").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in ngram_join.near_duplicates_report(spark, str(tmp_path)).collect())
    assert got == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_groups(docs).count() == 0
