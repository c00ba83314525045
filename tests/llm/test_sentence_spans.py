import random
import re

from gigloom.llm import sentence_spans


def made_up_sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n)) + draw.choice(".!?")


def sentences(text):
    """Words of each sentence."""
    return [part.lower().split() for part in re.findall(r"\S(?:[^\n]*?\S)??(?:[.!?](?=\s|$)|(?=\s*\n|\s*$))", text or "")]


def brute_force(rows):
    """Ids of documents that lose words, and how many, by the stated rule."""
    runs, first = [], {}
    for doc, text in rows:
        own = sentences(text)
        for i in range(len(own)):
            for j in range(i + 2, len(own) + 1):
                key = tuple(w for s in own[i:j] for w in s)
                runs.append((key, doc, i, j))
                first[key] = min((doc, i), first.get(key, (doc, i)))
    gone = {}
    for key, doc, i, j in runs:
        if (doc, i) > first[key]:
            gone.setdefault(doc, set()).update(range(i, j))
    return {doc: [w for k, s in enumerate(sentences(text)) if k not in gone.get(doc, ()) for w in s] for doc, text in rows}


def test_equals_brute_force(spark):
    # Made-up texts that share passages at random places, with copies, line breaks, null and empty texts.
    draw = random.Random(3)
    passages = [[made_up_sentence(draw, draw.randint(1, 18)) for _ in range(draw.randint(2, 9))] for _ in range(12)]
    rows = []
    for k in range(60):
        own = [made_up_sentence(draw, draw.randint(1, 14)) for _ in range(draw.randint(0, 5))]
        at = draw.randint(0, len(own))
        own[at:at] = draw.choice(passages) if k % 3 else []
        rows.append((k * 7 % 60, draw.choice([" ", "\n", "  "]).join(own)))
    rows += [(61, None), (62, ""), (63, rows[5][1]), (64, rows[5][1].upper()), (65, "short. one.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS digest", "'x' AS runs")
    got = sentence_spans.remove_repeated_sentences(docs).collect()
    want = brute_force(rows)
    assert {r.id: (r.text or "").lower().split() for r in got} == want
    assert any(r.n_removed for r in got) and all(r.n_bytes - r.n_removed == len((r.text or "").encode()) for r in got)
    assert [r.text for r in got if r.id == 61] == [None]


def test_short_repeated_runs_go(spark):
    # Made-up texts that share two short sentences.
    docs = spark.createDataFrame([(1, "All rights reserved. Print this page."), (2, "News of today. All rights reserved. Print this page.")],
                                 "doc_id long, text string")
    got = {r.id: r.text.strip() for r in sentence_spans.remove_repeated_sentences(docs).collect()}
    assert got == {1: "All rights reserved. Print this page.", 2: "News of today."}


def test_same_row_twice_and_empty_table(spark):
    text = "one two three four five six seven eight nine ten. " * 3
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r.id, r.n_spans) for r in sentence_spans.remove_repeated_sentences(docs).collect())
    assert got[0] == got[1] == (1, 1) and got[2] == ((1 << 63) - 1, 1)
    assert sentence_spans.remove_repeated_sentences(docs.limit(0)).count() == 0
