import random
import re
from collections import Counter

import numpy as np

from gigloom.llm import phrases


def brute_force(rows, least, percent, top):
    """The rule applied phrase by phrase."""
    found, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = tuple(re.findall(r"[^ \t]+", piece))
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                found.update((lang, words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, phrase), a in candidates.items():
        longer = [b for (other, p), b in candidates.items() if other == lang and len(p) > len(phrase)
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if any(100 * b >= percent * a for b in longer):
            continue
        cuts = [(found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.append((lang, " ".join(phrase), a, left, right, sizes[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks, ranked = Counter(), []
    for lang, *rest in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], *rest))
    return ranked


def made_up_rows():
    # Made-up words, drawn so that some stand together often; with odd separators, null and empty texts.
    draw = random.Random(3)
    vocabulary = ["New", "york", "city", "zürich", "a", "b", "the", "of", "x1", "日本", "don't", "e-mail"]
    rows = []
    for k in range(300):
        words = draw.choices(vocabulary, k=draw.randrange(0, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]) for w in words)
        rows.append((text + draw.choice(["new york city", "New York", ""]), draw.choice(["en", "de", None])))
    return rows + [(None, "en"), ("", None), ("a b " * 3000, "en"), ("lone", "xx")] + rows[:20]


def test_equals_brute_force(spark, monkeypatch):
    # Small shares and ranges, so that many transducers are cut and united.
    monkeypatch.setattr(phrases, "SHARE_WORDS", 500)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 4000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS code", "2 AS part", "3 AS word")
    for least, percent, top in ((10, 50, 2000), (3, 30, 7)):
        got = phrases.mine_phrases(docs, least=least, swallowed_percent=percent, top=top).collect()
        assert sorted(map(tuple, got)) == sorted(brute_force(rows, least, percent, top))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_heavy_words_are_joined_apart(spark, monkeypatch):
    from gigloom.llm import hot_keys
    monkeypatch.setattr(hot_keys, "HEAVY_KEYS", 5)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.mine_phrases(docs).collect())) == sorted(brute_force(rows, 10, 50, 2000))


def test_union_of_shares_equals_one_transducer(monkeypatch):
    # Made-up word codes, counted whole and in shares of 90 words.
    draw = np.random.default_rng(5)
    codes = draw.integers(1, 9, 2000).astype(np.uint64) * np.uint64(1 << 60)
    ends = draw.random(2000) < 0.2
    ends[-1] = True
    whole = phrases.Transducer.from_words(codes, ends, 2000)
    shares = [phrases.Transducer.from_words(codes[a:a + 92], ends[a:a + 92], min(90, 2000 - a)) for a in range(0, 2000, 90)]
    cuts = [phrases.Transducer.from_bytes(body) for share in shares for _, body in share.cuts(2)]
    united = phrases.Transducer.union(cuts)
    for field in ("vocabulary", *phrases.Transducer.FIELDS):
        assert (getattr(united, field) == getattr(whole, field)).all()
