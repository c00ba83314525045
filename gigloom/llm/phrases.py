"""Collocations: phrases of two or three words that stand together more often than chance explains.

Each map task builds a count transducer from the sorted word triples of its share of
the texts: an acyclic automaton whose path spells a phrase and ends in its count, so
that all phrases with one beginning share a path.  The transducers are cut by ranges
of the hashed two-word prefix, and one task unites the cuts of a range, summing
counts.  Phrases frequent enough are then composed with the counts of their parts.

Words travel as 64-bit hashes of language and letters.  Their spelling and their own
counts travel beside the transducers, once per share of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigloom.llm.blocks import pack_sorted, unpack_sorted
from gigloom.llm.hashing import LOWER_CODES, mix, owners, running_hash, slabs, span_hashes, text_bytes, word_spans
from gigloom.llm.hot_keys import join_heavy_apart
from gigloom.llm.storage import written

# Words end at a space or tab, pieces at one of . , ; : ! ? or a line break of one byte.
_PIECE_END = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_IN_WORD = ~_PIECE_END & ~np.isin(np.arange(256), [*b" \t"])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SHARE_WORDS = 2 << 20         # words that one task counts at a time
RANGE_BYTES = 24 << 20        # text behind one range of prefixes
_LABEL_BITS = 21              # ids of this length: three fit in 64 bits

_SHARE_SCHEMA = "part int, body binary, words binary"
_SHARE_ARROW = pa.schema([("part", pa.int32()), ("body", pa.binary()), ("words", pa.binary())])
_FOUND_SCHEMA = "c1 long, c2 long, c3 long, a long, longest long, word string, lang string"


def _prefix_part(first: np.ndarray, second: np.ndarray, part_bits: int) -> np.ndarray:
    """The range of a two-word prefix: the leading bits of its hash."""
    if not part_bits:
        return np.zeros(len(first), np.int64)
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(64 - part_bits)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)


class Transducer:
    """Counts of word pairs and of their continuations by a third word.

    ``vocabulary`` holds word codes in ascending order.  Pair k is the path
    ``first[k]``, ``second[k]`` with weight ``pairs[k]``; the next ``arcs[k]`` entries
    of ``third`` and ``triples`` are the arcs that continue it, with their weights.
    """

    FIELDS = ("first", "second", "pairs", "arcs", "third", "triples")

    def __init__(self, vocabulary: np.ndarray, *parts: np.ndarray):
        self.vocabulary = vocabulary
        self.first, self.second, self.pairs, self.arcs, self.third, self.triples = parts

    @classmethod
    def from_words(cls, codes: np.ndarray, ends: np.ndarray, n: int) -> Transducer:
        """From the phrases that start at the first ``n`` words; ``ends`` marks the last word of each piece."""
        vocabulary, ids = np.unique(codes, return_inverse=True)
        ids = (ids + 1).astype(np.uint64)
        second = np.r_[ids[1:], np.uint64(0)]
        second[ends] = 0
        third = np.r_[second[1:], np.uint64(0)]
        third[second == 0] = 0
        b, low = np.uint64(_LABEL_BITS), np.uint64((1 << _LABEL_BITS) - 1)
        grams = np.sort((ids[:n] << b | second[:n]) << b | third[:n])
        at = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, np.int64)
        counts = np.diff(np.r_[at, len(grams)])
        grams = grams[at]
        whole = (grams >> b) & low != 0
        grams, counts = grams[whole], counts[whole]
        prefix = grams >> b
        at = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]]) if len(grams) else np.zeros(0, np.int64)
        continued = (grams & low) != 0
        pairs = np.add.reduceat(counts, at) if len(at) else counts
        arcs = np.add.reduceat(continued.astype(np.int64), at) if len(at) else counts
        first, second, third = ((x & low).astype(np.int64) - 1 for x in (prefix[at] >> b, prefix[at], grams[continued]))
        return cls(vocabulary, first, second, pairs, arcs, third, counts[continued])

    def cuts(self, part_bits: int):
        """Each range of prefixes that occurs, with its part of the transducer as bytes."""
        parts = _prefix_part(self.vocabulary[self.first], self.vocabulary[self.second], part_bits)
        order = np.argsort(parts.astype(np.uint32), kind="stable")
        starts = np.cumsum(self.arcs) - self.arcs
        edges = np.flatnonzero(np.r_[True, np.diff(parts[order]) != 0, True]) if len(order) else np.zeros(1, np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            own = order[a:b]
            arcs = self.arcs[own]
            at = np.repeat(starts[own] - (np.cumsum(arcs) - arcs), arcs) + np.arange(arcs.sum())
            labels = (self.first[own], self.second[own], self.third[at])
            used = np.zeros(len(self.vocabulary), bool)
            for x in labels:
                used[x] = True
            place = np.cumsum(used) - 1
            fields = [np.diff(place[labels[0]], prepend=0), place[labels[1]], self.pairs[own], arcs, place[labels[2]], self.triples[at]]
            blobs = [pack_sorted(self.vocabulary[used]), *map(_pack, fields)]
            lengths = np.array([len(x) for x in blobs], np.int64).tobytes()
            yield int(parts[own[0]]), lengths + b"".join(blobs)

    @classmethod
    def from_bytes(cls, body: bytes) -> Transducer:
        ends = 56 + np.cumsum(np.frombuffer(body[:56], np.int64))
        blobs = [body[a:b] for a, b in zip(np.r_[56, ends], ends)]
        steps, *rest = map(_unpack, blobs[1:])
        return cls(unpack_sorted(blobs[0], np.uint64), np.cumsum(steps), *rest)

    @classmethod
    def union(cls, parts: list[Transducer]) -> Transducer:
        """One transducer with the summed weights of all ``parts``."""
        vocabulary = np.unique(np.concatenate([p.vocabulary for p in parts]))
        places = [np.searchsorted(vocabulary, p.vocabulary) for p in parts]
        pair = np.concatenate([x[p.first] << 32 | x[p.second] for x, p in zip(places, parts)])
        keys, number = np.unique(pair, return_inverse=True)
        pairs = np.zeros(len(keys), np.int64)
        np.add.at(pairs, number, np.concatenate([p.pairs for p in parts]))
        third = np.concatenate([x[p.third] for x, p in zip(places, parts)])
        triple = np.repeat(number, np.concatenate([p.arcs for p in parts])) << 32 | third
        grams, number = np.unique(triple, return_inverse=True)
        triples = np.zeros(len(grams), np.int64)
        np.add.at(triples, number, np.concatenate([p.triples for p in parts]))
        arcs = np.bincount(grams >> 32, minlength=len(keys))
        low = (1 << 32) - 1
        return cls(vocabulary, keys >> 32, keys & low, pairs, arcs, grams & low, triples)


class _Share:
    """The words of one share of the texts, as codes, and the spelling of each distinct one."""

    def __init__(self):
        self.codes, self.ends, self.spellings, self.size = [], [], [], 0

    def add(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray, langs: pa.Array) -> None:
        starts, stops, firsts = word_spans(data, offsets, _IN_WORD)
        if not len(starts):
            return
        document = owners(firsts)
        codes = mix(span_hashes(running_hash(data, LOWER_CODES), starts, stops) ^ salts[document])
        pieces = np.cumsum(_PIECE_END[data], dtype=np.int32)[starts]
        ends = np.ones(len(starts), bool)
        ends[:-1] = (pieces[1:] != pieces[:-1]) | (document[1:] != document[:-1])
        distinct, at = np.unique(codes, return_index=True)
        text = _LOWER[data].tobytes()
        words = pa.array([text[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())], pa.binary()).cast(pa.string())
        self.codes.append(codes)
        self.ends.append(ends)
        self.spellings.append((distinct, words, langs.take(pa.array(document[at]))))
        self.size += len(codes)

    def rows(self, part_bits: int):
        """For each range of prefixes, cuts of transducers and the words whose code falls into it."""
        if not self.size:
            return
        codes, ends = np.concatenate(self.codes), np.concatenate(self.ends)
        distinct, counts = np.unique(codes, return_counts=True)
        at = pa.array(np.unique(np.concatenate([x[0] for x in self.spellings]), return_index=True)[1])
        words = pa.table({"code": distinct.view(np.int64), "n": counts, **{
            name: pa.concat_arrays([x[k] for x in self.spellings]).take(at) for k, name in ((1, "word"), (2, "lang"))}})
        parts = _prefix_part(distinct, np.zeros(len(distinct), np.uint64), part_bits)
        order = np.argsort(parts, kind="stable")
        edges = np.searchsorted(parts[order], np.arange((1 << part_bits) + 1))
        for part in np.unique(parts).tolist():
            yield _row(part, None, _frozen(words.take(pa.array(order[edges[part]:edges[part + 1]]))))
        step = self.size if len(distinct) < (1 << _LABEL_BITS) - 1 else (1 << _LABEL_BITS) - 4
        for a in range(0, self.size, step):
            n = min(step, self.size - a)
            for part, body in Transducer.from_words(codes[a:a + n + 2], ends[a:a + n + 2], n).cuts(part_bits):
                yield _row(part, body, None)


def _row(part: int, body: bytes | None, words: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "body": body, "words": words}], schema=_SHARE_ARROW)


def _frozen(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return zstandard.compress(sink.getvalue(), 1)


def _thawed(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(zstandard.decompress(blob)).read_all()


def _shares(docs: DataFrame, text_column: str, lang_column: str, part_bits: int) -> DataFrame:
    """Words with their counts and cuts of transducers, of every share of the texts."""

    def count(batches):
        share = _Share()
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
            for a, b in slabs(offsets):
                share.add(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], salts[a:b], batch.column("lang").slice(a, b - a))
                if share.size >= SHARE_WORDS:
                    yield from share.rows(part_bits)
                    share = _Share()
        yield from share.rows(part_bits)

    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    return docs.select(F.col(text_column).cast("string").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("salt")).mapInArrow(
        count, _SHARE_SCHEMA)


def _found_rows(**columns) -> pa.Table:
    n = len(next(iter(columns.values())))
    types = {"word": pa.string(), "lang": pa.string()}
    names = [field.split()[0] for field in _FOUND_SCHEMA.split(", ")]
    return pa.table({c: pa.nulls(n, types.get(c, pa.int64())) if c not in columns else
                     pa.chunked_array([columns[c]]) if isinstance(columns[c], pa.Array) else columns[c] for c in names})


def _frequent(shares: DataFrame, least: int) -> DataFrame:
    """What occurs ``least`` times or more, from the union of all shares of a range.

    Pairs have ``c1``, ``c2`` and in ``longest`` the highest count among the triples that
    continue them; triples also have ``c3``; words have ``c1`` and their spelling.  Rows
    without codes hold the number of all words per language and range.
    """

    def unite(table: pa.Table) -> pa.Table:
        bodies, words = ([x for x in table.column(c).to_pylist() if x is not None] for c in ("body", "words"))
        out = []
        if bodies:
            t = Transducer.union([Transducer.from_bytes(x) for x in bodies])
            codes = t.vocabulary.view(np.int64)
            two, three = t.pairs >= least, t.triples >= least
            pair = np.repeat(np.arange(len(t.arcs)), t.arcs)[three]
            longest = np.zeros(len(t.arcs), np.int64)
            np.maximum.at(longest, pair, t.triples[three])
            out.append(_found_rows(c1=codes[t.first[two]], c2=codes[t.second[two]], a=t.pairs[two], longest=longest[two]))
            out.append(_found_rows(c1=codes[t.first[pair]], c2=codes[t.second[pair]], c3=codes[t.third[three]], a=t.triples[three]))
        if words:
            every = pa.concat_tables([_thawed(x) for x in words]).group_by("code").aggregate([("n", "sum"), ("word", "min"), ("lang", "min")])
            sizes = every.group_by("lang_min").aggregate([("n_sum", "sum")])
            every = every.filter(pa.compute.greater_equal(every["n_sum"], least))
            out.append(_found_rows(c1=every["code"], a=every["n_sum"], word=every["word_min"], lang=every["lang_min"]))
            out.append(_found_rows(a=sizes["n_sum_sum"], lang=sizes["lang_min"]))
        return pa.concat_tables(out)

    return shares.groupBy("part").applyInArrow(unite, _FOUND_SCHEMA)


def _score(a: str, left: str, right: str):
    """floor(1,000,000 * a * a / (left * right)) in exact decimals."""
    x, y, z = (F.col(c).cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", x * x * F.lit(1_000_000).cast("decimal(7,0)"), y * z)


def mine_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = 10,
                 swallowed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` >= ``least`` times.  Cut in two, its parts occur ``l`` and
    ``r`` times among the ``n`` words of the language; the score is that of its
    weakest cut.  Phrases of which ``swallowed_percent`` or more lie in one longer
    phrase give way to it.  A null text has no words, a null language counts as
    ``und``; repeated rows count as often as they occur.
    """
    text_size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    part_bits = max(0, int(text_size // RANGE_BYTES).bit_length())
    found = written(_frequent(_shares(docs, text_column, lang_column, part_bits), least), "phrases")
    sizes = found.where("c1 IS NULL").groupBy("lang").agg(F.sum("a").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    words = found.where("c1 IS NOT NULL AND c2 IS NULL").select(F.col("c1").alias("code"), F.col("a").alias("f"), "word", "lang")

    pairs = found.where("c2 IS NOT NULL AND c3 IS NULL").select("c1", "c2", "a", "longest")
    pairs = written(join_heavy_apart(pairs, words.select(F.col("code").alias("c1"), F.col("f").alias("f1"), "word", "lang"),
                                     ["c1"], "f1", total), "pairs")
    pairs = written(join_heavy_apart(pairs, words.select(F.col("code").alias("c2"), F.col("f").alias("f2"), F.col("word").alias("w2")),
                                     ["c2"], "f2", total), "pairs")
    triples = found.where("c3 IS NOT NULL").select("c1", "c2", "c3", "a")
    head = pairs.select("c1", "c2", "lang", "f1", F.col("a").alias("f12"), F.concat_ws(" ", "word", "w2").alias("head"))
    triples = written(join_heavy_apart(triples, head, ["c1", "c2"], "f12", total), "triples")
    tail = pairs.select(F.col("c1").alias("c2"), F.col("c2").alias("c3"), F.col("a").alias("f23"), F.col("f2").alias("f3"), "w2")
    triples = written(join_heavy_apart(triples, tail, ["c2", "c3"], "f23", total), "triples")

    before = triples.groupBy(F.col("c2").alias("c1"), F.col("c3").alias("c2")).agg(F.max("a").alias("before"))
    longest = F.greatest("longest", F.coalesce("before", F.lit(0)))
    two = pairs.join(before, ["c1", "c2"], "left").where(F.lit(100) * longest < F.lit(swallowed_percent) * F.col("a")).select(
        "lang", F.concat_ws(" ", "word", "w2").alias("phrase"), "a", F.struct(
            _score("a", "f1", "f2").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f2").alias("r")).alias("cut"))
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate((("f1", "f23"), ("f12", "f3")), 1)]
    three = triples.select("lang", F.concat_ws(" ", "head", "w2").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def top_phrases_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
