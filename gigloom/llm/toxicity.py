"""Toxicity scores from compression distance.

Two Zstandard dictionaries are made from labelled documents: one of the words that
ordinary texts share, and one with the strings that set toxic texts apart in
addition.  A window of words that the second compresses better than the first
speaks like the toxic documents.  A logistic curve, fitted on labelled documents
that the dictionaries have not seen, turns a text's best windows into a
probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.carried import carried, sliced
from gigloom.llm.storage import written

WINDOW_WORDS = 6
GAIN_LEVELS = np.arange(1, 9)
TRAINING_DOCUMENTS = 20_000
ORDINARY_WORDS = 1500
TOXIC_STRINGS = 2000
# Twice the log-likelihood ratio per document from which a string enters the toxic dictionary; the best of these is kept.
EVIDENCE_LEVELS = (0.005, 0.01, 0.015, 0.025)
PREFIX_LENGTHS = (5, 6, 7, 8)
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, dict_size=len(content), source_size=100, min_match=5, write_content_size=False, write_checksum=False,
                write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # An empty dictionary is the same as none.
            made.append(zstandard.ZstdCompressor(dict_data=words if content else None, compression_params=settings))
        return made


def _features(text: str | None, ordinary, toxic) -> np.ndarray:
    """How the toxic dictionary's gains in bytes are spread over a text's windows: any, how many and what share reach each level."""
    words = (text or "").lower().split()
    gains = np.zeros(max(1, -(-len(words) // WINDOW_WORDS)))
    for k in range(0, len(words), WINDOW_WORDS):
        window = (" " + " ".join(words[k:k + WINDOW_WORDS])).encode()
        gains[k // WINDOW_WORDS] = len(ordinary.compress(window)) - len(toxic.compress(window))
    reached = (gains >= GAIN_LEVELS[:, None]).sum(axis=1)
    return np.r_[np.minimum(1, reached), np.log1p(reached), 10 * reached / (len(gains) + 5), np.log1p(len(gains))]


def _with_features(docs: DataFrame, model: ToxicityModel, place: int | None = None) -> DataFrame:
    """``docs`` has the columns ``row`` and ``text``; the result has ``row`` and ``features``.

    With ``place``, the text is that column of ``row``.
    """

    def run(batches):
        pair = model.compressors()
        for batch, texts in sliced(batches, place):
            found = [_features(text.as_py(), *pair) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(pa.float64()))],
                                             names=["row", "features"])

    kind = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(run, f"row {kind}, features array<double>")


def _document_counts(texts: DataFrame) -> DataFrame:
    """For each word and each word beginning: toxic and ordinary documents that hold it."""

    def run(batches):
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {" " + w for w in (text or "").lower().split()}
                counts[toxic].update({w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n}
                                     | {w + " " for w in words if len(w) < 30})
            strings = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings, pa.string()), *(pa.array([counts[k][s] for s in strings], pa.int64()) for k in (1, 0))],
                names=["string", "toxic", "ordinary"])

    return texts.mapInArrow(run, "string string, toxic long, ordinary long").groupBy("string").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _evidence(n_toxic: int, n_ordinary: int):
    """Twice the log-likelihood ratio of a string's two rates against one common rate."""
    a, b = F.col("toxic"), F.col("ordinary")

    def fit(k, n, rate):
        return (F.when(k > 0, k * F.log(rate)).otherwise(0.0)
                + F.when(k < n, (F.lit(n) - k) * F.log(1 - rate)).otherwise(0.0))

    common = (a + b) / (n_toxic + n_ordinary)
    return 2 * (fit(a, n_toxic, a / n_toxic) + fit(b, n_ordinary, b / n_ordinary) - fit(a, n_toxic, common)
                - fit(b, n_ordinary, common))


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a slightly ridged logistic regression, the constant last, and its loss."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    return weights, -float(np.log(np.where(labels == 1, p, 1 - p)).mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``id_column`` and ``toxic`` (0 or 1); other labels are ignored,
    and a document labelled twice counts as toxic if any label says so.  Without
    both kinds of documents every text scores the share of toxic ones.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("key")).agg(
        F.max("toxic").cast("int").alias("toxic")).where("key IS NOT NULL")
    order = F.xxhash64("key", F.lit(11))
    chosen = known.withColumn("order", order).orderBy("order").limit(max_documents)
    # At most max_documents rows of three numbers.
    texts = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text")).join(
        F.broadcast(chosen), "key").select("text", "toxic", (F.pmod("order", F.lit(3)) == 0).alias("apart"))
    texts = written(texts, "labelled-texts")
    sizes = {(r.toxic, r.apart): r["count"] for r in texts.groupBy("toxic", "apart").count().collect()}
    n_toxic, n_ordinary = sizes.get((1, False), 0), sizes.get((0, False), 0)
    n = n_toxic + n_ordinary
    ordinary, ranked = b"", []
    if n_toxic and n_ordinary:
        counts = written(_document_counts(texts.where("NOT apart")), "string-counts")
        ordinary = " ".join(r.string.strip() for r in counts.where("string LIKE '% '").orderBy(
            F.desc("ordinary"), "string").limit(ORDINARY_WORDS).collect()[::-1]).encode()
        telling = counts.withColumn("evidence", _evidence(n_toxic, n_ordinary)).where(
            (F.col("evidence") >= min(EVIDENCE_LEVELS) * n) & (F.col("toxic") * n_ordinary > F.col("ordinary") * n_toxic))
        ranked = telling.orderBy(F.desc("evidence"), F.desc(F.length("string")), "string").limit(TOXIC_STRINGS).collect()
    apart = texts.where("apart").select(F.struct("toxic").alias("row"), "text")
    best = None
    for level in EVIDENCE_LEVELS if ranked else EVIDENCE_LEVELS[:1]:
        strings: list[str] = []
        for r in ranked:
            if r.evidence >= max(20, level * n) and not any(r.string in s for s in strings):
                strings.append(r.string)
        # Zstandard reaches the end of a dictionary most cheaply: the strongest strings go last.
        model = ToxicityModel(ordinary, "".join(strings[::-1]).encode(), np.zeros(3 * len(GAIN_LEVELS) + 2))
        rows, loss = _with_features(apart, model).collect(), 0.0
        if rows:
            model.weights, loss = _logistic(np.array([r.features for r in rows]), np.array([r.row.toxic for r in rows]))
        if best is None or loss < best[0]:
            best = loss, model
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``keep``, all by default) and ``score``, 0 to 1, of every whole text; null counts as empty."""
    row, text, place = carried(docs, keep, text_column)
    total = sum((F.get("features", F.lit(k)) * float(w) for k, w in enumerate(model.weights[:-1])), F.lit(float(model.weights[-1])))
    return _with_features(docs.select(row, text), model, place).select("row", (1 / (1 + F.exp(-total))).alias("score"))


def is_held_out(id_column: str = "doc_id"):
    """The quarter of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
