"""Removal of sentence runs that stand elsewhere before.

Every two consecutive sentences of a text are hashed as a run.  Runs join across the
whole corpus by their hash; the first one, by document id and place, stays, and the
sentences of all others go.  Every repeated passage of two sentences or more is thus
covered from end to end, however long it is and wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.hashing import (
    LOWER_CODES, owners, running_hash, running_sum, slabs, span_hashes, text_bytes, word_spans,
)

RUN_SENTENCES = 2
_IS_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_RUNS = "id long, digest long, start int, stop int, hash long"


def sentence_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first byte, end byte and hash of each run; bytes count from the text's start.

    A sentence ends after a word that ends in a full stop, exclamation or question
    mark, at a line break and at the end of the text.  Case and white space do not
    count.
    """
    starts, ends, firsts = word_spans(data, offsets, _IS_WORD)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    words = span_hashes(running_hash(data, LOWER_CODES), starts, ends)
    breaks = np.r_[0, np.cumsum(data == 10)]
    last = _STOPS[data[ends - 1]]
    last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    counts = np.diff(firsts)
    last[firsts[1:][counts > 0] - 1] = True
    # Sentence k holds the words edges[k] to edges[k + 1].
    edges = np.r_[0, np.flatnonzero(last) + 1]
    owner = owners(firsts)[edges[:-1]]
    first = np.arange(len(owner) + 1 - RUN_SENTENCES)
    first = first[owner[first] == owner[first + RUN_SENTENCES - 1]]
    last = first + RUN_SENTENCES
    hashes = span_hashes(running_sum(words), edges[first], edges[last])
    base = offsets[owner[first]]
    # A run reaches up to the next sentence of its text.
    after = np.r_[starts, len(data)][edges[last]]
    after = np.minimum(after, offsets[owner[first] + 1])
    return owner[first], starts[edges[first]] - base, after - base, hashes


def _cut(text: str | None, runs: list[dict] | None) -> tuple[str | None, int, int]:
    """The text without the runs, bytes removed, and the number of gaps."""
    if not runs:
        return text, 0, 0
    data, kept, at, gone, gaps = text.encode(), [], 0, 0, 0
    for start, stop in sorted((r["start"], r["stop"]) for r in runs):
        if start > at or not gaps:
            kept.append(data[at:start])
            gaps += 1
        gone += max(0, stop - max(at, start))
        at = max(at, stop)
    return b"".join([*kept, data[at:]]).decode(), gone, gaps


def remove_repeated_sentences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``id``, the remaining ``text``, ``n_bytes`` before, ``n_removed`` and ``n_spans`` (gaps left).

    Rows with the same id and text count as one document.  A null id counts as
    the largest integer; null and empty texts and those of one sentence stay as they are.
    """
    largest = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), largest).alias("id"),
                       F.col(text_column).cast("string").alias("text")).withColumn("digest", F.xxhash64("text"))

    def find(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, digests = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("id", "digest"))
            for a, b in slabs(offsets):
                doc, start, stop, hashes = sentence_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b][doc]), pa.array(digests[a:b][doc]), pa.array(start.astype(np.int32)),
                     pa.array(stop.astype(np.int32)), pa.array(hashes.view(np.int64))],
                    names=[x.split()[0] for x in _RUNS.split(", ")])

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            new, gone, gaps = zip(*map(_cut, texts, batch.column("runs").to_pylist())) if texts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(new, pa.string()), pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                 pa.array(gone, pa.int64()), pa.array(gaps, pa.int64())], names=["id", "text", "n_bytes", "n_removed", "n_spans"])

    runs = rows.mapInArrow(find, _RUNS)
    place = F.struct("id", "digest", "start")
    repeated = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").select("hash", "first")
    covered = runs.join(repeated, "hash").where(place > F.col("first")).groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "stop")).alias("runs"))
    return rows.join(covered, ["id", "digest"], "left").select("id", "text", "runs").mapInArrow(
        cut, "id long, text string, n_bytes long, n_removed long, n_spans long")


def repeated_sentences_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences of repeated passages."""
    return remove_repeated_sentences(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
