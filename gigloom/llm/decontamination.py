"""Finding benchmark passages in documents by winnowing.

Of every six consecutive hashes of five-word runs, the smallest is a fingerprint.
A passage of ten words that a document shares with a benchmark item holds six such
runs, so both sides pick the same one: no shared passage is missed.  A document's
fingerprints that the benchmark also has are then extended to the ten-word windows
around them.  Items of fewer than ten words are matched whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.carried import carried, sliced
from gigloom.llm.hashing import (
    LOWER_CODES, owners, run_steps, running_hash, slabs, span_hashes, text_bytes, word_spans,
)
from gigloom.llm.storage import new_folder

WINDOW_WORDS = 10
GRAM_WORDS = 5
BENCHMARK_BLOCK_BYTES = 32 << 20
# Digits, letters and every byte of a character beyond ASCII.
IS_WORD = np.array([48 <= b <= 57 or 97 <= (b | 32) <= 122 and b < 128 or b >= 128 for b in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_spans(data, offsets, IS_WORD)
    return span_hashes(running_hash(data, LOWER_CODES), starts, ends), firsts


def _fingerprints(grams: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each gram is the least of some window; ``whole`` marks the windows that lie in one text."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    n = len(whole)
    least = grams[:n].copy()
    for k in range(1, width):
        np.minimum(least, grams[k:k + n], out=least)
    picked = np.zeros(len(grams), bool)
    for k in range(width):
        picked[k:k + n] |= whole & (least == grams[k:k + n])
    return picked


def _in_one_text(owner: np.ndarray, length: int) -> np.ndarray:
    n = max(0, len(owner) - length + 1)
    return owner[:n] == owner[length - 1:length - 1 + n]


class BenchmarkIndex:
    """Sorted fingerprints and windows of one block of benchmark items."""

    def __init__(self, item_ids: list[str], texts: pa.Array):
        self.item_ids = item_ids
        words, firsts = _words(*text_bytes(texts))
        owner, counts = owners(firsts), np.diff(firsts)
        self.windows = {}
        self.fingerprints = words[:0]
        for length, hashes in run_steps(words, range(1, WINDOW_WORDS + 1)):
            inside = _in_one_text(owner, length)
            if length < WINDOW_WORDS:
                inside &= counts[owner[:len(inside)]] == length
            keys, items = hashes[inside], owner[:len(inside)][inside]
            if length == GRAM_WORDS:
                whole = _in_one_text(owner, WINDOW_WORDS)
                self.fingerprints = np.unique(hashes[_fingerprints(hashes, whole)]) if len(whole) else hashes[:0]
            if len(keys):
                order = np.lexsort((items, keys))
                self.windows[length] = keys[order], items[order]

    def hits(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in occurrences, and pairs of text and item number, repeats included."""
        owner = owners(firsts)
        change = np.zeros(len(words) + 1, np.int64)
        docs, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        near = np.zeros(0, bool)
        for length, hashes in run_steps(words, sorted({GRAM_WORDS, *self.windows})):
            if length == GRAM_WORDS and WINDOW_WORDS in self.windows and len(words) >= WINDOW_WORDS:
                whole = _in_one_text(owner, WINDOW_WORDS)
                at = np.flatnonzero(_fingerprints(hashes, whole))
                at = at[_member(self.fingerprints, hashes[at])]
                near = np.zeros(len(whole), bool)
                for back in range(WINDOW_WORDS - GRAM_WORDS + 1):
                    place = at - back
                    near[place[(place >= 0) & (place < len(near))]] = True
                near &= whole
            if length not in self.windows:
                continue
            keys, found = self.windows[length]
            at = np.flatnonzero(near if length == WINDOW_WORDS else _in_one_text(owner, length))
            low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
            at, low, high = at[high > low], low[high > low], high[high > low]
            change[at] += 1
            np.subtract.at(change, at + length, 1)
            # Windows that occur often in one text count once there.
            pairs = np.unique(np.stack([owner[at], low, high], axis=1), axis=0) if len(at) else np.zeros((0, 3), np.int64)
            spread = pairs[:, 2] - pairs[:, 1]
            docs.append(np.repeat(pairs[:, 0], spread))
            first = np.repeat(pairs[:, 1] - (np.cumsum(spread) - spread), spread)
            items.append(found[first + np.arange(spread.sum())])
        return np.cumsum(change[:-1]) > 0, np.concatenate(docs), np.concatenate(items)


def _member(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)] == values


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", keep: list[str] | None = None,
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (the columns of ``keep``, all by default), ``n_words``, ``n_hit`` and ``items``.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case.  ``n_hit`` counts the words inside occurrences of benchmark windows,
    ``items`` lists the ids of their items in ascending order.  Null texts have no
    words, null item ids count as "".  The benchmark is sent to the executors in
    blocks of bounded size, one after the other if it has several.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_column).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // BENCHMARK_BLOCK_BYTES))
    row, text, place = carried(docs, keep, text_column)
    found = docs.select(row, text, F.lit(b"").alias("mask"), F.array().cast("array<string>").alias("items"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    schema = found.schema

    def against(index):
        def run(batches):
            for batch, texts in sliced(batches, place):
                data, offsets = text_bytes(texts)
                masks, counts, covered, names = [], [], [], []
                old_masks, old_items = batch.column("mask").to_pylist(), batch.column("items").to_pylist()
                for a, b in slabs(offsets):
                    words, firsts = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    hit, docs_, items_ = index.value.hits(words, firsts)
                    new = {}
                    for doc, item in set(zip(docs_.tolist(), items_.tolist())):
                        new.setdefault(doc, set()).add(index.value.item_ids[item])
                    some = np.add.reduceat(np.r_[hit, False], firsts[:-1]) if len(firsts) > 1 else []
                    for k in range(b - a):
                        before, first, last = old_masks[a + k], firsts[k], firsts[k + 1]
                        own = np.packbits(hit[first:last]).tobytes() if last > first and some[k] else b""
                        if own and before:
                            own = (np.frombuffer(own, np.uint8) | np.frombuffer(before, np.uint8)).tobytes()
                        masks.append(own or before)
                        covered.append(int(np.bitwise_count(np.frombuffer(masks[-1], np.uint8)).sum()))
                        counts.append(int(last - first))
                        names.append(sorted(new.get(k, set()).union(old_items[a + k])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), pa.array(masks, pa.binary()),
                     pa.array(names, pa.list_(pa.string())), pa.array(counts, pa.int64()),
                     pa.array(covered, pa.int64())],
                    names=["row", "text", "mask", "items", "n_words", "n_hit"])
        return run

    before = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).toArrow()
        index = BenchmarkIndex(rows.column("item").to_pylist(), rows.column("text"))
        sent = spark.sparkContext.broadcast(index)
        found = found.mapInArrow(against(sent), schema)
        if block < n_blocks - 1:
            # Written before the next block is sent, so that no task holds two indexes.
            made = new_folder(spark, "benchmark-block")
            found.write.option("compression", "zstd").parquet(made)
            found = spark.read.schema(schema).parquet(made)
            sent.destroy()
            if before:
                # The new folder holds all of the last one.
                old = spark._jvm.org.apache.hadoop.fs.Path(before)
                old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
            before = made
    return found.select("row", "n_words", "n_hit", "items")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in those of which items."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
