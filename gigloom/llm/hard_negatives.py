"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's positives.

Scores are integer inner products.  Candidates lie in blocks, each with one sorted list
per dimension.  An anchor reads every list from the end that its sign favours, scores the
rows it meets, and stops once the best score that a row not met yet could have falls
strictly below what each of its searches still needs (Fagin's threshold algorithm).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigloom.llm.storage import written

BLOCK_ROWS = 1 << 16      # candidates that one task sorts
PACKET_ROWS = 1 << 14     # anchors that one task searches for
FIRST_DEPTH = 32
LARGEST = 1 << 26         # components are cut off here, so that scores fit in 64 bits

_MATCH_SCHEMA = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class SortedLists:
    """Rows of equally long integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0).T.astype(np.int32)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        self.largest = int(np.abs(vectors).max(initial=0))

    def search(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple]:
        """For each (low, high), the ids and scores of the first ``k`` eligible rows that score within it.

        Higher scores come first, among equal ones the smaller id.
        """
        n, exact = len(self.ids), self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 1 << 53
        kind = np.float64 if exact else np.int64
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        weights = anchor.astype(kind)
        met, places, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, depth = 0, FIRST_DEPTH
        while True:
            last = depth >= n or not len(up) + len(down)
            new = np.full(n, last)
            if not last:
                new[self.order[up, n - depth:n - done]] = True
                new[self.order[down, done:depth]] = True
            new &= ~met
            met |= new
            rows = np.flatnonzero(new & eligible)
            places = np.r_[places, rows]
            scores = np.r_[scores, (self.vectors[rows].astype(kind) @ weights).astype(np.int64)]
            if last:
                break
            bound = int(self.values[up, n - depth] @ anchor[up] + self.values[down, depth - 1] @ anchor[down])
            if all(bound < max(low, self._kth(scores, low, high, k)) for low, high in windows):
                break
            done, depth = depth, depth * 2
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
            found.append((self.ids[places[first]], scores[first]))
        return found

    @staticmethod
    def _kth(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """The k-th highest score within a window, or a value below all scores."""
        inside = scores[(scores >= low) & (scores <= high)]
        return int(np.partition(inside, len(inside) - k)[len(inside) - k]) if len(inside) >= k else -1 << 63


def usable_vectors(vectors: DataFrame, label: Column, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """id, label and floor(256 * x) of each component; rows without label or with missing or non-finite components go.

    Of rows that repeat an id, that with the smallest label and vector stays.
    """
    x = F.col(vector_column).cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * 256))).cast("int"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), F.when(fine, scaled).alias("x"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
    return rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.label", "row.x")


def _by_length(table: pa.Table):
    """The rows of each vector length: places in the table, ids, labels and vectors."""
    if not table.num_rows:
        return
    column = table.column("x").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield int(size), at, ids[at], labels[at], flat.reshape(len(at), size).astype(np.int64)


def _meet(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], work: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Apply ``work`` to every packet of anchors with every block of rows."""
    packets, blocks = (max(1, -(-n // size)) for n, size in zip(counts, (PACKET_ROWS, BLOCK_ROWS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    # Both sides may stem from one table: new names for its columns keep Spark from mixing them up.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    left = anchors.select("*", part(packets).alias("packet"), every(blocks).alias("block")).groupBy("packet", "block")
    right = rows.select("*", part(blocks).alias("block"), every(packets).alias("packet")).groupBy("packet", "block")
    return left.cogroup(right).applyInArrow(work, _MATCH_SCHEMA)


def _matches(found: list[tuple]) -> pa.Table:
    names = ("anchor_id", "positive_id", "positive_score", "other_id", "score")
    columns = [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [()] * 5)]
    return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(names, columns)})


def _positives(k: int):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, blocks = [], {size: rest for size, _, *rest in _by_length(rows)}
        for size, _, ids, labels, vectors in _by_length(anchors):
            if size not in blocks:
                continue
            for label in np.unique(labels):
                own = blocks[size][1] == label
                if not own.any():
                    continue
                lists = SortedLists(*(x[own] for x in blocks[size]))
                for a in np.flatnonzero(labels == label):
                    (others, scores), = lists.search(vectors[a], lists.ids != ids[a], [(-1 << 62, 1 << 62)], k)
                    anchor = np.full(len(others), ids[a])
                    found.append((anchor, others, scores, others, scores))
        return _matches(found)
    return work


def _negatives(k: int, low_percent: int, high_percent: int):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, blocks = [], {size: rest for size, _, *rest in _by_length(rows)}
        positives = anchors.column("positives")
        for size, at, ids, labels, vectors in _by_length(anchors):
            if size not in blocks:
                continue
            lists = SortedLists(*blocks[size])
            for a, own in enumerate(positives.take(pa.array(at)).to_pylist()):
                windows = [(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100) for p in own]
                open_ = [(p, w) for p, w in zip(own, windows) if w[0] <= w[1]]
                got = lists.search(vectors[a], lists.labels != labels[a], [w for _, w in open_], k) if open_ else []
                for (p, _), (others, scores) in zip(open_, got):
                    same = [np.full(len(others), v) for v in (ids[a], p["other_id"], p["score"])]
                    found.append((*same, others, scores))
        return _matches(found)
    return work


def _first(matches: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its first ``positives`` rows of its label.

    ``rows`` come from ``usable_vectors``; a negative scores between the two given
    percentages of the positive's score.  Vectors of different lengths have no score and
    do not meet.  Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.
    """
    rows = written(rows, "vectors")
    anchors = rows.where(is_anchor)
    counts = anchors.count(), rows.count()
    near = _first(_meet(anchors, rows, counts, _positives(positives)), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("other_id", "score")).alias("positives"))
    searches = written(anchors.join(near, "id"), "anchors")
    found = _meet(searches, rows, counts, _negatives(negatives, low_percent, high_percent))
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``.

    Every seventh row takes the next label first, so that classes overlap as those of
    noisy labels do.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), label)
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
