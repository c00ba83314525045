"""Packing documents into training sequences along a space-filling curve.

Each text becomes a hashed bag of words, projected to three numbers; the place of
that point on a Hilbert curve is the sort key.  Documents that use the same words
lie close on the curve, so sequences hold related texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.hashing import LOWER_CODES, running_hash, slabs, span_hashes, text_bytes, word_spans
from gigloom.llm.storage import release_unused_memory
from gigloom.llm.tokens import encoder, ragged_take, vocabulary_path

DIMENSIONS = 3
CURVE_BITS = 16
SEQUENCE_TOKENS = 2048
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_IS_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits``-bit coordinates, one row each."""
    x = points.astype(np.uint64).T.copy()
    n = len(x)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        high = one << np.uint64(level)
        low = high - one
        for i in range(n):
            flip = (x[i] & high) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] & (one << np.uint64(level))) != 0, (one << np.uint64(level)) - one, np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << one) | ((x[i] >> np.uint64(level)) & one)
    return key.astype(np.int64)


def curve_keys(column) -> np.ndarray:
    """The curve key of each text; texts without words share the middle of the space."""
    data, offsets = text_bytes(column)
    out = []
    for a, b in slabs(offsets):
        part = data[offsets[a]:offsets[b]]
        starts, ends, firsts = word_spans(part, offsets[a:b + 1] - offsets[a], _IS_WORD)
        words = span_hashes(running_hash(part, LOWER_CODES), starts, ends)
        counts = np.diff(firsts)
        point = np.empty((b - a, DIMENSIONS))
        for k in range(DIMENSIONS):
            signs = ((words >> np.uint64(k)) & np.uint64(1)).astype(np.int64) * 2 - 1
            total = np.r_[0, np.cumsum(signs)]
            point[:, k] = (total[firsts[1:]] - total[firsts[:-1]]) / np.maximum(counts, 1)
        # Means over words lie near 0; the root spreads them over the cells.
        point = np.sign(point) * np.sqrt(np.abs(point))
        out.append(hilbert_keys(((point + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64)))
    return np.concatenate([np.zeros(0, np.int64), *out])


class _Packer:
    """Cuts one stream of documents into full sequences; what is left at its end goes to power-of-two sequences."""

    def __init__(self, part: int):
        self.next_id = part << 33
        self.rest = [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint32)]

    def add(self, doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray, last: bool = False) -> pa.RecordBatch:
        lengths = np.diff(offsets)
        new = (doc_ids, np.zeros(len(lengths), np.int64), lengths, lengths, ids.astype(np.uint32))
        docs, starts, totals, lengths, ids = (np.r_[a, b] for a, b in zip(self.rest, new))
        ends = np.cumsum(lengths)
        cuts = np.arange(0, len(ids) + 1, SEQUENCE_TOKENS)
        if last:
            left = len(ids) - int(cuts[-1])
            powers = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
            cuts = np.r_[cuts, cuts[-1] + np.cumsum(np.array(powers, np.int64))].astype(np.int64)
        bounds = np.unique(np.r_[cuts, ends[ends < cuts[-1]]])
        at, length = bounds[:-1], np.diff(bounds)
        owner = np.searchsorted(ends, at, side="right")
        sequence = np.searchsorted(cuts, at, side="right") - 1
        first = (ends - lengths)[owner]
        data = pa.Array.from_buffers(pa.binary(), len(at), [
            None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
        batch = pa.RecordBatch.from_arrays([
            pa.array(docs[owner]), pa.array(starts[owner] + at - first), pa.array(length), data,
            pa.array(totals[owner]), pa.array(self.next_id + sequence), pa.array(at - cuts[sequence])],
            names=[x.split()[0] for x in _PIECES.split(", ")])
        self.next_id += len(cuts) - 1
        done = int(cuts[-1])
        open_ = ends > done
        skipped = np.maximum(0, done - (ends - lengths)[open_])
        self.rest = [docs[open_], starts[open_] + skipped, totals[open_], lengths[open_] - skipped, ids[done:]]
        return batch


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most 2,048 tokens, neighbours on the curve together.

    ``ids`` holds a piece's ids as little-endian 32-bit integers; ``end_id`` ends
    each document.  Every sequence is full, but for at most eleven shorter ones of
    power-of-two length per partition, so nothing is padded.  A null text counts as
    empty, a null id becomes the largest integer; equal rows are packed each.
    """
    largest = F.lit(int(np.iinfo(np.int64).max))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), largest).alias("id"),
                       F.col(text_column).cast("string").alias("text"))

    def add_keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(batch.column("text")))],
                                             names=["id", "text", "curve"])

    def pack(batches):
        packer = _Packer(TaskContext.get().partitionId())
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                ids, offsets = encoder(vocabulary).encode(part.column("text"), end_id)
                yield packer.add(part.column("id").to_numpy(zero_copy_only=False), offsets, ids)
        yield packer.add(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32), last=True)
        release_unused_memory()

    # The id splits ties: many copies of one text share a place on the curve.
    return (rows.mapInArrow(add_keys, "id long, text string, curve long").repartitionByRange("curve", "id")
            .sortWithinPartitions("curve", "id").select("id", "text").mapInArrow(pack, _PIECES))


def packed_pieces_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path("byte_bpe_50k.json"), 1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
