"""Finding keys that repeat across a corpus by exchanging packed, sorted key lists.

Distinct texts are dealt into blocks of bounded size by their digest, so exact
copies meet and collapse, most of them before the shuffle.  Each block sends its
distinct 64-bit keys, sorted and packed, to buckets of the key range; a bucket
answers with one bit per key.  Nothing travels per occurrence, so a key held by
a third of all documents costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.llm.hashing import text_bytes
from gigloom.llm.storage import release_unused_memory

BLOCK_BYTES = 12 << 20
NO_ID = np.iinfo(np.int64).max
PIECE_SCHEMA = "block int, ids binary, digests binary, lengths binary, texts binary"
KEY_SCHEMA = "bucket int, block int, n int, keys binary, owners binary"
ANSWER_SCHEMA = "block int, bucket int, n int, kind int, bits binary"


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as compressed byte planes of their differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack_sorted(blob: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(dtype.itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def with_digest(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, text (null: empty) and SHA-256 of the text; a null id counts as the largest."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))).alias("id"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))


def count_blocks(docs: DataFrame, text_column: str) -> int:
    total = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    return max(1, -(-total // BLOCK_BYTES))


def text_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Pieces of blocks from the columns of ``with_digest``: each distinct text of a batch once, under its smallest id."""

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
            order = np.lexsort((ids, *digests.view("<u8").T))
            same = np.r_[False, (digests[order[1:]] == digests[order[:-1]]).all(axis=1)]
            order = order[~same]
            blocks = (digests[order, :8].copy().view("<u8").ravel() % np.uint64(n_blocks)).astype(np.int32)
            rows = order[np.argsort(blocks, kind="stable")]
            blocks.sort()
            edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                own = rows[a:b]
                data, offsets = text_bytes(batch.column("text").take(pa.array(own)))
                out.append((int(blocks[a]), ids[own].tobytes(), digests[own].tobytes(),
                            np.diff(offsets).tobytes(), zstandard.compress(data.tobytes(), 1)))
            names = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(zip(*out))], names=names)

    return docs.mapInArrow(pack, PIECE_SCHEMA).repartition(n_blocks, "block")


class Block:
    """The distinct texts of one block, in ascending order of their smallest id."""

    def __init__(self, pieces: pa.Table):
        columns = {name: b"".join(pieces.column(name).to_pylist()) for name in ("ids", "digests", "lengths")}
        ids, lengths = np.frombuffer(columns["ids"], np.int64), np.frombuffer(columns["lengths"], np.int64)
        digests = np.frombuffer(columns["digests"], np.uint8).reshape(-1, 32)
        data = b"".join(zstandard.decompress(x) for x in pieces.column("texts").to_pylist())
        order = np.lexsort((ids, *digests.view("<u8").T))
        order = order[~np.r_[False, (digests[order[1:]] == digests[order[:-1]]).all(axis=1)]]
        order = order[np.argsort(ids[order], kind="stable")]
        starts = np.cumsum(lengths) - lengths
        self.ids, self.digests = ids[order], digests[order]
        self.data = np.frombuffer(b"".join(data[a:a + n] for a, n in zip(starts[order], lengths[order])), np.uint8)
        self.offsets = np.r_[0, np.cumsum(lengths[order])]

    def __len__(self) -> int:
        return len(self.ids)


def distinct_keys(keys: np.ndarray, docs: np.ndarray):
    """Distinct keys in ascending order, and the least and greatest document (by place in the block) of each."""
    if not len(keys):
        return keys, docs, docs
    spare = min(63, 64 - int(keys.max()).bit_length())
    if int(docs.max()) >> spare == 0:
        # Key and document fit into one number, and sorting numbers is much faster than ordering two arrays.
        both = keys << np.uint64(spare)
        np.bitwise_or(both, docs, out=both, dtype=np.uint64, casting="unsafe")
        both.sort()
        keys = both >> np.uint64(spare)
        both &= np.uint64((1 << spare) - 1)
        docs = both.astype(docs.dtype)
        del both
    else:
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        del order
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[firsts], np.minimum.reduceat(docs, firsts), np.maximum.reduceat(docs, firsts)


def key_rows(block: int, keys: np.ndarray, bucket_bits: int, width: int, ids: np.ndarray | None = None) -> pa.Table:
    """Rows of KEY_SCHEMA for sorted distinct keys of ``bucket_bits`` + 8 * ``width`` bits at most."""
    low = 8 * width if width < 8 else 64 - bucket_bits
    buckets = (keys >> np.uint64(low)).astype(np.int64) if bucket_bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True]) if len(keys) else np.zeros(1, np.int64)
    dtype = np.uint32 if width == 4 else np.uint64
    mask = np.uint64((1 << low) - 1)
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        owner = None
        if ids is not None:
            planes = np.ascontiguousarray(ids[a:b].view(np.uint8).reshape(-1, 8).T)
            owner = zstandard.compress(planes.tobytes(), 1)
        rows.append({"bucket": int(buckets[a]), "block": block, "n": int(b - a),
                     "keys": pack_sorted((keys[a:b] & mask).astype(dtype)), "owners": owner})
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("n", pa.int32()),
                                                 ("keys", pa.binary()), ("owners", pa.binary())]))


def answers(keys: DataFrame, width: int, kind: int) -> DataFrame:
    """One bit per sent key.

    Without owners: another block sent the key too.  With owners: another block
    sent it with a smaller id.
    """
    dtype = np.uint32 if width == 4 else np.uint64

    def match(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        counts = table.column("n").to_numpy()
        sent = np.concatenate([unpack_sorted(x, dtype) for x in table.column("keys").to_pylist()])
        order = np.argsort(sent, kind="stable")
        ordered = sent[order]
        first = np.r_[True, ordered[1:] != ordered[:-1]]
        if table.column("owners").null_count:
            hit = ~first | ~np.r_[first[1:], True]
        else:
            ids = np.concatenate([
                np.ascontiguousarray(np.frombuffer(zstandard.decompress(x), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                for x in table.column("owners").to_pylist()])[order]
            least = np.minimum.reduceat(ids, np.flatnonzero(first))
            hit = ids > least[np.cumsum(first) - 1]
        bits = np.zeros(len(sent), bool)
        bits[order] = hit
        parts = np.split(bits, np.cumsum(counts)[:-1])
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "n": table.column("n"),
                         "kind": pa.array([kind] * len(parts), pa.int32()),
                         "bits": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})

    return keys.groupBy("bucket").applyInArrow(match, ANSWER_SCHEMA)


def answered_bits(table: pa.Table, kind: int) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted distinct keys."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]).astype(bool) for r in rows)])


def per_block(pieces: DataFrame, work: Callable[[int, Block], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to each block."""

    def run(table: pa.Table) -> pa.Table:
        release_unused_memory()
        return work(table.column("block")[0].as_py(), Block(table))

    return pieces.groupBy("block").applyInArrow(run, schema)


def per_answered_block(pieces: DataFrame, replies: DataFrame, work: Callable[[int, Block, pa.Table], pa.Table],
                       schema: str) -> DataFrame:
    """Apply ``work`` to each block and the answers it got."""

    def run(table: pa.Table, got: pa.Table) -> pa.Table:
        release_unused_memory()
        return work(table.column("block")[0].as_py(), Block(table), got)

    return pieces.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(run, schema)
