"""Exact removal of byte strings that an earlier document already holds.

A difference cover picks 5 of every 21 positions, so that any two suffixes have
a picked position at the same distance, less than 21 bytes on.  First the picked
suffixes are ranked in buckets, one bucket at a time; a suffix whose picked
neighbours are all unique cannot share ``length`` bytes with another document
and is never sorted.  Then the remaining suffixes are sorted bucket by bucket,
and within each group that agrees in its first ``length`` bytes the smallest
document keeps the string.  Memory is bounded by a block of texts or a bucket.

Order inside a bucket is that of 64-bit fingerprints of the compared bytes:
groups of equal strings come out the same as in byte order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.llm.blocks import (
    Block, answered_bits, answers, count_blocks, distinct_keys, key_rows, per_answered_block, per_block, text_blocks,
    with_digest, BLOCK_BYTES, KEY_SCHEMA, NO_ID,
)
from gigloom.llm.hashing import owners, running_hash, slabs, span_hashes
from gigloom.llm.storage import written

# A perfect difference set: every residue modulo 21 is a difference of two members.
COVER_PERIOD = 21
COVER = (0, 1, 4, 14, 16)
BUCKET_KEYS = 1 << 21
REMAINS_SCHEMA = "digest binary, first_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"


def _slab(block: Block, a: int, b: int):
    offsets = block.offsets[a:b + 1] - block.offsets[a]
    data = block.data[block.offsets[a]:block.offsets[b]]
    doc = owners(offsets).astype(np.int32)
    left = offsets[1:].astype(np.int32)[doc]
    left -= np.arange(len(data), dtype=np.int32)
    return offsets, data, doc, left


def _samples(block: Block, length: int):
    """For each slab: the cover positions whose sample string fits into the document, and the hashes of those strings."""
    size = length - COVER_PERIOD + 1
    picked = np.isin(np.arange(COVER_PERIOD), COVER)
    for a, b in slabs(block.offsets):
        offsets, data, doc, left = _slab(block, a, b)
        place = (np.arange(len(data), dtype=np.int32) - offsets[:-1].astype(np.int32)[doc]) % COVER_PERIOD
        at = np.flatnonzero(picked[place] & (left >= size))
        running = running_hash(data)
        yield a, doc, left, running, at, span_hashes(running, at, at + size)


def _sample_keys(block: Block, length: int, bits: int):
    slabs_ = [(doc[at] + a, hashes) for a, doc, _, _, at, hashes in _samples(block, length)]
    docs = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in slabs_)])
    keys = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in slabs_)]) >> np.uint64(32 - bits)
    return distinct_keys(keys, docs)


def _candidates(block: Block, got: pa.Table, length: int, bits: int):
    """Positions, documents and hashes of the strings of ``length`` bytes near a repeated sample, by slab."""
    keys, least, most = _sample_keys(block, length, bits)
    repeated = answered_bits(got, 0) | (least != most)
    keys = keys[repeated]
    for a, doc, left, running, at, hashes in _samples(block, length):
        hashes >>= np.uint64(32 - bits)
        seen = np.zeros(len(doc) + COVER_PERIOD + 1, np.int32)
        if len(keys):
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            seen[at[keys[place] == hashes] + 1] = 1
        np.cumsum(seen, out=seen)
        near = np.flatnonzero((seen[COVER_PERIOD:-1] > seen[:len(doc)]) & (left >= length))
        yield a, near.astype(np.int32), doc[near] + np.int32(a), span_hashes(running, near, near + length)


def _strings(block: Block, got: pa.Table, length: int, bits: int):
    """The candidates of all slabs: each slab's first document and positions, then documents and hashes in a row."""
    slabs_, docs, keys = [], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for a, at, doc, hashes in _candidates(block, got, length, bits):
        slabs_.append((a, at))
        docs.append(doc)
        keys.append(hashes)
    return slabs_, np.concatenate(docs), np.concatenate(keys)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return edges[::2], edges[1::2]


def remaining_texts(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """One row per distinct text: what is left after removing every string an earlier document holds.

    Every byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id is removed; strings are judged on the input.
    ``removed`` lists the removed runs, ``kept`` holds the other bytes.  With
    ``whole_characters`` a character stays unless all its bytes go, so ``kept``
    is valid UTF-8.  Null texts count as empty, null ids as the largest.
    ``first_id`` is the smallest id with this text; later copies of at least
    ``length`` bytes lose everything (``spread_to_documents``).
    """
    if length <= COVER_PERIOD:
        raise ValueError(f"length must exceed {COVER_PERIOD}")
    n_blocks = count_blocks(docs, text_column)
    bits = max(0, int(np.ceil(np.log2(n_blocks * BLOCK_BYTES * len(COVER) / COVER_PERIOD / BUCKET_KEYS))))
    pieces = text_blocks(with_digest(docs, id_column, text_column), n_blocks)

    def send_samples(number: int, block: Block) -> pa.Table:
        return key_rows(number, _sample_keys(block, length, bits)[0], bits, 4)

    def send_strings(number: int, block: Block, got: pa.Table) -> pa.Table:
        _, places, keys = _strings(block, got, length, bits)
        keys, least, _ = distinct_keys(keys, places)
        return key_rows(number, keys, bits, 8, block.ids[least])

    def cut(number: int, block: Block, got: pa.Table) -> pa.Table:
        found, places, keys = _strings(block, got, length, bits)
        distinct, least, _ = distinct_keys(keys, places)
        earlier = answered_bits(got, 1)
        gone = np.zeros(len(block.data) + 1, np.int32)
        first = 0
        for a, at in found:
            own = slice(first, first + len(at))
            first += len(at)
            place = np.searchsorted(distinct, keys[own])
            at = at[earlier[place] | (block.ids[places[own]] > block.ids[least[place]])] + block.offsets[a]
            gone[at] += 1
            gone[at + length] -= 1
        del found, places, keys, distinct, least, earlier
        gone = np.cumsum(gone, out=gone)[:-1] > 0
        rows = []
        for k in range(len(block)):
            a, b = block.offsets[k], block.offsets[k + 1]
            mask, data = gone[a:b], block.data[a:b]
            if whole_characters and mask.any():
                heads = np.flatnonzero((data & 0xC0) != 0x80)
                mask = np.repeat(np.logical_and.reduceat(mask, heads), np.diff(np.r_[heads, len(data)]))
            starts, ends = _runs(mask)
            rows.append({"digest": block.digests[k].tobytes(), "first_id": int(block.ids[k]), "n_bytes": int(b - a),
                         "removed": [{"start": s, "length": e - s} for s, e in zip(starts.tolist(), ends.tolist())],
                         "kept": data[~mask].tobytes()})
        run = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        return pa.Table.from_pylist(rows, pa.schema([("digest", pa.binary()), ("first_id", pa.int64()),
                                                     ("n_bytes", pa.int64()), ("removed", pa.list_(run)),
                                                     ("kept", pa.binary())]))

    samples = written(answers(per_block(pieces, send_samples, KEY_SCHEMA), 4, 0), "repeated-samples")
    strings = answers(per_answered_block(pieces, samples, send_strings, KEY_SCHEMA), 8, 1)
    return per_answered_block(pieces, samples.unionByName(strings), cut, REMAINS_SCHEMA)


def spread_to_documents(docs: DataFrame, remains: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` joined with what ``remains`` says of their text, and ``later_copy``: an earlier row has the same text.

    ``remains`` needs ``digest`` and ``first_id``; its other columns are kept under
    their names, so rename those that clash with columns of ``docs`` before.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256))
    last = F.lit(int(NO_ID))
    joined = docs.withColumn("_digest", digest).join(
        remains.withColumnsRenamed({"digest": "_text_digest", "first_id": "_first_id"}),
        F.col("_digest") == F.col("_text_digest"), "left")
    return joined.withColumn("later_copy", F.coalesce(docs[id_column].cast("long"), last) > F.col("_first_id")).drop(
        "_digest", "_text_digest", "_first_id")


def repeated_substring_report(spark, folder: str) -> DataFrame:
    """Per document: how much of it repeats 50-byte strings of earlier documents, and the digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    remains = remaining_texts(docs.select("doc_id", "text"), 50).select(
        "digest", "first_id", F.size("removed").cast("long").alias("spans"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"]).alias("bytes_gone"),
        F.sha2("kept", 256).alias("kept_digest"))
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    whole = F.col("later_copy") & (F.col("n_bytes") >= 50)
    return spread_to_documents(rows, remains).select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.col("bytes_gone")).alias("n_removed"),
        F.when(whole, F.lit(1).cast("long")).otherwise(F.col("spans")).alias("n_spans"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.col("kept_digest")).alias("kept_sha256"))
