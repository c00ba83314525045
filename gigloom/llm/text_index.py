"""Exact duplicates by an extendible-hash index kept as files in the shared folder.

The key range of the text hashes is dealt to owner tasks.  An owner holds a directory
of 2**depth places, each pointing to a bucket; a bucket with too many bytes of text is
split by the next bit of the key, doubling the directory where needed.  Texts with one
key are chained, and only a comparison of their bytes decides whether they are equal.

The index keeps one entry per distinct text and can take in further documents later.
Copies are merged before the exchange, in tables of bounded size, so a text that fills
a third of the corpus reaches its owner a few times per map task, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.hot_keys import join_heavy_apart
from gigloom.llm.storage import written

KEY_BITS = 64
OWNER_BYTES = 16 << 20    # distinct text in one owner's directory, on average
BUCKET_BYTES = 1 << 20
NO_ID = -1 << 63

ENTRY_SCHEMA = "owner int, prefix long, depth int, digest binary, keep_id long, copies long, text binary"
_ARROW = pa.schema([("owner", pa.int32()), ("prefix", pa.int64()), ("depth", pa.int32()), ("digest", pa.binary()),
                    ("keep_id", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())])


class Bucket:
    """Entries whose keys share their first ``depth`` bits below the owner's own, chained by key."""

    def __init__(self, prefix: int, depth: int):
        self.prefix, self.depth, self.size, self.chains = prefix, depth, 0, {}

    def entries(self) -> Iterator[list]:
        for chain in self.chains.values():
            yield from chain


class Directory:
    """An extendible-hash table from texts to [text, digest, largest id, copies].

    ``skip`` leading bits of a key are the owner's and the same for all its keys.
    """

    def __init__(self, skip: int = 0, key_bits: int = KEY_BITS, bucket_bytes: int = BUCKET_BYTES):
        self.bits, self.key_bits, self.bucket_bytes = key_bits - skip, key_bits, bucket_bytes
        self.depth, self.places, self.size = 0, [Bucket(0, 0)], 0

    def _place(self, key: int, depth: int) -> int:
        return (key & ((1 << self.bits) - 1)) >> (self.bits - depth)

    def add(self, text: bytes, digest: bytes, keep_id: int, copies: int) -> None:
        key = int.from_bytes(digest[:8], "big") >> (64 - self.key_bits)
        bucket = self.places[self._place(key, self.depth)]
        chain = bucket.chains.setdefault(key, [])
        for entry in chain:
            if entry[0] == text:
                entry[2] = max(entry[2], keep_id)
                entry[3] += copies
                return
        chain.append([text, digest, keep_id, copies])
        bucket.size += len(text) + 64
        self.size += len(text) + 64
        while bucket.size > self.bucket_bytes and len(bucket.chains) > 1 and bucket.depth < self.bits:
            bucket = self._split(bucket, key)

    def _split(self, bucket: Bucket, key: int) -> Bucket:
        """Deal a bucket's chains to two of the next depth; returns the one that ``key`` belongs to."""
        if bucket.depth == self.depth:
            self.places = [b for b in self.places for _ in range(2)]
            self.depth += 1
        depth = bucket.depth + 1
        halves = [Bucket(bucket.prefix * 2 + k, depth) for k in range(2)]
        for chain_key, chain in bucket.chains.items():
            half = halves[self._place(chain_key, depth) & 1]
            half.chains[chain_key] = chain
            half.size += sum(len(entry[0]) + 64 for entry in chain)
        width = 1 << (self.depth - depth)
        for half in halves:
            self.places[half.prefix * width:(half.prefix + 1) * width] = [half] * width
        return halves[self._place(key, depth) & 1]

    def buckets(self) -> Iterator[Bucket]:
        last = None
        for bucket in self.places:
            if bucket is not last:
                yield bucket
            last = bucket

    def pages(self, owner: int) -> Iterator[pa.RecordBatch]:
        """The entries of each bucket that holds any."""
        for bucket in self.buckets():
            entries = list(bucket.entries())
            if entries:
                n = len(entries)
                text, digest, keep_id, copies = zip(*entries)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([owner] * n, pa.int32()), pa.array([bucket.prefix] * n, pa.int64()),
                     pa.array([bucket.depth] * n, pa.int32()), pa.array(digest, pa.binary()), pa.array(keep_id, pa.int64()),
                     pa.array(copies, pa.int64()), pa.array(text, pa.binary())], schema=_ARROW)


def _rows(batch: pa.RecordBatch):
    return zip(*(batch.column(c).to_pylist() for c in ("text", "digest", "keep_id", "copies")))


def _merge_copies(entries: DataFrame, owner_bits: int, key_bits: int, limit: int) -> DataFrame:
    """Entries with equal texts of one task merged, in tables of ``limit`` bytes, and dealt to owners."""

    def merge(batches):
        table = Directory(0, key_bits)
        for batch in batches:
            for row in _rows(batch):
                table.add(*row)
                if table.size > limit:
                    yield from table.pages(0)
                    table = Directory(0, key_bits)
        yield from table.pages(0)

    key = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    return entries.mapInArrow(merge, ENTRY_SCHEMA).withColumn("owner", F.shiftright(key, 32 - owner_bits).cast("int"))


def index_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", index: DataFrame | None = None,
                owner_bytes: int = OWNER_BYTES, key_bits: int = KEY_BITS) -> DataFrame:
    """The written index of all texts of ``docs``, added to those of ``index`` if given.

    One row per distinct text: its owner, bucket (prefix and depth), SHA-256 digest,
    largest id, number of copies, and the text itself.  A null text counts as empty; a
    null id is smaller than all others.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    entries = docs.select(F.encode(text, "UTF-8").alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
                          F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    if index is not None:
        entries = entries.unionByName(index.select(*entries.columns))
        size += index.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owner_bits = min(int(size // owner_bytes).bit_length(), 24, key_bits)

    def own(batches):
        owner, directory = None, None
        for batch in batches:
            for number, row in zip(batch.column("owner").to_pylist(), _rows(batch)):
                if number != owner:
                    if directory:
                        yield from directory.pages(owner)
                    owner, directory = number, Directory(owner_bits, key_bits)
                directory.add(*row)
        if directory:
            yield from directory.pages(owner)

    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (8 * owner_bytes))
    dealt = _merge_copies(entries, owner_bits, key_bits, owner_bytes)
    return written(dealt.repartition(min(1 << owner_bits, tasks), "owner").sortWithinPartitions("owner").mapInArrow(own, ENTRY_SCHEMA), "text-index")


def look_up(docs: DataFrame, index: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (largest id with the same text), group_size, kept, text_sha256.

    Ids have to tell documents apart: rows that repeat the id that stays are all marked
    as kept, as are the copies of a text that has null ids only (``keep_id`` null).
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256))
    rows = written(docs.select(F.col(id_column).cast("long").alias("doc_id"), digest.alias("digest")), "digests")
    total = index.agg(F.sum("copies")).first()[0] or 0
    found = join_heavy_apart(rows, index.select("digest", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), F.col("copies").alias("group_size")), ["digest"], "group_size", total)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest doc_id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return look_up(docs, index_texts(docs))
