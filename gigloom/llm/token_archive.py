"""Compressed token archives: a corpus as token ids in document order, in blocks that decode on their own.

An archive is a folder with two Parquet tables.  ``frequencies`` holds the shared
frequency table.  ``blocks`` holds one row per block of about a million ids:
``first_token`` (ids of the corpus before it), the documents' ids and lengths as
64-bit integers, the coded 32-bit words, the coder's checkpoints and the CRC-32 of
the decoded 32-bit ids.  A document never spans blocks; a very long one makes a
long block, which its checkpoints still split.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.range_coder import FrequencyTable, scaled_frequencies
from gigloom.llm.storage import new_folder, written
from gigloom.llm.tokens import encoder, vocabulary_path

BLOCK_TOKENS = 1 << 20
_PLAIN = "part int, before long, n long, doc_ids binary, lengths binary, ids binary, counts binary"
_BLOCKS = ("first_token long, n_tokens long, doc_ids binary, lengths binary, words binary, states binary, "
           "places binary, crc32 long")


def _tokenised(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Plain ids in blocks of whole documents, in order within each part.

    The last row of a part holds no ids but ``counts``: the occurrences of each id in the part.
    """
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.binary()),
                        ("lengths", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())])

    def run(batches):
        part, before, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for batch in batches:
            ids, offsets = encoder(vocabulary).encode(batch.column("text"), end_id)
            seen = np.bincount(ids, minlength=len(counts))
            seen[:len(counts)] += counts
            counts = seen
            keys = batch.column("id").to_numpy(zero_copy_only=False)
            first = 0
            while first < len(keys):
                last = int(np.searchsorted(offsets, offsets[first] + BLOCK_TOKENS, side="right")) - 1
                last = min(max(last, first + 1), len(keys))
                n = int(offsets[last] - offsets[first])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "n": n, "doc_ids": keys[first:last].tobytes(),
                    "lengths": np.diff(offsets[first:last + 1]).tobytes(),
                    "ids": ids[offsets[first]:offsets[last]].astype(np.uint32).tobytes()}], schema)
                before, first = before + n, last
        if len(counts):
            yield pa.RecordBatch.from_pylist([{"part": part, "before": before, "n": 0, "counts": counts.tobytes()}], schema)

    return docs.mapInArrow(run, _PLAIN)


def _token_counts(plain: DataFrame) -> np.ndarray:
    """Occurrences of each id in the whole corpus; the result has one entry per vocabulary item."""

    def run(batches):
        for batch in batches:
            for blob in batch.column("counts"):
                counts = np.frombuffer(blob.as_buffer(), np.int64)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["token", "n"])

    rows = plain.where("counts IS NOT NULL").select("counts").mapInArrow(run, "token long, n long")
    rows = rows.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens, n = rows.column("token").to_numpy(), rows.column("n").to_numpy()
    counts = np.zeros(int(tokens.max()) + 1 if len(tokens) else 1, np.int64)
    counts[tokens] = n
    return counts


def write_archive(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_column: str = "doc_id",
                  text_column: str = "text") -> None:
    """Encode every whole text, ``end_id`` after each, and write the archive in ascending order of ids.

    A null text counts as empty, a null id comes last as the largest integer.
    Rows with equal ids follow each other; an empty table makes an empty archive.
    """
    spark = docs.sparkSession
    largest = F.lit(int(np.iinfo(np.int64).max))
    ordered = docs.select(F.coalesce(F.col(id_column).cast("long"), largest).alias("id"),
                          F.col(text_column).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id", F.octet_length("text")).sortWithinPartitions("id")
    plain = written(_tokenised(ordered, vocabulary, end_id), "token-ids")
    frequencies = scaled_frequencies(_token_counts(plain))
    # One row per part of the sort, not per document or block.
    parts = sorted(plain.groupBy("part").agg(F.sum("n")).collect())
    starts = dict(zip([p for p, _ in parts], np.r_[0, np.cumsum([n for _, n in parts])].tolist()))

    def run(batches):
        table = FrequencyTable(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                ids = np.frombuffer(get("ids"), np.uint32)
                words, states, places = table.encode(ids)
                yield pa.RecordBatch.from_pylist([{
                    "first_token": starts[get("part")] + get("before"), "n_tokens": len(ids), "doc_ids": get("doc_ids"),
                    "lengths": get("lengths"), "words": words.tobytes(), "states": states.tobytes(),
                    "places": places.tobytes(), "crc32": zlib.crc32(ids.tobytes())}],
                    pa.schema([("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()),
                               ("lengths", pa.binary()), ("words", pa.binary()), ("states", pa.binary()),
                               ("places", pa.binary()), ("crc32", pa.int64())]))

    plain.where("counts IS NULL").drop("counts").mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(frequencies.tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/frequencies")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it) and its ids as little-endian 32-bit integers."""
    frequencies = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first()[0], np.uint32)

    def run(batches):
        table = FrequencyTable(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                places = np.frombuffer(get("places"), np.int64)
                states = np.frombuffer(get("states"), np.uint64).reshape(len(places), -1)
                data = table.decode(np.frombuffer(get("words"), np.uint32), states, places, get("n_tokens")).tobytes()
                if zlib.crc32(data) != get("crc32"):
                    raise ValueError(f"block at token {get('first_token')} is damaged")
                offsets = np.r_[0, np.cumsum(np.frombuffer(get("lengths"), np.int64))]
                ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
                    None, pa.py_buffer((offsets * 4).astype(np.int32).tobytes()), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(get("doc_ids"), np.int64)), pa.array(offsets[:-1] + get("first_token")), ids],
                    names=["doc_id", "start", "ids"])

    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").mapInArrow(run, "doc_id long, start long, ids binary")


def archived_tokens_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to an archive and describe each as read back from it."""
    path = new_folder(spark, "token-archive")
    write_archive(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary_path("word_bpe_49k.json"), 2)
    return read_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
