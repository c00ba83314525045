"""Web archives as seekable Zstandard bundles.

Each bundle is a complete ``.warc.zst`` file held in one row: independent frames of
whole WARC records, then a seek table in a skippable frame.  Beside it, the row
maps record identifiers to a frame and an offset in it, so one record is read by
decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.llm.storage import new_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
CRAWL_DATE = "2026-01-01T00:00:00Z"
# Magic numbers of the seekable format: the skippable frame and the end of its table.
SEEK_FRAME = 0x184D2A5E
SEEK_END = 0x8F92EAB1
_BUNDLES = "bundle string, archive binary, record_ids array<long>, frames array<int>, offsets array<int>, lengths array<int>"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
            "payload binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def warc_record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record; ``payload`` is left out of revisits."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    revisit = refers_to is not None
    block = _HTTP + (b"" if revisit else payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {CRAWL_DATE}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Payload-Length: {size}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(fields["WARC-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": payload}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for (compressed, plain) frame sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEK_END)
    return struct.pack("<II", SEEK_FRAME, len(body)) + body


def read_seek_table(archive: bytes) -> list[tuple[int, int]]:
    """Start and end of each frame in the archive."""
    count, _, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEK_END:
        raise ValueError("no seek table at the end")
    sizes = struct.iter_unpack("<II", archive[-9 - 8 * count:-9])
    out, at = [], 0
    for compressed, _ in sizes:
        out.append((at, at + compressed))
        at += compressed
    return out


def read_record(archive: bytes, frame: int, offset: int, length: int) -> dict:
    """One record, by decompressing its frame only."""
    start, end = read_seek_table(archive)[frame]
    return parse_record(zstandard.decompress(archive[start:end])[offset:offset + length])


class _Bundle:
    def __init__(self, name: str):
        self.name, self.data, self.sizes, self.open = name, bytearray(), [], bytearray()
        self.index: list[tuple[int, int, int, int]] = []

    def add(self, page_id: int, record: bytes) -> None:
        self.index.append((page_id, len(self.sizes), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open:
            frame = zstandard.compress(bytes(self.open), 3)
            self.sizes.append((len(frame), len(self.open)))
            self.data += frame
            self.open = bytearray()

    def row(self) -> pa.RecordBatch:
        self.end_frame()
        ids, frames, offsets, lengths = zip(*self.index)
        kinds = [pa.string(), pa.binary(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        values = [self.name, bytes(self.data) + seek_table(self.sizes), ids, frames, offsets, lengths]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          names=[x.split()[0] for x in _BUNDLES.split(", ")])


def write_bundles(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html") -> None:
    """Write one record per row of ``pages``.

    Of rows with equal payloads the smallest id is a response, later ones are
    revisits that refer to it; rows that repeat an id with its payload are of the
    same type.  A null payload counts as empty, a null id as the largest integer.
    """
    largest = F.lit((1 << 63) - 1)
    rows = pages.select(F.coalesce(F.col(id_column).cast("long"), largest).alias("page_id"),
                        F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    keys = rows.select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(firsts, "digest").where("page_id > first").groupBy("page_id", "digest").agg(
        F.min("first").alias("refers_to"))
    # Payloads move once, by their unique ids, not by digests that many rows may share.
    typed = rows.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("size"), "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))

    def run(batches):
        part, number = TaskContext.get().partitionId(), 0
        bundle = _Bundle(f"{part:06d}-{number:06d}")
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, digest, size, refers_to, payload = values
                named = base64.b32encode(bytes.fromhex(digest)).decode()
                body = None if payload is None else payload.encode()
                bundle.add(page_id, warc_record(page_id, url, body, named, size, refers_to))
                if len(bundle.data) >= BUNDLE_BYTES:
                    yield bundle.row()
                    number += 1
                    bundle = _Bundle(f"{part:06d}-{number:06d}")
        if bundle.index:
            yield bundle.row()

    typed.mapInArrow(run, _BUNDLES).write.option("compression", "uncompressed").parquet(path)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """All records; a response whose payload does not match its digest fails the read."""

    def run(batches):
        for batch in batches:
            for archive, frames, offsets, lengths in zip(*(batch.column(k).to_pylist() for k in range(4))):
                places = list(zip(frames, offsets, lengths))
                for frame, (start, end) in enumerate(read_seek_table(archive)):
                    data = zstandard.decompress(archive[start:end])
                    records = [parse_record(data[at:at + n]) for f, at, n in places if f == frame]
                    for r in records:
                        if r["payload"] is not None:
                            digest = base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode()
                            if digest != r["payload_digest"] or len(r["payload"]) != r["payload_bytes"]:
                                raise ValueError(f"record {r['page_id']} is damaged")
                    yield pa.RecordBatch.from_pylist(records, pa.schema([
                        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())]))

    return spark.read.schema(_BUNDLES).parquet(path).select("archive", "frames", "offsets", "lengths").mapInArrow(run, _RECORDS)


def archived_pages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to bundles and describe each record as read back."""
    path = new_folder(spark, "web-archive")
    write_bundles(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_bundles(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
