"""Web archives as seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each with whole WARC
records, and ends with a seek table: a skippable frame that lists the sizes of
all frames.  Any Zstandard tool can unpack a bundle, and one record is read by
unpacking only its frame.  An index maps record ids to bundle, frame and place
in the frame.  Of pages with equal payloads only one stores the payload; the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.files import get_file, get_range, put_file
from lapse.llm.shared import saved
from lapse.session import work_folder

#: Uncompressed bytes after which a frame ends, and compressed bytes after which a bundle does.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
#: Numbers of the seekable format: skippable frame, and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id bigint, bundle string, frame int, start int, size int"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's size, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the HTTP block of each record in unpacked bytes."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        head = dict(line.split(": ", 1) for line in lines)
        size = int(head["Content-Length"])
        yield head, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (packed, unpacked) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frames_of(path: str) -> list[tuple[int, int]]:
    """The (packed, unpacked) sizes of a bundle's frames, from its footer alone."""
    n, _, magic = struct.unpack("<IBI", get_range(path, -9, 9))
    if magic != SEEKABLE:
        raise ValueError(f"{path} has no seek table")
    return list(struct.iter_unpack("<II", get_range(path, -9 - 8 * n, 8 * n)))


def read_record(path: str, frame: int, start: int, size: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index, unpacking its frame only."""
    sizes = frames_of(path)
    packed = get_range(path, sum(p for p, _ in sizes[:frame]), sizes[frame][0])
    return next(records(zstandard.ZstdDecompressor().decompress(packed)[start:start + size]))


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest ``page_id`` is stored.  A null ``html`` is an empty payload, a
    null ``url`` is left out, and a repeated row is stored each time.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")) \
        .where("first < last")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    def write(batches):
        pack = zstandard.ZstdCompressor(level=3).compress
        part, number, bundle, frames, frame, index = TaskContext.get().partitionId(), 0, [], [], [], []

        def end_frame():
            data = b"".join(frame)
            bundle.append(pack(data))
            frames.append((len(bundle[-1]), len(data)))
            frame.clear()

        def end_bundle():
            path = put_file(folder, f"part-{part:05d}-{number:05d}.warc.zst", b"".join(bundle) + seek_table(frames))
            rows = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*((i, path, f, s, n) for i, f, s, n in index)),
                    (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                ["page_id", "bundle", "frame", "start", "size"])
            for kept in (bundle, frames, index):
                kept.clear()
            return rows

        for batch in batches:
            for k in range(0, len(batch), 200):
                for row in zip(*(c.to_pylist() for c in batch.slice(k, 200).columns)):
                    data = record(row[0], row[1], row[2].encode(), row[3])
                    index.append((row[0], len(frames), sum(map(len, frame)), len(data)))
                    frame.append(data)
                    if sum(map(len, frame)) >= FRAME_BYTES:
                        end_frame()
                        if sum(map(len, bundle)) >= BUNDLE_BYTES:
                            yield end_bundle()
                            number += 1
        if frame:
            end_frame()
        if bundle:
            yield end_bundle()

    marked = (pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "first"))
    return saved(marked.mapInArrow(write, INDEX), "warc-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed bundles: payload size and digest, type and the page it refers to."""
    def read(batches):
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                data, at = get_file(path), 0
                for packed, _ in frames_of(path):
                    rows = []
                    for head, block in records(unpack.decompress(data[at:at + packed])):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        kind, other = head["WARC-Type"], head.get("WARC-Refers-To")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{path}: damaged payload in {head['WARC-Record-ID']}")
                        rows.append((int(head["WARC-Record-ID"][10:-1]),
                                     int(http.rpartition(b"Content-Length: ")[2]), digest, kind,
                                     int(other[10:-1]) if other else None))
                    at += packed
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, t) for column, t in zip(
                            zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = index.select("bundle").distinct()
    return bundles.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                    "record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and read the archives back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_bundles(write_bundles(pages, work_folder(spark, "warc")))
