"""Token ids kept as wavelet matrices: compressed shards that answer queries.

A wavelet matrix holds a sequence as one bit-plane per bit of its values.  The
top plane has the top bits in order; the values are then dealt stably, zeros
first, before the next plane is taken.  With counts of ones in front of every
byte, the planes give any token, how often a token occurs in a range, and where
it occurs, without restoring the sequence.
"""

from __future__ import annotations

import io
import json
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.files import get_file, put_file
from lapse.llm.shared import saved
from lapse.llm.tokens import encoder
from lapse.session import work_folder

MAGIC = b"WVMX0001"
TOKENIZER_FILE = "word_bpe_49k.json"
#: The id that ends every document.
END_ID = 2
#: Ids gathered before a shard is closed, whatever the size of a partition.
SHARD_TOKENS = 6_000_000


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        rest = values.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes = [], []
        for k in reversed(range(bits)):
            one = (rest >> k & 1).astype(bool)
            planes.append(np.packbits(one))
            low, high = rest[~one], rest[one]
            zeros.append(len(low))
            rest = np.concatenate([low, high])
        return cls(len(values), zeros, planes)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        rest = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            one = np.unpackbits(plane, count=self.size).astype(bool)
            above = np.empty_like(rest)
            above[~one] = rest[:zeros]
            above[one] = rest[zeros:] | rest.dtype.type(1 << k)
            rest = above
        return rest.astype(np.uint32)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        plane = self.planes[level]
        if level not in self._ones:
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)])
        byte = at >> 3
        part = np.append(plane, np.uint8(0))[byte] >> (8 - (at & 7)).astype(np.uint8)
        return self._ones[level][byte] + np.bitwise_count(np.where(at & 7, part, 0).astype(np.uint8))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            one = self._rank(level, at + 1) > ones
            out = out << np.uint32(1) | one
            at = np.where(one, zeros + ones, at - ones)
        return out

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a value between two positions lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        edge = np.array([start, stop], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, edge)
            edge = zeros + ones if value >> (len(self.planes) - 1 - level) & 1 else edge - ones
        return int(edge[0]), int(edge[1])

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value occurs between two positions."""
        low, high = self._range(value, start, self.size if stop is None else stop)
        return high - low

    def locate(self, value: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The positions of a value, ascending: select from the last plane up to the first."""
        at = np.arange(*self._range(value, start, self.size if stop is None else stop))
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level], count=self.size)
            at = np.flatnonzero(bits == one)[at - self.zeros[level] * one]
        return at

    def to_bytes(self, **more) -> bytes:
        """One self-contained file: magic, header length, header, compressed planes; ``more`` joins the header."""
        pack = zstandard.ZstdCompressor(level=1).compress
        planes = [pack(p.tobytes()) for p in self.planes]
        header = pack(json.dumps({"size": self.size, "zeros": self.zeros, "bytes": [len(p) for p in planes], **more})
                      .encode())
        return b"".join([MAGIC, struct.pack("<I", len(header)), header, *planes])

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, dict]:
        """The matrix and the header of a file."""
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        unpack, source = zstandard.ZstdDecompressor().decompress, io.BytesIO(data)
        source.seek(8)
        header = json.loads(unpack(source.read(struct.unpack("<I", source.read(4))[0])))
        planes = [np.frombuffer(unpack(source.read(n)), np.uint8) for n in header["bytes"]]
        return cls(header["size"], header["zeros"], planes), header


def write_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode texts in ascending ``doc_id`` order and write shards; one row per shard.

    Null texts are empty, repeated ids keep all their rows, and every document
    ends with ``end_id``.  The rows say in which order shards follow
    (``part``, ``number``), their ``path`` and their ``n_tokens``.
    """
    def write(batches):
        part, number, kept = TaskContext.get().partitionId(), 0, []

        def close():
            ids = np.concatenate([x for x, _, _ in kept])
            docs = {"docs": [d for _, x, _ in kept for d in x], "sizes": [n for _, _, x in kept for n in x]}
            path = put_file(folder, f"part-{part:05d}-{number:05d}.wvmx", WaveletMatrix.build(ids).to_bytes(**docs))
            kept.clear()
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path],
                                               "n_tokens": [len(ids)]})

        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.slice(k, 1000)
                ids, at = encoder(tokenizer).encode(some.column(1))
                ids = np.insert(ids, at[1:], np.uint32(end_id))
                kept.append((ids, some.column(0).to_pylist(), (np.diff(at) + 1).tolist()))
                if sum(len(x) for x, _, _ in kept) >= shard_tokens:
                    yield close()
                    number += 1
        if kept:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return saved(ordered.mapInArrow(write, "part bigint, number bigint, path string, n_tokens bigint"), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document of the shards: where its ids start in the corpus, their number and their crc32."""
    def read(batches):
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                matrix, header = WaveletMatrix.from_bytes(get_file(path))
                ids = matrix.decode().astype("<u4")
                sizes = np.array(header["sizes"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(header["docs"], pa.int64()), "start": pa.array(start + ends - sizes),
                    "n_tokens": pa.array(sizes), "ids_crc32": pa.array(sums, pa.int64())})

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    dealt = placed.repartition(max(1, shards.count()), "path")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` and read them back, with the tokenizers in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_shards(write_shards(docs, tokenizer, work_folder(spark, "token-ids")))
