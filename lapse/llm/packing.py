"""Pack tokenized documents into as few fixed-size training sequences as possible.

Minimum bin slack: for one sequence at a time, subset sums over the lengths
still available, held as the bits of an integer, give the fullest combination
that fits beside the longest remaining piece; it is then taken out.  Only the
number of pieces of each length matters for that, so the plan is made from a
histogram of at most ``capacity`` rows, and a combination is repeated as often
as its lengths last.  The pieces themselves never leave Spark: each is ranked
among those of its length and looks its place up in the plan.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapse.llm.shared import rank_within, saved
from lapse.llm.tokens import encoder

#: Tokens in a training sequence.
CAPACITY = 2048
#: The id that ends every document.
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document's ids (null text: only the end id).

    A document of at most ``capacity`` ids is one piece.  A longer one is cut
    into pieces of that size; what is left over comes first.  Repeated
    documents give repeated pieces.
    """
    def cut(batches):
        for batch in batches:
            ids, at = encoder(tokenizer).encode(batch.column(1))
            rows = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                first = len(own) % capacity or capacity
                edges = [0, *range(first, len(own) + 1, capacity)]
                for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
                    for name, value in zip(rows, (doc, k, lo, hi - lo, zlib.crc32(own[lo:hi]))):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                 ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """Lengths, with how often each, whose sum is the largest that fits in ``room``.

    Bit s of ``sums`` says whether some choice so far adds up to s.
    """
    sums, steps, inside = 1, [], (2 << room) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & inside
            left, times = left - times, times * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, times, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for every piece: rows (length, first rank, pieces, first sequence, offset).

    The piece ranked r among its length, from ``first rank`` on, goes to
    sequence ``first sequence`` + (r - first rank), at ``offset``.
    """
    left = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(capacity - longest, {k: v for k, v in left.items() if v})
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                places.append((length, used[length], repeats, sequence, offset))
                used[length] += repeats
                offset += length
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``),
    and should be a written table, since it is read three times.  An empty
    table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in  # at most `capacity` rows
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = plan_sequences(counts, capacity)
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            row = places[np.searchsorted(keys, length << 44 | rank, side="right") - 1] if len(rank) \
                else np.zeros((0, 5), np.int64)
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
                [*(n for n in batch.schema.names if n != "_rank"), "sequence_id", "offset"])

    ranked = rank_within(pieces, ["length"], ["doc_id", "piece"], "_rank")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and pack those; every id of every document is in exactly one place."""
    return pack(saved(cut_documents(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing of all ``documents``, with the tokenizer files in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
