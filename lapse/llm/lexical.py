"""The best documents for each of a set of query items, ranked by their common terms.

The search is turned around: the items are indexed, not the documents.  An index
of the items' terms goes to every task, and each document's term counts are run
through it once.  A task keeps the best documents of each item in a heap of
bounded size, and the heaps are merged.  Items that are too many for one index
are taken in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions.columns import ascii_lower
from lapse.llm.shared import saved
from lapse.llm.tokens import text_bytes

#: A term: a run of ASCII letters, digits and any characters outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 10
#: Pairs of an item and a term in one index; an item is never divided.
INDEX_ENTRIES = 2_000_000
#: Bytes of a text that are split into terms at once.
PART_BYTES = 1 << 20

#: Lower-cases ASCII letters and turns every other ASCII character that is no digit into a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        stop = start + PART_BYTES
        folded = text[start:stop].translate(_FOLD)
        if stop < len(text):
            space = folded.rfind(b" ") + 1
            if not space:  # a term longer than a part
                rest = text[stop:].translate(_FOLD).find(b" ")
                space = len(text) - start if rest < 0 else stop - start + rest
                folded = text[start:start + space].translate(_FOLD)
            stop, folded = start + space, folded[:space]
        yield folded.split()
        start = stop


def item_blocks(items: DataFrame, entries: int) -> Iterator[list[tuple[object, list[str]]]]:
    """Items with their distinct terms, in blocks of about ``entries`` terms; rows of one id are one item."""
    found = (items.select("item_id", F.explode(F.regexp_extract_all(
        ascii_lower(F.col("text").cast("string")), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    block, size = [], 0
    for item, terms in found.orderBy("item_id").toLocalIterator():
        block.append((item, terms))
        size += len(terms)
        if size >= entries:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``size`` (all its terms) and the numbers and counts of the ``terms`` in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(vocabulary)})

    def count(batches):
        number = shared.value.get
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            sizes, terms, counts = [], [], []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                size, found = 0, Counter()
                for part in terms_of(data[a:b].tobytes()):
                    size += len(part)
                    found.update(map(number, part))
                found.pop(None, None)
                sizes.append(size)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")


def term_weights(counted: DataFrame, vocabulary: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the weight of each term of the vocabulary."""
    docs, total = counted.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.full(vocabulary, math.floor(1000 * math.log(2 * docs + 2)), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1)))
    return docs, total, weights


def best_of_block(docs: DataFrame, items: list[tuple[object, list[str]]], best: int) -> DataFrame:
    """The ``best`` documents of each of ``items`` in each task: ``item`` (its place), ``doc_id`` and ``score``."""
    vocabulary = sorted({t for _, terms in items for t in terms})
    counted = saved(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms, weights = term_weights(counted, len(vocabulary))
    number = {t: i for i, t in enumerate(vocabulary)}
    pairs = np.array([(number[t], i) for i, (_, terms) in enumerate(items) for t in terms], np.int32)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    starts = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((weights, starts, pairs[:, 1].copy()))

    def search(batches):
        weight, start, holders = shared.value
        heaps, least = [[] for _ in items_range], np.ones(len(items_range), np.int64)
        for batch in batches:
            (ends, terms), (_, counts) = (_lists(batch.column(k)) for k in (2, 3))
            for i, (doc, size) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                own, times = terms[ends[i]:ends[i + 1]], counts[ends[i]:ends[i + 1]]
                length = 10 + 90 * size * n_docs // n_terms if n_terms else 10
                value = weight[own] * (1_000_000_000 * times // (1000 * times + 8 * length))
                held = start[own + 1] - start[own]
                where = np.arange(held.sum()) + np.repeat(start[own] - np.cumsum(held) + held, held)
                scores = np.zeros(len(least), np.int64)
                np.add.at(scores, holders[where], np.repeat(value, held))
                rank = (doc is not None, -1 if doc is None else ~doc)
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[item]), *rank)
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[item] = heap[0][0]
        rows = [(item, ~doc if known else None, score)
                for item, heap in enumerate(heaps) for score, known, doc in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["item", "doc_id", "score"])

    items_range = range(len(items))
    return counted.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list of a column starts, and all their values."""
    at = column.offsets.to_numpy()
    return at - at[0], column.flatten().to_numpy(zero_copy_only=False)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, entries: int = INDEX_ENTRIES) -> DataFrame:
    """The ``best`` rows of ``docs`` for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Equal scores rank by ``doc_id``, null last; a document without a common
    term is not ranked.  Repeated rows of ``docs`` are ranked each, repeated
    items once.  Null and empty texts have no terms.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for block in item_blocks(items, entries):
        heaps = saved(best_of_block(docs, block, best), "heaps")
        names = items.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                                   f"item bigint, item_id {kind}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        top = top.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = top if found is None else found.union(top)
    if found is None:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                            F.lit(0).cast("bigint").alias("score")).limit(0)
    return found


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
