"""Spelling variants: words that differ by one letter, found exactly by a dictionary of trie nodes.

Every beginning of a word is a node of a trie, every end a node of a trie of the
reversed words, and all nodes have numbers.  Leaving out one position of a word
gives a pair of numbers, the node before it and the node after it.  Words of one
length that share such a pair differ in that position alone; a word that has the
pair without leaving anything out lacks the letter.  Words that share a pair
differ in one letter at a known place, so there are never more than the alphabet
has letters.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.shared import saved
from lapse.llm.tokens import text_bytes

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A variant's main form is at least so many times as frequent.
MORE_FREQUENT = 10
#: One letter of a run is lost in one of so many pairs of a document and a run.
LOSSES = 31

#: Nodes up to this depth are numbered by their letters, of eight bits each, and deeper ones by task and place.
SHALLOW = 7
_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_LOWER = bytes(range(256)).lower()


def words_of(doc_id: int | None, text: str) -> Counter:
    """Words of a text (ASCII already in lower case) and how often they occur, some with a letter lost."""
    found = Counter()
    head = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(m[0] for m in _RUN.finditer(text)).items():
        chance = zlib.crc32(run.encode(), head)
        if chance % LOSSES == 0:
            lost = chance % len(run)
            run = run[:lost] + run[lost + 1:]
        if len(run) >= LEAST_LETTERS:
            found[run] += n
    return found


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` over all rows of ``docs``; rare words are left out."""
    def count(batches):
        for batch in batches:
            found = Counter()
            data, at = text_bytes(batch.column(1))
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                found.update(words_of(doc, data[a:b].tobytes().translate(_LOWER).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                              pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def node_numbers(words: Iterable[str], first: int) -> Iterator[list[int]]:
    """The numbers of all beginnings of each of the sorted ``words``, the empty one included.

    Deep nodes are numbered downwards from ``first``, which is negative.
    """
    last, path = "", [0]
    for word in words:
        path = path[:len(commonprefix([last, word])) + 1]
        for depth in range(len(path), len(word) + 1):
            if depth <= SHALLOW:
                path.append(int.from_bytes(word[:depth].encode("latin-1")))
            else:
                path.append(first)
                first -= 1
        last = word
        yield path


def _numbered(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """Batches of words sorted by ``column``, with the node numbers of each."""
    waiting = []

    def read():
        for batch in batches:
            waiting.append(batch)
            yield from batch.column(column).to_pylist()

    numbers, paths = node_numbers(read(), -1 - (TaskContext.get().partitionId() << 40)), []
    for path in numbers:
        paths.append(path)
        if len(paths) == len(waiting[0]):
            yield waiting.pop(0), paths
            paths = []


def _sorted_by(words: DataFrame, column: str) -> DataFrame:
    """All words that share a deep node are in one task, in order."""
    return words.repartition(F.substring(column, 1, SHALLOW)).sortWithinPartitions(column)


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs (``head``, ``tail``) of every word (``id``, ``n``, ``word``).

    ``gap`` is 0 where nothing is left out.  It is 2 at the first letter of a
    run of equal ones and 1 at the others, whose loss gives the same word.
    """
    def heads(batches):
        for batch, paths in _numbered(batches, "word"):
            yield batch.append_column("heads", pa.array(paths, pa.list_(pa.int64())))

    def pairs(batches):
        for batch, paths in _numbered(batches, "reversed"):
            for i, n, word, head, tail in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "reversed", "heads")),
                                              paths):
                head, tail, letters = np.array(head), np.array(tail)[::-1], word[::-1]
                gaps = [1 + (k == 0 or letters[k] != letters[k - 1]) for k in range(len(letters))]
                size = 2 * len(letters) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, i)), pa.array(np.full(size, n)), pa.array(np.concatenate([head, head[:-1]])),
                     pa.array(np.concatenate([tail, tail[1:]])), pa.array([0] * (len(letters) + 1) + gaps, pa.int32())],
                    ["id", "n", "head", "tail", "gap"])

    words = words.select("id", "n", "word", F.reverse("word").alias("reversed"))
    forward = _sorted_by(words, "word").mapInArrow(
        heads, "id bigint, n bigint, word string, reversed string, heads array<bigint>")
    return _sorted_by(forward.drop("word"), "reversed").mapInArrow(
        pairs, "id bigint, n bigint, head bigint, tail bigint, gap int")


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words once: ``id``, and ``near`` with its ``near_n``."""
    keys = saved(node_pairs(words), "node-pairs")
    one = keys.where("gap > 0").select("head", "tail", F.col("id").alias("a"), F.col("n").alias("a_n"),
                                       F.col("gap").alias("a_gap"))
    two = keys.select("head", "tail", F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("gap").alias("b_gap"))
    found = one.join(two, ["head", "tail"]).where(
        "b_gap > 0 AND a != b OR b_gap = 0 AND a_gap = 2")  # a replaced letter, seen from both, or a missing one
    there, back = F.struct(F.col("a").alias("id"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), \
        F.struct(F.col("b").alias("id"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    return found.select(F.inline(F.when(F.col("b_gap") == 0, F.array(there, back)).otherwise(F.array(there))))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Words of all texts with their most frequent near word, if it is ``MORE_FREQUENT`` times as frequent.

    Returns ``word``, ``form``, ``root`` (the last form of forms), ``n``,
    ``n_near`` and ``form_n``.  Null and empty texts have no words; every row
    counts, repeated ones too.
    """
    counted = saved(word_counts(docs), "word-counts")
    # ids follow the order of the words, so a smaller one wins a tie
    words = saved(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = near_words(words).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.max(F.struct("near_n", F.bitwise_not("near").alias("near"))).alias("best"))
    chosen = F.col("best.near_n") >= MORE_FREQUENT * F.col("n")
    forms = saved(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.bitwise_not("best.near")).alias("form"), F.when(chosen, F.col("best.near_n")).alias("form_n")),
        "forms")
    steps = saved(forms.where("form IS NOT NULL").select("id", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the steps taken; a form is 10 times as frequent, so there are few
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        longer = saved(steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        steps = longer.select("id", "root")
        if longer.where("moved").isEmpty():
            break
    named = words.select("id", "word")
    return (forms.join(steps, "id", "left")
            .join(named.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form", "left")
            .join(named.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", "form_n"))


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in all ``documents``."""
    return spelling_forms(spark.read.parquet(f"{data_dir}/documents.parquet"))
