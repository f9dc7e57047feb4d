"""A text quality classifier on subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed
to a learned vector; the text is the mean of its vectors, and a softmax layer
turns that into the probability of good quality.  Vectors and layer are trained
by stochastic gradient descent in numpy on a bounded sample of labelled texts.
Scoring needs one number per hash bucket, the vector's product with the layer,
so whole texts are scored with a few array operations in any number of tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.tokens import text_bytes

#: Labelled texts that are learned from, at most: those with the smallest hash of their id.
TRAINING_TEXTS = 6_000
BUCKET_BITS = 18
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
#: Lengths in bytes of the character n-grams.
GRAMS = (3, 4, 5)
#: Scores from here on count as good.
THRESHOLD = 0.3

_rng = np.random.default_rng(7)
_BYTE_CODES = _rng.integers(1, 1 << 32, 256, dtype=np.uint32)
_PLACE_CODES = _rng.integers(1, 1 << 32, 64, dtype=np.uint32) | np.uint32(1)
_MIX = np.uint32(0x9E3779B1)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def _bucket(codes: np.ndarray, salt: int) -> np.ndarray:
    codes = (codes ^ np.uint32(salt * 0x85EBCA6B & 0xFFFFFFFF)) * _MIX
    codes ^= codes >> np.uint32(15)
    return (codes * _MIX) >> np.uint32(32 - BUCKET_BITS)


def features(data: np.ndarray) -> list[np.ndarray]:
    """Hash buckets of a text's n-grams, words and word pairs; ``data`` holds its UTF-8 bytes.

    White space of any kind is one mark, and no character n-gram reaches over it.
    A word that follows itself makes the same pair whatever the word.
    """
    space = _SPACES[data]
    codes = _BYTE_CODES[np.where(space, np.uint8(32), data)]
    out, rolling = [], codes
    for n in range(2, max(GRAMS) + 1):
        rolling = rolling[:-1] * _MIX + codes[n - 1:] if len(codes) >= n else codes[:0]
        if n in GRAMS and len(rolling):
            inner = np.cumsum(np.concatenate([[0], space]), dtype=np.int32)
            whole = inner[n - 1:len(data)] == inner[1:len(data) - n + 2]
            out.append(_bucket(rolling[whole], n))
    edge = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if len(edge):
        word = np.cumsum(np.concatenate([[False], ~space[1:] & space[:-1]])) - (0 if not space[0] else 1)
        place = np.minimum(np.arange(len(data)) - edge[np.maximum(word, 0)], 63)
        words = np.add.reduceat(np.where(space, np.uint32(0), codes * _PLACE_CODES[place]), edge, dtype=np.uint32)
        pairs = np.where(words[:-1] == words[1:], np.uint32(0), words[:-1] * _MIX + words[1:])
        out += [_bucket(words, 1), _bucket(pairs, 2)]
    return out


def _texts(column: pa.Array):
    data, at = text_bytes(column)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield data[a:b]


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all buckets and the softmax layer, by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((2, DIMENSIONS), np.float32)
    rows = []
    for text in texts:
        found = features(text)
        if sum(map(len, found)):
            buckets, counts = np.unique(np.concatenate(found), return_counts=True)
            rows.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
        else:
            rows.append(None)
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            rate, done = RATE * (1 - done / steps), done + 1
            if rows[i] is None:
                continue
            buckets, share = rows[i]
            own = vectors[buckets]
            mean = share @ own
            odds = np.exp(layer @ mean - (layer @ mean).max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            # the mean's gradient goes to every vector in full, as if each were the text
            vectors[buckets] = own - np.float32(rate) * np.minimum(share * len(share), 1)[:, None] * (error @ layer)
            layer -= np.float32(rate) * np.outer(error, mean)
    return vectors, layer


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Fit on labelled texts and return the scorer: what each bucket adds to the log odds of label 1.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are left out, and
    of contradicting labels the lower one counts).  Without both labels every
    text scores 0.5.  One task trains, on ``most`` texts at most.
    """
    chosen = (labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").alias("id"))
              .agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))  # `most` pairs of numbers

    def learn(batches):
        texts, known, ids = [], [], []
        for batch in batches:
            texts += [t.copy() for t in _texts(batch.column(1))]
            ids += batch.column(0).to_pylist()
            known += batch.column(2).to_pylist()
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        if len(set(known)) == 2:
            order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i].tobytes()))
            vectors, layer = train([texts[i] for i in order], np.array(known)[order])
            weights = vectors @ (layer[1] - layer[0])
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    rows = sample.select("doc_id", F.col("text").cast("string"), "quality").repartition(1).mapInArrow(
        learn, "weights binary").collect()
    return np.frombuffer(rows[0][0], np.float32) if rows else np.zeros(1 << BUCKET_BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    A text without any n-gram, empty or null, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 ** BUCKET_BITS numbers

    def rate(batches):
        table = shared.value
        for batch in batches:
            scores = []
            for text in _texts(batch.column(1)):
                found = features(text)
                n = sum(map(len, found))
                odds = sum(float(table[x].sum(dtype=np.float64)) for x in found) / n if n else -np.inf
                scores.append(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the crc32 of their id as text, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
