"""Near-duplicate classes against comparing all pairs of texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm import neardup
from lapse.llm.hashing import word_hashes


def family(rng, size, texts, words):
    """Copies of one text and copies of copies, each with a few words replaced, lost or added."""
    made = [[words[k] for k in rng.integers(0, len(words), size)]]
    for _ in range(texts - 1):
        text = list(made[rng.integers(0, len(made)) if rng.random() < 0.5 else 0])
        for _ in range(rng.integers(0, 5)):
            at = rng.integers(0, len(text))
            text[at:at + rng.integers(0, 2)] = [words[k] for k in rng.integers(0, 12, rng.integers(0, 2))]
        made.append(text)
    return made


def classes_by_all_pairs(texts, least=0.8):
    sets = [{tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common >= least * (len(one) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(texts))]


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_of_a_large_family_equal_all_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(400)]
    texts = family(rng, 120, 250, words) + family(rng, 60, 30, words)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(rows, bands=60, rows=4).collect()}
    assert [got[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_long_words_that_differ_late_stay_apart(spark):
    one = "x" * 5000
    texts = [one + "ab", one + "ba", one + "ab"]
    assert len({word_hashes(np.frombuffer(t.encode(), np.uint8))[0] for t in texts}) == 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(rows).collect()}
    assert got == {0: 0, 1: 1, 2: 0}


def test_copies_edited_in_different_places_are_not_compared_with_each_other(spark):
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(300)]
    texts = [base]
    for i in range(1, 400):
        texts.append(list(base))
        for at in rng.choice(300, rng.integers(4, 12), replace=False):
            texts[i][at] = f"new{i}-{at}" if at % 3 else ""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    stars = spark.createDataFrame([(i, 0, True) for i in range(1, 400)], "a bigint, b bigint, star boolean")
    found = neardup.compared(stars, docs).localCheckpoint()
    assert 0 < found.where("linked").count() < 399
    assert neardup.bucket_pairs(neardup.difference_buckets(found), neardup.SMALL_DIFFERENCE).count() < 3 * 400


def test_copies_that_lack_the_same_do_not_seek_each_other(spark):
    rng = np.random.default_rng(4)
    base = [f"w{k}" for k in range(80)]
    texts = [base]
    for i in range(1, 300):
        texts.append(list(base))
        for at in rng.choice(80, 5, replace=False):
            texts[i][at] = f"new{i}-{at}"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    stars = spark.createDataFrame([(i, 0, True) for i in range(1, 300)], "a bigint, b bigint, star boolean")
    buckets = neardup.difference_buckets(neardup.compared(stars, docs).localCheckpoint())
    meetings = buckets.groupBy("key").agg((F.count_if("sought") * F.count_if("seeks")).alias("n"))
    assert (meetings.agg(F.sum("n")).first()[0] or 0) < 3 * 300


def test_shortened_copies_are_linked_to_each_other(spark):
    base = [f"w{k}" for k in range(100)]
    texts = [base] + [base[:74 + i % 3] for i in range(1, 90)]  # too short for the base, but nearly equal
    texts = [" ".join(t + [f"end{i}"]) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(rows, bands=60, rows=4).collect()}
    assert [got[i] for i in range(90)] == classes_by_all_pairs([t.split() for t in texts])
