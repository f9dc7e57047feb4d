"""Exact copies, spelling variants and lexical search against brute force on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm import copies, lexical, spelling

SCHEMA = "doc_id bigint, text string, rank int, n bigint, word string, name string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts):
    rows = [(i, t, 1, 2, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def letters(seed, n):
    return "".join(np.random.default_rng(seed).choice(list("abcdé \n"), n))


def copy_texts():
    long = letters(1, 60_000)
    changed = long[:41_000] + "X" + long[41_001:]
    return [(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, "ab"), (6, "a\nb"), (7, "a b"), (8, long), (9, changed),
            (10, " " + long), (11, long[:40_000]), (12, "ab"), (12, "ab"), (None, "ab"), (None, "only"),
            *((100 + i, "z" * 9000) for i in range(40)), (200, "z" * 8999), (-2 ** 63, "edge"), (2 ** 63 - 1, "edge")]


def check_copies(got, texts):
    packed = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(t for _, t in texts)}
    groups = Counter(packed.values())
    stays = {}
    for i, (doc, text) in enumerate(texts):
        key = (-len(text or ""), doc is None, doc or 0)
        stays[packed[i]] = min(stays.get(packed[i], key), key)
    want = Counter()
    for i, (doc, _) in enumerate(texts):
        best = stays[packed[i]]
        want[doc, None if best[1] else best[2], groups[packed[i]], hashlib.sha256(packed[i].encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == dict.fromkeys(
        (hashlib.sha256(p.encode()).hexdigest() for p in groups), 1)
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_copies_equal_a_plain_comparison(spark):
    texts = copy_texts()
    check_copies(copies.find_copies(table(spark, texts)).collect(), texts)
    assert copies.find_copies(table(spark, [])).count() == 0


def test_different_blocks_of_one_hash_stay_apart(spark):
    texts = copy_texts()
    check_copies(copies.find_copies(table(spark, texts), lambda b: F.octet_length(b) % 3).collect(), texts)


def spelled(texts):
    """Words, forms and near words by comparing all pairs of words."""
    counts = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            chance = zlib.crc32(f"{doc}:{run}".encode())
            if chance % 31 == 0:
                run = run[:chance % len(run)] + run[chance % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    nearby = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in nearby.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best
    out = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, words[w], len(nearby[w]), words.get(form.get(w))))
    return out


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = ["information", "différence", "aaaaaaaa", "committee", "x" * 3000]
    texts = [(1, None), (2, ""), (3, "Information informatión × aaaaaaa÷aaaaaaa AAAAAAAAA aaaaaaaaa")]
    for doc in range(10, 60):
        words = [base[k] for k in rng.integers(0, 5, 40)]
        for k in range(0, 40, 9):
            at = rng.integers(0, 7)
            words[k] = words[k][:at] + rng.choice(["", "q", "qu", words[k][at]]) + words[k][at + rng.integers(0, 2):]
        texts.append((doc, " ".join(words)))
    texts += [(500, "information " * 900), (501, "informations " * 80), (503, "informationss " * 4)]  # forms of forms
    texts.append(texts[-1])
    got = spelling.spelling_forms(table(spark, texts)).collect()
    want = spelled(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)
    assert spelling.spelling_forms(table(spark, [])).count() == 0


def ranked(texts, items, best):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    docs = [(doc, Counter(terms(text))) for doc, text in texts]
    n_docs, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for doc, c in docs:
            length = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:best])]
    return out


@pytest.mark.parametrize("entries", [3, 1000])
def test_search_equals_scoring_every_pair(spark, entries):
    rng = np.random.default_rng(5)
    names = [f"w{k}" for k in range(30)] + ["été", "naïve", "日本語"]
    texts = [(i, " ".join(rng.choice(names, rng.integers(1, 60)))) for i in range(80)]
    texts += [(100, None), (101, ""), (102, "..."), (103, "W1-w2_w3 ÉTÉ été"), (104, texts[0][1]), (105, texts[0][1])]
    texts.append(texts[3])  # a repeated row
    items = [("a", "w1 w2 w3"), ("b", "été? naïve: w9 w9"), ("c", None), ("d", "missing"), ("a", "w4"), ("a", "w4"),
             (None, "日本語 W1")]
    rows = spark.createDataFrame([(*i, 1, 1) for i in items], "item_id string, text string, doc_id int, term int")
    got = [tuple(r) for r in lexical.rank_documents(table(spark, texts), rows, 7, entries).collect()]
    assert sorted(got, key=repr) == sorted(ranked(texts, items, 7), key=repr)
    assert lexical.rank_documents(table(spark, []), rows).count() == 0
    assert lexical.rank_documents(table(spark, texts), rows.limit(0)).count() == 0


def test_long_texts_are_split_into_the_same_terms(monkeypatch):
    text = " ".join(letters(k, 3 * k).replace(" ", "-") for k in range(40)).encode() + b"x" * 200
    whole = [t for part in lexical.terms_of(text) for t in part]
    monkeypatch.setattr(lexical, "PART_BYTES", 16)
    assert [t for part in lexical.terms_of(text) for t in part] == whole
