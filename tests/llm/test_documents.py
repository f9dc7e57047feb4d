"""Corpus operators on small documents: nulls, empty and long texts, copies, empty tables, clashing columns."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lapse.llm import mixing, neardup, packing, quality, rules, wavelet

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, rank int, key string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def rows():
    base = prose(1, 300)
    edited = base.split()
    edited[150] = "changed"
    # made-up addresses and numbers
    private = "Write to ann.b@mail.example.com or +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.255 x@y"
    texts = [None, "", " \n\t ", base, base, " ".join(edited), prose(2, 5000), private + " " + prose(3, 80),
             "same line\n" * 60, "one two three four", "É" * 50 + "   x  y\n\n'll don't <|endoftext|> 12.5",
             prose(4, 60) + "\nAll rights reserved"]
    return [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", None, "x", 1, "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    table = rows()
    return spark.createDataFrame([*table, table[3]], SCHEMA)  # a repeated row


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_packing_holds_every_id_once_without_gaps(docs, none):
    got = packing.pack_documents(docs, tokenizer(packing.TOKENIZER_FILE), capacity=256).toPandas()
    direct = Tokenizer.from_file(tokenizer(packing.TOKENIZER_FILE))
    for doc, text in texts_of(docs).items():
        ids = np.array(direct.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = got[got.doc_id == doc].drop_duplicates("piece").sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[a:a + n]) == c for a, n, c in zip(own.start, own.length, own.ids_crc32))
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert packing.pack_documents(none, tokenizer(packing.TOKENIZER_FILE)).count() == 0


def test_fullest_choice_equals_trying_all():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(1, 30, 8).tolist()
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        chosen = packing.fullest(60, dict(Counter(lengths)))
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 60)
        assert all(n <= lengths.count(k) for k, n in chosen.items())


def test_token_ids_come_back_from_shards(docs, none, scratch):
    shards = wavelet.write_shards(docs, tokenizer(wavelet.TOKENIZER_FILE), scratch)
    direct, start = Tokenizer.from_file(tokenizer(wavelet.TOKENIZER_FILE)), 0
    texts = texts_of(docs)
    for r in wavelet.read_shards(shards).orderBy("start").collect():
        ids = np.array(direct.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    empty = wavelet.write_shards(none, tokenizer(wavelet.TOKENIZER_FILE), scratch + "/none")
    assert wavelet.read_shards(empty).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(0).integers(0, 40, 999)
    matrix, _ = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(values).to_bytes())
    assert (matrix.decode() == values).all() and (matrix.access(np.arange(999)) == values).all()
    for v in (0, 7, 39, 40, 1000):
        assert matrix.locate(v).tolist() == np.flatnonzero(values == v).tolist()
        assert matrix.count(v, 100, 700) == (values[100:700] == v).sum()


def test_statistics_equal_a_plain_count(docs, none):
    got = {r["doc_id"]: r for r in rules.judge_documents(docs).collect()}
    for doc, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        r = got[doc]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert rules.judge_documents(docs).count() == docs.count() and rules.judge_documents(none).count() == 0


def test_lines_of_many_documents_go_but_copies_stay(spark):
    page = "\n".join(prose(900 + k, 30) for k in range(3))
    table = [(i, prose(i, 60) + "\nAll rights reserved", "h") for i in range(12)]
    table += [(100 + i, page, "h") for i in range(30)]  # copies of one page
    table += [(200 + i, f"{prose(500, 80)}\n{prose(600 + i, 5)}", "h") for i in range(12)]  # nothing but a shared line
    kept = {r["doc_id"]: r["text"] for r in rules.clean_documents(
        spark.createDataFrame(table, "doc_id bigint, text string, source string")).collect()}
    assert set(kept) == {*range(12), *range(100, 130)}
    assert all("reserved" not in text for text in kept.values()) and kept[100] == page


def test_several_shared_lines_go_whatever_their_length(spark):
    menu, notice, long = prose(700, 6), prose(701, 20), prose(702, 60)
    table = [(i, f"{menu}\n{prose(i, 50)}\n{long}\n{notice}", "h") for i in range(20)]
    table += [(100 + i, f"{menu}\n{long}\n{prose(800 + i, 5)}\n{notice}", "h") for i in range(12)]
    page = [prose(950 + k, 30) for k in range(8)]
    for i in range(40):  # versions of one page, each with an edited word
        lines = [x.split() for x in page]
        lines[i % 8][i % 30] = f"edit{i}"
        table.append((200 + i, "\n".join(map(" ".join, lines)), "h"))
    kept = {r["doc_id"]: r["text"] for r in rules.clean_documents(
        spark.createDataFrame(table, "doc_id bigint, text string, source string")).collect()}
    assert set(kept) == {*range(20), *range(200, 240)}
    assert all(kept[i] == prose(i, 50) for i in range(20))
    assert all(kept[i] == text for i, text, _ in table if i >= 200)


@pytest.mark.parametrize("extra", [0, 1])
def test_own_lines_that_begin_alike_are_no_edited_copies(spark, extra):
    menu, notice = prose(710, 12), prose(711, 20)
    own = [f"this page tells about {prose(i, 60)}" for i in range(300)]
    table = [(i, f"{menu}\n{line}\n{notice}", "h") for i, line in enumerate(own)]
    table += [(1000, f"{own[7]}\n{prose(5000, 60)}", "h")] * extra  # repeats a line of another page
    kept = {r["doc_id"]: r["text"] for r in rules.clean_documents(
        spark.createDataFrame(table, "doc_id bigint, text string, source string")).collect()}
    assert len(kept) == len(table) and all(kept[i] == own[i] for i in range(300))


def test_removed_lines_equal_a_plain_count(spark):
    rng = np.random.default_rng(8)
    pool = [prose(2000 + k, 8) for k in range(30)]
    table = [(i, "\n".join([prose(i, 60), *rng.choice(pool, rng.integers(0, 12), replace=False)]), f"h{i % 3}")
             for i in range(120)]
    table += [(500 + i, *table[i][1:]) for i in range(30)]  # copies count once
    found = Counter((host, line) for host, text in {(h, t) for _, t, h in table} for line in text.split("\n"))
    kept = {r["doc_id"]: r["text"] for r in rules.clean_documents(
        spark.createDataFrame(table, "doc_id bigint, text string, source string")).collect()}
    for i, text, host in table:
        assert kept[i] == "\n".join(x for x in text.split("\n") if found[host, x] <= rules.LINE_DOCUMENTS)


def test_near_copies_share_a_class(docs, none):
    got = {r["doc_id"]: r["class_id"] for r in neardup.duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3} | {i: i for i in range(6, 12)}
    kept = neardup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, *range(6, 12)]
    assert neardup.duplicate_classes(none).count() == 0


def test_large_family_of_edited_copies_is_one_class(spark):
    base = prose(77, 200).split()
    table = [(0, " ".join(base))]
    for i in range(1, 60):
        words = list(base)
        for k in np.random.default_rng(i).choice(200, 3, replace=False):
            words[k] = f"edit{i}x{k}"
        table.append((i, " ".join(words)))
    got = neardup.duplicate_classes(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert {r["class_id"] for r in got} == {0}


def test_edits_of_edits_join_a_large_family(spark):
    def edited(words, seed, n):
        words = list(words)
        for k in np.random.default_rng(seed).choice(400, n, replace=False):
            words[k] = f"edit{seed}x{k}"
        return words

    base = prose(78, 400).split()
    first = [edited(base, i, 8) for i in range(1, 400)]
    second = [edited(first[i], 1000 + i, 8) for i in range(100)]  # most are too far from the base, all near their parent
    table = [(i, " ".join(words)) for i, words in enumerate([base, *first, *second])]
    got = neardup.duplicate_classes(spark.createDataFrame(table, "doc_id bigint, text string")).collect()
    assert {r["class_id"] for r in got} == {0}


def test_first_arrivals_estimate_weighted_similarity():
    ids = neardup.mixed(np.arange(1, 400, dtype=np.uint64))
    same = [np.mean(neardup.first_arrivals(a := ids + np.uint64(k), np.ones(399), 128)
                    == neardup.first_arrivals(a[:300], np.ones(300), 128)) for k in range(30)]
    assert abs(np.mean(same) - 300 / 399) < 0.04


def test_passages_repeated_in_one_text_hide_no_candidate():
    def keys(words):
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        return set(neardup.band_keys(data, neardup.WORDS, neardup.BANDS, neardup.ROWS)[1])

    for seed in range(60):
        words = prose(seed, 500).split()
        # the other text repeats a fifth of the common passage and ends differently: plain similarity about 0.8
        other = words[:450] + words[:90] * 50 + prose(9000 + seed, 50).split()
        assert keys(words) & keys(other)


def test_quality_is_learned_and_held_out_texts_are_scored(spark, data_root, none):
    got = quality.scored_documents(spark, f"{data_root}/sf0.01").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.quality).mean() > 0.9
    assert got.score.between(0, 1).all()
    nothing = quality.fit(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality.score(none, nothing).count() == 0


def test_mix_meets_targets_and_limits(spark, docs, none):
    table = [(i, prose(i, 20 + i % 150), f"s{i % 5}") for i in range(1500)]
    big = spark.createDataFrame(table, "doc_id bigint, text string, source string")
    got = mixing.copies_of(big).toPandas()
    assert got.copies.between(0, 3).all()
    for _, own in got.groupby("source"):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) < 200
    again = mixing.copies_of(big).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.copies_of(docs).count() == docs.count() and mixing.take_mix(docs).columns == docs.columns
    assert mixing.copies_of(none).count() == 0


def test_tilts_are_those_of_a_plain_search(spark):
    rng = np.random.default_rng(6)
    sizes = {s: (rng.pareto(1.2, 2000) * 30 + 1).astype(int).tolist() for s in ("low", "high", "nearly all")}
    totals = {s: sum(v) for s, v in sizes.items()}
    targets = {"low": 0.2 * totals["low"], "high": 1.7 * totals["high"], "nearly all": 2.99 * totals["nearly all"]}
    cells = spark.createDataFrame([(s, size, n) for s, v in sizes.items() for size, n in Counter(v).items()],
                                  "source string, size bigint, n bigint")
    got = mixing.balance(cells, targets, totals)
    for source, own in sizes.items():
        own = np.array(own)
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            words = (own * np.exp(np.minimum(middle * own, np.log(3)))).sum()
            low, high = (middle, high) if words < targets[source] else (low, middle)
        assert abs(got[source] - low) <= 1e-4 * abs(low)


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets({"a": 1000, "b": 10, None: 500, "c": 700})
    assert targets["b"] == 30.0 and abs(sum(targets.values()) - 2210) < 1e-6
    assert abs(targets["c"] - 3 * targets["a"]) < 1e-6 and abs(targets[None] - targets["a"]) < 1e-6
