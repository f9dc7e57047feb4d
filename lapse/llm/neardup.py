"""Near-duplicate documents by ProbMinHash, banding and exact verification.

The shingles of a text are weighted by how often they occur.  Each shingle sends
arrivals of a Poisson process, at the rate of its weight, to random registers,
and a register keeps the shingle that arrives first.  Two texts agree in a
register with the probability Jaccard similarity of their weights.  Arrivals
later than the last register's first one change nothing, so a shingle stops
there.  Texts that repeat shingles are sketched with equal weights as well: pairs
are linked by their plain similarity, which repeats in one text do not lower.

Registers are joined to bands, and documents that share a band are candidates.
Small buckets are compared pair by pair.  In a large one every member is compared
with its centre only, the text that shares most buckets with others, among all that
its members meet in any bucket; in a family of edited copies that is about the text
they come from, the same one for nearly all their buckets.  What is left are
pairs of which one text is not similar to the centre.  Two texts that differ from
the centre in no common shingle are at most as similar to each other as each is to
the centre, so such a text can only be linked to one that shares a difference with
it.  Shared differences make the next, smaller buckets, until none are left.  So no
link is lost, and a large family never costs all its pairs.  Only pairs whose texts
have a Jaccard similarity of at least the limit are linked.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.hashing import mixed, shingles, word_hashes
from lapse.llm.shared import saved
from lapse.llm.tokens import text_bytes

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 6
#: In buckets of texts that share a band every pair is compared up to the first size.  Up to the second, pairs that
#: share a difference from a centre are counted, and compared if they share enough.  It doubles each round.
SMALL_BUCKET, SMALL_DIFFERENCE = 6, 64
#: Differences from a centre that two texts must be seen to share before they are compared, if a link takes that many.
SHARED = 8


def first_arrivals(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that reaches each register first."""
    times = np.full(registers, np.inf)
    winners = np.zeros(registers, np.uint64)
    clock, number = np.zeros(len(elements)), 0
    at_once = 1 + int(registers * (np.log(registers) + 1) / len(elements))
    while len(elements):
        draws = mixed(elements[:, None] + np.arange(number + 1, number + at_once + 1, dtype=np.uint64)
                      * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((draws >> np.uint64(12)).astype(np.float64) + 0.5) / 2 ** 52) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, axis=1)
        early = arrivals < times.max()
        when, where = arrivals[early], (draws[early] & np.uint64(4095)).astype(np.int64) * registers >> 12
        who = np.broadcast_to(elements[:, None], draws.shape)[early]
        last_first = np.argsort(-when)  # of several arrivals in a register the first one is written last
        when, where, who = when[last_first], where[last_first], who[last_first]
        fresh = when < times[where]
        times[where[fresh]], winners[where[fresh]] = when[fresh], who[fresh]
        clock, number = arrivals[:, -1], number + at_once
        going = clock < times.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
    return winners


def band_keys(data: np.ndarray, words: int, bands: int, rows: int) -> tuple[bytes, list[int]]:
    """A digest of a text's words, and its band keys (none without words).

    A text without repeated shingles has ``bands`` keys, any other up to twice
    as many: by weight and with equal weights, which share their key space.
    """
    hashes = word_hashes(data)
    digest = hashlib.blake2b(b" ".join(data.tobytes().split()), digest_size=16).digest()
    if not len(hashes):
        return digest, []
    elements, counts = np.unique(shingles(hashes, words), return_counts=True)
    weights = [np.ones(len(counts))]
    if counts.max() > 1:
        weights.append(1 + np.log(counts))
    found = []
    for weight in weights:
        keys = np.arange(1, bands + 1, dtype=np.uint64)
        for row in first_arrivals(elements, weight, bands * rows).reshape(bands, rows).T:
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
        found.append(keys)
    return digest, np.unique(np.concatenate(found)).view(np.int64).tolist()


def sketch(docs: DataFrame, words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``digest`` of the words and ``bands`` of every text."""
    def make(batches):
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            made = [band_keys(data[a:b], words, bands, rows) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d for d, _ in made], pa.binary()),
                 pa.array([k for _, k in made], pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        make, "doc_id bigint, digest binary, bands array<bigint>")


def compared(pairs: DataFrame, texts: DataFrame, words: int = WORDS, least: float = SIMILARITY) -> DataFrame:
    """Compare the texts of ``pairs`` (``a``, ``b``, ``star``: whether ``b`` is the centre of a large bucket).

    Adds the Jaccard ``similarity``, and ``linked`` if it is at least ``least``.
    Of a text compared with a centre it also tells the shingles only the text
    has (``own``) and only the centre has (``lacking``), and the ``excess`` of
    its differences over what a link allows.
    """
    def compare(batches):
        last, known = None, None
        for batch in batches:
            (one, at), (two, to) = text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b"))
            rows = []
            for i, (b, star) in enumerate(zip(batch.column("b").to_pylist(), batch.column("star").to_pylist())):
                if b != last:
                    last, known = b, np.unique(shingles(word_hashes(two[to[i]:to[i + 1]]), words))
                text = np.unique(shingles(word_hashes(one[at[i]:at[i + 1]]), words))
                own = np.setdiff1d(text, known, assume_unique=True)
                common = len(text) - len(own)
                union = len(known) + len(own)
                lacking = np.setdiff1d(known, text, assume_unique=True) if star else own[:0]
                rows.append((common / union if union else 1.0, common >= least * union,
                             own.view(np.int64) if star else (), lacking.view(np.int64),
                             least * union - common))
            kinds = [pa.float64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), *(pa.array([r[k] for r in rows], kinds[k]) for k in range(5))],
                ["a", "b", "similarity", "linked", "own", "lacking", "excess"])

    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "star", "text_a", "text_b").mapInArrow(
        compare, "a bigint, b bigint, similarity double, linked boolean, own array<bigint>, lacking array<bigint>, "
                 "excess double")


def bucket_pairs(buckets: DataFrame, small_size: int) -> DataFrame:
    """The pairs to compare in ``buckets`` (``key``, ``doc``, ``n`` members that are ``sought``, ``hub``, ``seeks``).

    Where up to ``small_size`` members are sought, all that seek meet each of
    them.  Pairs that must share several buckets (``shares``, ``seeks_from``) are
    left out if they share fewer, of up to ``SHARED``.  Elsewhere every member
    meets the greatest ``hub`` of those sought: a text and how central it is.
    """
    small, large = buckets.where(F.col("n") <= small_size), buckets.where(F.col("n") > small_size)
    centres = large.where("sought").groupBy("key").agg(F.max("hub").alias("hub")) \
        .select("key", F.bitwise_not("hub.doc").alias("b"))
    stars = large.join(centres, "key").where("doc != b").select(F.col("doc").alias("a"), "b", F.lit(True).alias("star"))
    one = small.where("seeks").select(
        "key", F.col("doc").alias("one"), F.col("sought").alias("one_sought"), "seeks_from")
    two = small.where("sought").select("key", F.col("doc").alias("two"), F.col("seeks").alias("two_seeks"), "shares")
    met_twice = F.col("one_sought") & F.col("two_seeks") & (F.col("one") < F.col("two"))
    each = one.join(two, "key").where((F.col("one") != F.col("two")) & ~met_twice).select(
        F.greatest("one", "two").alias("a"), F.least("one", "two").alias("b"),
        F.least(F.greatest("seeks_from", "shares"), F.lit(SHARED)).alias("needed"))
    each = each.groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.min("needed").alias("needed")) \
        .where("met >= needed").select("a", "b", F.lit(False).alias("star"))
    return each.union(stars).groupBy("a", "b").agg(F.max("star").alias("star"))


def _as_hub(central: str) -> Column:
    """The text ``doc`` as a centre; of equally central ones the smaller id is greater."""
    return F.struct(F.col(central).alias("central"), F.bitwise_not("doc").alias("doc"))


def difference_buckets(found: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The next buckets: texts that share a difference from a centre that one of them is not similar to.

    Differences are the shingles that only the text has and those that only the
    centre has.  If the ``cost`` of a text is what it lacks and ``least`` times
    what it has of its own, a text with an ``excess`` is linked to another one
    only if they share (excess + the other's cost) / (1 + ``least``) differences,
    which is about half of what the other one has.  Even if they share all that
    the other one lacks, something is missing unless that one is mainly a
    shortened centre.  So all but such ``shortened`` texts are looked for by what
    they have of their own, which few share, and not by what they lack.

    Of two sets that share so many, the ``SHARED`` rarest common elements stay,
    even if each leaves out its most common ones, ``SHARED`` fewer than it has to
    share.  So a text is ``sought`` by its rarest differences only, and one that
    ``seeks`` looks under more of its own.
    """
    stars = found.where(F.size("own") + F.size("lacking") > 0).withColumn("open", ~F.col("linked")) \
        .withColumn("cost", F.size("lacking") + least * F.size("own")) \
        .withColumn("added", least * (F.size("own") - F.size("lacking")))
    nearest = stars.where("open").groupBy("b").agg(F.min("excess").alias("nearest"))
    stars = stars.join(nearest, "b").withColumn("shortened", F.col("added") + F.col("nearest") <= 1e-6)
    bounds = stars.groupBy("b").agg(F.min(F.when(F.col("shortened"), F.col("cost"))).alias("least_cost"),
                                    F.min(F.when(~F.col("shortened"), F.col("added"))).alias("least_added"))
    share = 1 / (1 + least)

    def looked_for(shortened: bool, cost: str, least_cost: str, at_least: Column, keys: Column) -> DataFrame:
        """Texts that are ``shortened`` or not, and those that seek them, with the differences that they must share."""
        def whole(x: Column) -> Column:
            return F.greatest(F.ceil(x - 1e-6), F.lit(1))

        member = F.col("shortened") == F.lit(shortened)
        return stars.join(bounds.where(F.col(least_cost).isNotNull()), "b").where(member | F.col("open")).select(
            F.col("a").alias("doc"), "b", "similarity", "open",
            member.alias("member"), F.lit(shortened).alias("shortened"),
            whole((F.col(cost) + F.col("nearest")) * share).alias("shares"),
            whole(F.greatest(at_least, (F.col("excess") + F.col(least_cost)) * share)).alias("seeks_from"),
            F.explode(keys).alias("key"))

    own = F.transform("own", lambda s: F.xxhash64("b", s))
    lacking = F.transform("lacking", lambda s: F.xxhash64("b", s, F.lit(1)))
    members = saved(looked_for(False, "added", "least_added", F.lit(1.0), own).unionByName(looked_for(
        True, "cost", "least_cost", F.col("excess"), F.transform(F.concat(own, lacking), lambda s: F.xxhash64(s)))),
        "differences")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("open").alias("wanted"))
    commonest = Window.partitionBy("doc", "b", "shortened").orderBy(F.desc("n"), "key")
    # differences no other text has are the rarest of all, so they take no place before the others
    rare = saved(members.join(sizes.where("n > 1"), "key").withColumn("place", F.row_number().over(commonest))
                 .withColumn("sought", F.col("member") & (F.col("place") > F.col("shares") - SHARED))
                 .withColumn("seeks", F.col("open") & (F.col("place") > F.col("seeks_from") - SHARED))
                 .where("wanted AND (sought OR seeks)")
                 .select("key", "doc", _as_hub("similarity").alias("hub"), "sought", "seeks", "shares", "seeks_from"),
                 "rare-differences")
    met = rare.groupBy("key").agg(F.count_if("sought").alias("n"), F.count(F.lit(1)).alias("members"),
                                  F.max("seeks").alias("wanted"))
    return rare.join(met.where("n > 0 AND members > 1 AND wanted").select("key", "n"), "key")


def linked_pairs(members: DataFrame, docs: DataFrame, words: int = WORDS, least: float = SIMILARITY) -> DataFrame | None:
    """Pairs (``a``, ``b``) of similar texts that connect whatever shares a bucket of ``members`` (``key``, ``doc``)."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(members.join(sizes, "key"), "buckets")
    shares = members.groupBy("doc").agg(F.sum("n").cast("double").alias("central"))
    # a bucket without its family's source takes it from the other buckets of its members
    best = (members.where(F.col("n") > SMALL_BUCKET).join(shares, "doc")
            .groupBy("key").agg(F.max(_as_hub("central")).alias("hub")))
    hubs = members.join(best, "key").groupBy("doc").agg(F.max("hub").alias("hub"))
    buckets = saved(members.join(hubs, "doc", "left").withColumns({
        "sought": F.lit(True), "seeks": F.lit(True), "shares": F.lit(1), "seeks_from": F.lit(1)}), "buckets")
    texts = saved(docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
                  .join(shares.select(F.col("doc").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]), "texts")
    links, small_size = None, SMALL_BUCKET
    while not buckets.isEmpty():
        found = saved(compared(saved(bucket_pairs(buckets, small_size), "pairs"), texts, words, least), "compared")
        small_size = max(SMALL_DIFFERENCE, 2 * small_size)
        new = found.where("linked").select("a", "b")
        links = new if links is None else links.union(new)
        buckets = saved(difference_buckets(found, least), "buckets")
    return links


def components(edges: DataFrame) -> DataFrame:
    """``doc`` and ``root``, the smallest id it is connected to, for every end of an edge (``a``, ``b``).

    Each round joins all neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes.
    """
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a != b").distinct(), "edges")
    state = None
    while True:
        sides = now.union(now.select("b", "a"))
        least = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = sides.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).where("a != b").distinct())
        now = saved(small, "edges")
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            roots = now.select(F.col("a").alias("doc"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("doc"), "root").distinct())
        state = found


def duplicate_classes(docs: DataFrame, words: int = WORDS, least: float = SIMILARITY,
                      bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, for every row of ``docs``.

    Texts with the same words are one class, texts without words (or null)
    too.  Texts of fewer than ``words`` words only match such copies.
    """
    sketches = saved(sketch(docs, words, bands, rows), "sketches")
    copies = saved(sketches.groupBy("digest").agg(F.min("doc_id").alias("first")), "copies")
    firsts = sketches.join(copies, (sketches.digest == copies.digest) & (F.col("doc_id") == F.col("first"))) \
        .select(F.col("doc_id").alias("doc"), "bands").dropDuplicates(["doc"])
    links = linked_pairs(firsts.select("doc", F.explode("bands").alias("key")), docs, words, least)
    classes = copies.select("digest", F.col("first").alias("class_id"))
    if links is not None:
        roots = components(links)
        classes = (copies.join(roots, F.col("first") == F.col("doc"), "left")
                   .select("digest", F.coalesce("root", "first").alias("class_id")))
    return sketches.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each class: that with the smallest ``doc_id``; all columns stay."""
    kept = duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_id")).drop("_id").dropDuplicates(["doc_id"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
