"""Mix sources to target weights by entropy balancing.

Each document gets a rate, how often the mix takes it.  Among all rates that
bring every source to its target number of words, those closest in entropy to
taking each document once are exponentially tilted by the document's size, up to
the limit on copies.  The tilts are the solution of a convex dual, found by Newton steps whose sums Spark
takes over all documents.  Rates then become whole numbers of copies whose
sums stay as close to the target as the shortest documents allow.
"""

from __future__ import annotations

from itertools import cycle

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.shared import WORD, rank_within, saved

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: A document is taken this often at most.
MOST_COPIES = 3
MAX_STEPS = 60


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, none above ``most`` times its own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets, open_, left = {}, list(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            open_.remove(s)
    return targets


def _rate(tilt: Column, size: Column, most: int) -> Column:
    """An exponential tilt that stops at ``most``: 1 without a tilt."""
    return F.least(F.lit(float(most)), F.exp(tilt * size))


def balance(cells: DataFrame, targets: dict[str | None, float], totals: dict[str | None, int],
            most: int = MOST_COPIES, tolerance: float = 1e-7) -> dict[str | None, float]:
    """The tilt of each source at which its expected words meet the target.

    ``cells`` has ``source``, ``size`` and the number ``n`` of such documents.
    A Newton step that leaves the known bounds of a tilt is replaced by halving.
    """
    spark = cells.sparkSession
    # below -> no word is taken, above -> all are taken most often
    state = {s: [0.0, None, None] for s in targets if 0 < targets[s] < most * totals[s]}
    moving = dict(state)
    for _ in range(MAX_STEPS):
        if not moving:
            break
        tilts = spark.createDataFrame([(s, v[0]) for s, v in moving.items()], "of string, tilt double")
        rate = _rate(F.col("tilt"), F.col("size"), most)
        sums = (cells.join(F.broadcast(tilts), F.col("source").eqNullSafe(F.col("of")))  # a row for each source
                .groupBy("of").agg(F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                                   F.sum(F.when(rate < most, F.col("n") * F.col("size") ** 2 * rate).otherwise(0.0)).alias("slope"))
                .collect())
        for s, words, slope in sums:
            tilt, low, high = state[s]
            gap = targets[s] - words
            if abs(gap) <= tolerance * targets[s]:
                del moving[s]
                continue
            low, high = (tilt, high) if gap > 0 else (low, tilt)
            new = tilt + gap / slope if slope > 0 else None
            if new is None or (low is not None and new <= low) or (high is not None and new >= high):
                new = (low + high) / 2 if None not in (low, high) else tilt * 2
            state[s][:] = new, low, high
    return {s: round(v[0], 15) for s, v in state.items()}


def copies_of(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``text``): how many ``copies`` the mix takes.

    The size of a document is its number of words (null text: 0); one without
    words is taken once.  A null source is a source of its own, the last.  Equal
    input gives equal copies.
    """
    sizes = saved(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                  "sizes")
    cells = saved(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-cells")
    # a row for each source, which a recipe of weights names one by one
    totals = {r[0]: r[1] for r in cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    targets = source_targets(totals, weights, most)
    tilts = balance(cells, targets, totals, most)
    spark = docs.sparkSession
    recipe = F.broadcast(spark.createDataFrame(
        [(s, totals[s], targets[s], tilts.get(s), float(most) if targets[s] else 0.0) for s in totals],
        "of string, source_size bigint, target double, tilt double, edge_rate double"))
    rate = F.when(F.col("size") == 0, F.lit(1.0)).otherwise(
        F.coalesce(_rate(F.col("tilt"), F.col("size"), most), F.col("edge_rate")))
    rated = cells.join(recipe, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", F.round(rate, 9))
    # a source has as many cells as its documents have different sizes
    shared = rated.groupBy("of").applyInPandas(
        lambda group: whole_copies(group, most),
        "of string, cell bigint, n bigint, all_copies bigint, source_size bigint, target double")
    ranked = rank_within(sizes, ["source", "size"], ["doc_id"])
    return (ranked.join(shared, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("cell")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.expr("all_copies div n") + (F.col("rank") < F.expr("all_copies % n")).cast("int"))
                    .alias("copies")))


def whole_copies(cells: pd.DataFrame, most: int = MOST_COPIES) -> pd.DataFrame:
    """Copies for all documents of each size, so that the words taken keep up with the words due.

    Long documents come first and shorter ones make up for what their rounding left over.
    """
    cells = cells.sort_values("size", ascending=False)
    due = taken = 0.0
    copies = []
    for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
        due += size * n * rate
        copies.append(min(most * n, max(0, round((due - taken) / size))) if size else n)
        taken += size * copies[-1]
    return cells.rename(columns={"size": "cell"}).assign(all_copies=copies)[
        ["of", "cell", "n", "all_copies", "source_size", "target"]]


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    Rows that share a ``doc_id`` are all taken as often as the one taken most.
    """
    copies = copies_of(docs, weights, most).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_n"))
    return (docs.join(copies.where("_n > 0"), F.col("doc_id") == F.col("_id"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the standard mix takes of every document in ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return copies_of(docs).select("doc_id", "size", "source_size", "target",
                                  (F.col("size") * F.col("copies")).alias("taken"))
