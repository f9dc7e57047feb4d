"""Confidence intervals of evaluation metrics from redraws of the customers.

A redraw gives every customer a random number of copies, Poisson distributed
with mean 1, and each copy brings all rows of the customer.  The number comes
from a hash of customer, redraw and seed, so all redraws are taken in one pass
over the rows, and neither row order nor partitioning changes them.

The area under the ROC curve needs the rows in order of score.  Each task reads
one range of scores and adds up its redraws; the first and the last score of a
range, which may continue in the next one, are kept apart and joined afterwards.
What leaves a task has a fixed size, however many rows it read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.evaluation import LABEL, SCORE, SPLIT, predicted, run_metrics

REDRAWS = 500
ROWS_AT_ONCE = 2000
#: Chance that a customer is drawn at most 0, 1, 2 ... times.
_AT_MOST = np.cumsum([exp(-1) / factorial(k) for k in range(17)])
_SUMS = ["pos", "neg", "tp", "fp"]


def copies_drawn(customers: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How often each customer (row) is drawn in each redraw (column)."""
    x = customers.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = x + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_AT_MOST, (x >> np.uint64(11)) / 2.0 ** 53, side="right").astype(np.float64)


class _Range:
    """Sums of one split within one range of scores, fed in order of score."""

    def __init__(self, split: str, redraws: int):
        self.split, self.first, self.last = split, None, None
        self.inner_score, self.inner, self.pairs = None, np.zeros((4, redraws)), np.zeros(redraws)

    def add(self, scores: np.ndarray, sums: np.ndarray) -> None:
        """``sums`` has pos, neg, tp and fp (first axis) of each distinct score (second) and redraw (third)."""
        if self.last is not None:
            if self.last[0] == scores[0]:
                sums[:, 0] += self.last[1]
            else:
                scores = np.concatenate([[self.last[0]], scores])
                sums = np.concatenate([self.last[1][:, None], sums], axis=1)
        self.last = scores[-1], sums[:, -1].copy()
        scores, sums = scores[:-1], sums[:, :-1]
        if len(scores) and self.first is None:
            self.first = scores[0], sums[:, 0].copy()
            scores, sums = scores[1:], sums[:, 1:]
        if len(scores):
            self.inner_score = scores[0] if self.inner_score is None else self.inner_score
            pos, neg = sums[0], sums[1]
            self.pairs += (pos * (self.inner[1] + np.cumsum(neg, axis=0) - neg / 2)).sum(axis=0)
            self.inner += sums.sum(axis=1)

    def parts(self) -> Iterator[pd.DataFrame]:
        inner = None if self.inner_score is None else (self.inner_score, self.inner)
        for part in (self.first, inner, self.last):
            if part is not None:
                yield pd.DataFrame({SPLIT: self.split, "edge": part is not inner, SCORE: part[0],
                                    "redraw": np.arange(len(self.pairs)), **dict(zip(_SUMS, part[1])),
                                    "pairs": self.pairs if part is inner else 0.0})


def redrawn_metrics(scored: DataFrame, threshold=None, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """``accuracy``, ``precision``, ``recall`` and ``auc`` per split and ``redraw``; ``auc`` is null with one class."""
    def add_up(frames):
        now = None
        for frame in frames:
            for at in range(0, len(frame), ROWS_AT_ONCE):
                for split, rows in frame.iloc[at:at + ROWS_AT_ONCE].groupby(SPLIT, sort=False):
                    if now is None or now.split != split:
                        if now is not None:
                            yield from now.parts()
                        now = _Range(split, redraws)
                    scores, one, hit = (rows[c].to_numpy() for c in (SCORE, LABEL, "predicted"))
                    starts = np.flatnonzero(np.concatenate([[True], scores[1:] != scores[:-1]]))
                    drawn = copies_drawn(rows["customer_id"].to_numpy(), redraws, seed)
                    kinds = (one == 1, one == 0, (one == 1) & (hit == 1), (one == 0) & (hit == 1))
                    now.add(scores[starts], np.stack([np.add.reduceat(drawn * k[:, None], starts) for k in kinds]))
        if now is not None:
            yield from now.parts()

    rows = scored.select(SPLIT, "customer_id", F.col(LABEL).cast("int"), F.col(SCORE).cast("double"),
                         predicted(threshold).alias("predicted"))
    parts = (rows.repartitionByRange(SPLIT, SCORE, "customer_id").sortWithinPartitions(SPLIT, SCORE)
             .mapInPandas(add_up, f"{SPLIT} string, edge boolean, {SCORE} double, redraw int, "
                                  "pos double, neg double, tp double, fp double, pairs double")
             .groupBy(SPLIT, "redraw", SCORE, "edge").agg(*[F.sum(c).alias(c) for c in [*_SUMS, "pairs"]]))
    lower = Window.partitionBy(SPLIT, "redraw").orderBy(SCORE).rowsBetween(Window.unboundedPreceding, -1)
    pairs = (F.when(F.col("edge"), F.col("pos") * F.col("neg") / 2).otherwise(F.col("pairs"))
             + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0.0)))
    total = (parts.withColumn("pairs", pairs).groupBy(SPLIT, "redraw")
             .agg(*[F.sum(c).alias(c) for c in [*_SUMS, "pairs"]]).where("pos + neg > 0"))
    return total.selectExpr(
        SPLIT, "redraw", "(tp + neg - fp) / (pos + neg) AS accuracy", "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "coalesce(try_divide(tp, pos), 0D) AS recall", "try_divide(pairs, pos * neg) AS auc")


def metric_intervals(scored: DataFrame, threshold=None, redraws: int = REDRAWS, seed: int = 42,
                     confidence: float = 0.95) -> DataFrame:
    """Every metric of every split with the bounds ``low`` and ``high`` of its confidence interval."""
    tail = (1 - confidence) / 2
    metrics = ("accuracy", "precision", "recall", "auc")
    drawn = redrawn_metrics(scored, threshold, redraws, seed)
    bounds = drawn.groupBy(SPLIT).agg(*[F.percentile(m, F.array(F.lit(tail), F.lit(1 - tail))).alias(m) for m in metrics])
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("b")) for m in metrics]))
    bounds = bounds.select(SPLIT, cells.alias("c")).select(SPLIT, "c.metric", "c.b")
    known = F.col("metric_value").isNotNull()
    return run_metrics(scored, "", threshold).join(bounds, [SPLIT, "metric"], "left").select(
        SPLIT, "metric", "metric_value", F.when(known, F.col("b")[0]).alias("low"),
        F.when(known, F.col("b")[1]).alias("high"))
