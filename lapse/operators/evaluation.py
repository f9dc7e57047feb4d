"""Model evaluation on a scored set ``(split, label, score)``, exact and per split.

Curves have one point per distinct score.  They all come from one table with,
per split and distinct score ``t``, the counts of each class at ``t`` and at or
below ``t`` (see :func:`score_table`); the running counts use the bucketed
running sums of :mod:`lapse.operators.ordering`, so no split is gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.operators.ordering import running_sums

SPLIT, LABEL, SCORE = "split", "label", "score"


def stand_in_score(table: DataFrame) -> Column:
    """A model-free score for checking the evaluation jobs: (recency + 40 div active days) / 62."""
    return ((F.col("recency_days") + F.floor(F.lit(40) / F.col("active_days_21")))
            .cast("double") / F.lit(62.0))


def newest_date_split(table: DataFrame, dev: str = "dev", oot: str = "oot") -> Column:
    """'oot' for rows of the table's newest snapshot date, else 'dev' (a scalar subquery)."""
    newest = table.select(F.max("as_of")).scalar()
    return F.when(F.col("as_of") == newest, F.lit(oot)).otherwise(F.lit(dev))


def scored_set(training: DataFrame) -> DataFrame:
    """Scored set of a training table with the stand-in score and the out-of-time split."""
    return training.select("as_of", "customer_id", newest_date_split(training).alias(SPLIT),
                           F.col("churned").alias(LABEL), stand_in_score(training).alias(SCORE))


def predicted(threshold: float | Column | None = None) -> Column:
    """Default rule ``score > 0.5``; with a threshold ``score >= t``."""
    if threshold is None:
        return (F.col(SCORE) > 0.5).cast("int")
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (F.col(SCORE) >= t).cast("int")


def _rates(tp: Column, fp: Column, fn: Column, n: Column, correct: Column):
    zero = F.lit(0.0)
    return [
        (correct.cast("double") / n).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), zero).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), zero).alias("recall"),
    ]


def confusion_counts(scored: DataFrame, threshold=None) -> DataFrame:
    p, y = predicted(threshold), F.col(LABEL)
    return scored.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"))


def classification_metrics(scored: DataFrame, threshold=None) -> DataFrame:
    """Accuracy, and precision and recall of class 1 per split; 0 when a denominator is 0."""
    c = confusion_counts(scored, threshold)
    return c.select(SPLIT, "n_rows", *_rates(F.col("tp"), F.col("fp"), F.col("fn"),
                                             F.col("n_rows"), F.col("tp") + F.col("tn")))


def confusion_matrix(scored: DataFrame, threshold=None) -> DataFrame:
    """Four rows per split (actual x predicted), empty cells included."""
    c = confusion_counts(scored, threshold)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(name).alias("n_rows"))
                      for a, p, name in ((1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn"))])
    return (c.select(SPLIT, F.explode(cells).alias("c"))
            .select(SPLIT, "c.actual", "c.predicted", F.col("c.n_rows").cast("long").alias("n_rows")))


def score_table(scored: DataFrame) -> DataFrame:
    """Per split and distinct score: class counts at, at-or-below and at-or-above the score."""
    y = F.col(LABEL)
    counts = scored.groupBy(SPLIT, SCORE).agg(F.count_if(y == 1).alias("pos"),
                                              F.count_if(y == 0).alias("neg"))
    cum = running_sums(counts, [SPLIT], [SCORE], ["pos", "neg"])
    totals = counts.groupBy(SPLIT).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (cum.join(totals, SPLIT)
            .select(SPLIT, SCORE, "pos", "neg", "cum_pos", "cum_neg", "P", "N",
                    (F.col("P") - F.col("cum_pos") + F.col("pos")).alias("tp"),
                    (F.col("N") - F.col("cum_neg") + F.col("neg")).alias("fp")))


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """tp, fp, precision, recall and F1 of class 1 at every distinct score used as ``score >= t``.

    F1 is ``2 tp / (tp + fp + P)``, so it is 0, never undefined, where tp is 0.
    """
    t = score_table(scored)
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    return t.select(SPLIT, F.col(SCORE).alias("threshold"), tp.cast("long").alias("tp"),
                    fp.cast("long").alias("fp"),
                    (tp.cast("double") / (tp + fp)).alias("precision"),
                    F.try_divide(tp.cast("double"), P.cast("double")).alias("recall"),
                    (2.0 * tp / (tp + fp + P)).alias("f1"))


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """Per split the threshold with the greatest F1; the lowest threshold wins a tie."""
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    return curve.groupBy(SPLIT).agg(best.alias("b")).select(
        SPLIT, "b.threshold", "b.precision", "b.recall", "b.f1")


def tuned_threshold(scored: DataFrame, on_split: str = "dev") -> Column:
    """The best-F1 threshold of one split as a scalar subquery column."""
    best = best_f1_threshold(precision_recall_curve(scored))
    return best.where(F.col(SPLIT) == on_split).select("threshold").scalar()


def apply_threshold(scored: DataFrame, threshold: Column | float) -> DataFrame:
    """Reclassify every row with ``score >= threshold``."""
    return scored.select("as_of", "customer_id", SPLIT, LABEL, SCORE,
                         predicted(threshold).alias("predicted"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per split, ties counting one half; null with one class."""
    t = score_table(scored)
    below = F.col("cum_neg") - F.col("neg")
    pairs = F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg"))
    return t.groupBy(SPLIT).agg(
        F.try_divide(F.sum(pairs), F.first("P").cast("double") * F.first("N")).alias("auc"))


def ks_curve(scored: DataFrame) -> DataFrame:
    """Each class's share of scores at or below t; the gap is the KS curve."""
    t = score_table(scored)
    cdf0 = F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double"))
    cdf1 = F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double"))
    return t.select(SPLIT, SCORE, cdf0.alias("cdf_0"), cdf1.alias("cdf_1"),
                    (cdf0 - cdf1).alias("gap"), "cum_neg", "cum_pos", "P", "N")


def ks_statistic(scored: DataFrame) -> DataFrame:
    """Greatest ``cdf_0 - cdf_1`` per split and the lowest score reaching it.

    Gaps are compared exactly as ``cum_neg * P - cum_pos * N`` in decimals.
    """
    c = ks_curve(scored)
    exact = (F.col("cum_neg").cast("decimal(38,0)") * F.col("P").cast("decimal(38,0)")
             - F.col("cum_pos").cast("decimal(38,0)") * F.col("N").cast("decimal(38,0)"))
    best = F.max_by(F.struct("gap", SCORE), F.struct(exact, -F.col(SCORE)))
    return (c.groupBy(SPLIT).agg(best.alias("b"), F.min("P").alias("P"), F.min("N").alias("N"))
            .select(SPLIT,
                    F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("b.gap")).alias("ks"),
                    F.when((F.col("P") > 0) & (F.col("N") > 0), F.col(f"b.{SCORE}")).alias("at_score")))


def gain_curve(scored: DataFrame) -> DataFrame:
    """Share of each class captured against share targeted.

    Class 1 targets ``score >= t`` (highest scores first); class 0 targets
    ``score <= t``.  One point per split, class and distinct score.
    """
    t = score_table(scored)
    n = (F.col("P") + F.col("N")).cast("double")
    one = t.select(SPLIT, F.lit(1).alias("class"), SCORE,
                   ((F.col("tp") + F.col("fp")) / n).alias("targeted"),
                   F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("gain"))
    zero = t.select(SPLIT, F.lit(0).alias("class"), SCORE,
                    ((F.col("cum_pos") + F.col("cum_neg")) / n).alias("targeted"),
                    F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("gain"))
    return one.unionByName(zero)


def lift_curve(scored: DataFrame) -> DataFrame:
    """Gain divided by the share targeted, per split, class and score."""
    g = gain_curve(scored)
    return g.select(SPLIT, "class", SCORE, "targeted",
                    F.try_divide(F.col("gain"), F.col("targeted")).alias("lift"))


def threshold_report(scored: DataFrame, tuned_on: str = "dev") -> DataFrame:
    """Default (``> 0.5``) and tuned (``>= t``, best F1 on one split) metrics side by side."""
    t = tuned_threshold(scored, tuned_on)
    p_def, p_tun, y = predicted(None), predicted(t), F.col(LABEL)
    c = scored.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((p == a) & (y == b)).alias(f"{name}_{cell}")
          for name, p in (("default", p_def), ("tuned", p_tun))
          for cell, a, b in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0))])
    rows = []
    for name, thr in (("default", F.lit(0.5)), ("tuned", t)):
        tp, fp, fn, tn = (F.col(f"{name}_{x}") for x in ("tp", "fp", "fn", "tn"))
        rows.append(c.select(SPLIT, F.lit(name).alias("rule"), thr.cast("double").alias("threshold"),
                             *_rates(tp, fp, fn, F.col("n"), tp + tn)))
    return rows[0].unionByName(rows[1])


def run_metrics(scored: DataFrame, run_id: str, threshold=None) -> DataFrame:
    """Accuracy, precision, recall and AUC per split, long format, for a run history."""
    m = classification_metrics(scored, threshold).join(roc_auc(scored), SPLIT)
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"),
                                           F.col(k).cast("double").alias("metric_value"))
                                  for k in ("accuracy", "precision", "recall", "auc")]))
    return m.select(F.lit(run_id).alias("run_id"), SPLIT, stacked.alias("m")) \
        .select("run_id", SPLIT, "m.metric", "m.metric_value")
