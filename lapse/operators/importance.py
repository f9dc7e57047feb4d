"""How much a model relies on each feature: its ranking after the feature's values are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.evaluation import roc_auc
from lapse.operators.model import churn_probability
from lapse.operators.ordering import ordered_rank


def shuffled_values(numbered: DataFrame, features: Sequence[str], shuffles: int, seed: int,
                    keys: Sequence[str]) -> DataFrame:
    """Each feature's values dealt out anew: ``feature``, ``shuffle``, ``at`` (the row that gets it) and ``value``.

    A value goes to the row whose number is the value's rank in a random order,
    so no feature is gathered in one task.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = (numbered.select(*keys, F.explode(values).alias("v"))
            .select(*keys, "v.feature", "v.value", F.explode(F.sequence(F.lit(1), F.lit(shuffles))).alias("shuffle"))
            .withColumn("draw", F.xxhash64(F.lit(seed), "feature", "shuffle", *keys)))
    return ordered_rank(long, ["feature", "shuffle"], ["draw", *keys], name="at") \
        .select("feature", "shuffle", "at", "value")


def permutation_importance(model: PipelineModel, rows: DataFrame, features: Sequence[str], shuffles: int = 5,
                           seed: int = 42, keys: Sequence[str] = ("as_of", "customer_id")) -> DataFrame:
    """Per feature the ROC area of ``rows`` as they are, its mean after each shuffle, and the difference.

    ``rows`` have unique ``keys``, a ``churned`` label and the ``features``; they
    should be materialised.  All figures are null if the rows hold a single class.
    """
    def areas(scored: DataFrame, split) -> DataFrame:
        probability = churn_probability(model, scored.withColumn("split", split), ["split", "churned"])
        return roc_auc(probability.select("split", F.col("churned").alias("label"),
                                          F.col("churn_probability").alias("score")))

    draw = rows.withColumn("draw", F.xxhash64(F.lit(seed), *keys))
    numbered = ordered_rank(draw, [], ["draw", *keys], name="at").drop("draw")
    dealt = numbered.join(shuffled_values(numbered, features, shuffles, seed, keys), "at")
    dealt = dealt.select("churned", "feature", "shuffle", *[
        F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f).cast("double")).alias(f) for f in features])
    base = areas(rows, F.lit("all")).select("auc").scalar()
    shuffled = (areas(dealt, F.concat_ws(" ", "feature", "shuffle"))
                .select(F.substring_index("split", " ", 1).alias("feature"), "auc"))
    # rounding hides the order in which the few areas were added
    loss = shuffled.withColumn("base_auc", base).groupBy("feature", "base_auc").agg(
        F.round(F.avg(F.col("base_auc") - F.col("auc")), 12).alias("loss"))
    return loss.withColumn("shuffled_auc", F.col("base_auc") - F.col("loss")).select(
        "feature", "base_auc", "shuffled_auc", (F.col("base_auc") - F.col("shuffled_auc")).alias("importance"))
