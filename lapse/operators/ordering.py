"""Exact running sums and ranks without sending a whole group to one task.

A window ordered over a whole split would put every row of the split in one
partition.  Instead rows are cut into ordered buckets (approximate quantiles of
the ordering column, computed per group in one aggregate), running sums are
taken inside each bucket, and each bucket adds the total of the buckets before
it, taken from the small table of bucket totals.  The result is exact; only
the bucket sizes depend on the quantile estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUCKETS = 64


def running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 value_cols: Sequence[str], n_buckets: int | None = None,
                 prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over the rows of the same group up to this one.

    Rows are ordered by ``order_cols`` (the first one numeric); the order must
    be total within a group.  ``group_cols`` are expected to have few values
    (splits, classes).  There are as many buckets as shuffle partitions, which
    follow the size of the data, and ``LEAST_BUCKETS`` at least.
    """
    n_buckets = n_buckets or max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    group_cols, order_cols, value_cols = list(group_cols), list(order_cols), list(value_cols)
    if not group_cols:
        keep = df.columns
        out = running_sums(df.withColumn("_all", F.lit(0)), ["_all"], order_cols, value_cols,
                           n_buckets, prefix)
        return out.select(*keep, *[f"{prefix}{v}" for v in value_cols])
    lead = order_cols[0]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(lead).cast("double"), probs, 10000).alias("_bounds"))
    x = F.col(lead).cast("double")
    bucketed = df.join(bounds, group_cols, "left") \
        .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < x))) \
        .drop("_bounds")
    within = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = bucketed.select("*", *[F.sum(v).over(within).alias(f"_in_{v}") for v in value_cols])
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = (Window.partitionBy(*group_cols).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_bucket",
                            *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0))
                              .alias(f"_off_{v}") for v in value_cols])
    out = inner.join(offsets, group_cols + ["_bucket"], "left")
    return out.select(*df.columns,
                      *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}")
                        for v in value_cols])


def ordered_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 n_buckets: int | None = None, name: str = "rank") -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order, exactly."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, group_cols, order_cols, ["_one"], n_buckets, prefix="_cum")
    return ranked.withColumnRenamed("_cum_one", name).drop("_one")
