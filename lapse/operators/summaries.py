"""Distinct customers of any period from one small stored summary per day.

A day's summary is a HyperLogLog sketch of its active customers.  Sketches of
several days merge into that of the whole period, in which a customer counts
once.  A period therefore costs a few kilobytes per day, however many
transactions there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base 2 logarithm of a sketch's size; estimates are off by about 1.2% on average.
SKETCH_SIZE = 13


def daily_sketches(clean: DataFrame) -> DataFrame:
    """``event_day`` and the ``sketch`` of its active customers, for every day with transactions."""
    return (clean.groupBy(F.to_date("ts").alias("event_day"))
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("sketch")))


def active_in_periods(periods: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimated ``active_customers`` of each period (``first_day`` to ``last_day``, inclusive).

    Periods without activity, or that end before they start, have 0.  Days are
    merged in calendar order, so a period's figure never depends on the others.
    """
    keys = ["first_day", "last_day"]
    days = (periods.select(*keys).distinct().where("first_day <= last_day")
            .withColumn("event_day", F.explode(F.sequence("first_day", "last_day"))))
    merged = (days.join(sketches, "event_day").groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct("event_day", "sketch")))["sketch"].alias("s"))
              .select(*keys, F.hll_sketch_estimate(F.reduce(
                  F.slice("s", 2, F.size("s")), F.col("s")[0], lambda a, b: F.hll_union(a, b)))
                      .alias("n")))
    return periods.select(*keys).distinct().join(merged, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("active_customers"))
