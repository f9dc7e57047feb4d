"""Daily activity: the clean log reduced to one row per customer and active day.

Every windowed feature, label and dashboard reads these rows instead of the
transaction log.  A customer has at most one row per calendar day, so even an
account that holds a large share of all transactions contributes only one row
per day after the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import CATEGORY_PATTERNS, day_of, matches_category

DAILY_COLUMNS = ["customer_id", "event_day", "txns", "earned", "redeemed", "first_ts", "last_ts"]
PRODUCT_DAILY_COLUMNS = ["earning_txns", "pair_points"] + [f"{c}_points" for c in CATEGORY_PATTERNS]


def lines_per_transaction(lines: DataFrame) -> DataFrame:
    """Per transaction id: number of product lines and of lines matching each category."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(F.coalesce(matches_category("product", p), F.lit(False))).alias(f"n_{c}")
             for c, p in CATEGORY_PATTERNS.items()]
    return lines.groupBy("txn_id").agg(*aggs)


def daily_activity(clean: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per customer and calendar day of ``ts`` with at least one clean transaction.

    ``txns`` counts transactions whatever their points; ``earned`` and
    ``redeemed`` sum positive and negative points (0 when none; null points add
    nothing).  With ``lines``, also the product-mix sums over the day's
    transactions with points >= 0, each transaction paired with each of its
    lines (one pair with no product when it has none):

    * ``earning_txns`` -- transactions with points >= 0,
    * ``pair_points``  -- points summed over all pairs,
    * ``<category>_points`` -- points summed over pairs whose product matches.

    The lines are first reduced to one row per transaction, so the join with
    the clean log is one-to-one and both sides are partitioned by ``txn_id``.
    """
    tx = clean.select("txn_id", "customer_id", "ts", "points")
    points = F.col("points")
    aggs = [
        F.count(F.lit(1)).alias("txns"),
        F.coalesce(F.sum(F.when(points > 0, points)), F.lit(0)).cast("long").alias("earned"),
        F.coalesce(F.sum(F.when(points < 0, points)), F.lit(0)).cast("long").alias("redeemed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
    if lines is not None:
        tx = tx.join(lines_per_transaction(lines), "txn_id", "left")
        earning = points >= 0
        pairs = F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1))
        aggs += [
            F.count_if(F.coalesce(earning, F.lit(False))).alias("earning_txns"),
            F.coalesce(F.sum(F.when(earning, points * pairs)), F.lit(0)).cast("long").alias("pair_points"),
        ]
        aggs += [F.coalesce(F.sum(F.when(earning, points * F.coalesce(F.col(f"n_{c}"), F.lit(0)))),
                            F.lit(0)).cast("long").alias(f"{c}_points")
                 for c in CATEGORY_PATTERNS]
    return tx.groupBy("customer_id", day_of("ts").alias("event_day")).agg(*aggs)


def active_day_gaps(daily: DataFrame) -> DataFrame:
    """Each active day with the customer's previous active day and the gap in days.

    The window is partitioned by customer over daily rows, so a partition holds
    at most one row per calendar day of that customer.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("event_day")
    prev = F.lag("event_day").over(w)
    return (daily.select("customer_id", "event_day")
            .select("customer_id", "event_day", prev.alias("previous_day"))
            .withColumn("gap_days", F.datediff("event_day", "previous_day")))


def trailing_window(clean: DataFrame, as_of, days: int = 21) -> DataFrame:
    """Clean rows with ``as_of - days <= ts < as_of``, stamped with ``as_of``.

    For one date; the snapshot builders use the exploded form for many dates.
    """
    from lapse.functions.columns import as_date

    d = as_date(as_of)
    lo = F.date_sub(d, days).cast("timestamp_ntz")
    return clean.where((F.col("ts") >= lo) & (F.col("ts") < d.cast("timestamp_ntz"))) \
        .withColumn("as_of", d)


def earning_rows(clean: DataFrame) -> DataFrame:
    """Transactions with points >= 0: zero stays, negative and null points go."""
    return clean.where(F.col("points") >= 0)


def first_per_day(clean: DataFrame) -> DataFrame:
    """The first transaction of each customer and day (earliest ``ts``, then ``txn_id``).

    An aggregate with ``min_by`` rather than a numbered window, so a customer
    day with very many transactions is reduced map-side before the shuffle.
    """
    order = F.struct("ts", "txn_id")
    first = F.min_by(F.struct("txn_id", "ts", "points"), order)
    return (clean.groupBy("customer_id", day_of("ts").alias("event_day"))
            .agg(first.alias("f"))
            .select("customer_id", "event_day", "f.txn_id", "f.ts", "f.points"))
