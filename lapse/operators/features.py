"""Snapshot features for many dates in one plan.

A snapshot at date ``d`` covers the customers with a clean transaction in the
trailing window ``[d - 21 days, d)``; ``d`` itself is excluded.  Instead of
re-running a query per date, each daily row is sent to every snapshot it
affects: a row of day ``e`` lies in window ``w`` of snapshot ``e + k`` exactly
when ``1 <= k <= w``.  One ``explode`` of ``k`` and one grouping by
``(customer_id, as_of)`` then give all windows of all dates.  Customer history
totals (first day, active days, transactions, points) come from a running
window over the same daily rows, partitioned by customer, which also
partitions the grouping, so the whole plan has a single shuffle after the
daily reduction.

Rows with ``k <= 0`` (``as_of`` at or before the day) say the customer was
active in the label period ``[as_of, as_of + horizon)``; asking for a horizon
adds the churn label to the same pass.

``history`` chooses what the lifetime features see:

* ``"as_of"`` -- only days before the snapshot date (no future rows),
* ``"full"``  -- the customer's whole log, rows at or after the snapshot
  date included (comparable with older feature tables built that way, but
  the label period leaks into the features).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import CATEGORY_PATTERNS, as_date, ratio_half_up
from lapse.sources.store import to_date

WINDOWS = (21, 14, 7)

GENERAL_COLUMNS = ["as_of", "customer_id", "recency_days", "frequency_days", "monetary_points",
                   "tenure_days", "txns_per_day", "points_per_day"]
POINTS_COLUMNS = ["as_of", "customer_id"] + [f"earned_{w}" for w in WINDOWS] + \
    [f"redeemed_{w}" for w in WINDOWS]
PRODUCT_COLUMNS = ["as_of", "customer_id", "share_chat", "share_reward", "share_checkin",
                   "share_streak", "chat_points_per_day"]
TRANSACTION_COLUMNS = ["as_of", "customer_id"] + [f"txns_{w}" for w in WINDOWS] + \
    [f"active_days_{w}" for w in WINDOWS] + ["mean_gap_days"]

FEATURE_TABLES = {
    "general_features": GENERAL_COLUMNS,
    "points_features": POINTS_COLUMNS,
    "product_features": PRODUCT_COLUMNS,
    "transaction_features": TRANSACTION_COLUMNS,
}

# The 25 model inputs, in model order.
MODEL_FEATURES = (GENERAL_COLUMNS[2:] + POINTS_COLUMNS[2:] + PRODUCT_COLUMNS[2:]
                  + TRANSACTION_COLUMNS[2:] + ["is_repeat"])


def scan_bounds(start=None, stop=None, history: str | None = "as_of", window: int = 21,
                horizon: int | None = None):
    """The ``[low, high)`` range of transaction dates a snapshot job must read (None = open).

    ``history=None`` means the job needs no lifetime features, so the trailing
    window bounds the low end too.  The bounds are applied to the raw log
    before deduplication, where the filter still reaches the Parquet scan.
    """
    import datetime as dt

    low = high = None
    if stop is not None and history != "full":
        high = to_date(stop) + dt.timedelta(days=(horizon or 0))
    if start is not None and history is None:
        low = to_date(start) - dt.timedelta(days=window)
    return low, high


def snapshot_features(daily: DataFrame, start=None, stop=None,
                      where: Callable[[Column], Column] | None = None,
                      history: str = "as_of", window: int = 21,
                      windows: Sequence[int] = WINDOWS, horizon: int | None = None,
                      with_products: bool = True) -> DataFrame:
    """All snapshot features for every requested date, one row per (as_of, customer_id).

    Dates are ``start``..``stop`` inclusive (either may be open) further
    restricted by ``where(as_of)``.  ``daily`` comes from
    :func:`lapse.operators.activity.daily_activity` (with lines when
    ``with_products``).  With ``horizon`` the result also has ``churned``.
    """
    return features_in_windows(with_history(daily, history), start, stop, where, window, windows, horizon, with_products)


def with_history(daily: DataFrame, history: str = "as_of") -> DataFrame:
    """Daily rows with their customer's totals: first and last active day, active days, transactions and points."""
    if history not in ("as_of", "full"):
        raise ValueError("history must be 'as_of' or 'full'")
    day = F.col("event_day")
    cust = Window.partitionBy("customer_id")
    frame = cust.orderBy("event_day").rowsBetween(Window.unboundedPreceding, Window.currentRow) \
        if history == "as_of" else cust
    return daily.select(
        "*",
        F.min(day).over(frame).alias("first_day"),
        F.count(F.lit(1)).over(frame).alias("h_days"),
        F.sum("txns").over(frame).alias("h_txns"),
        F.sum("earned").over(frame).alias("h_earned"),
        F.max(day).over(frame).alias("h_last"),
    )


def features_in_windows(hist: DataFrame, start=None, stop=None, where: Callable[[Column], Column] | None = None,
                        window: int = 21, windows: Sequence[int] = WINDOWS, horizon: int | None = None,
                        with_products: bool = True) -> DataFrame:
    """Snapshot features from daily rows that carry their customer's totals (see :func:`snapshot_features`)."""
    day = F.col("event_day")
    lo_k = -(horizon - 1) if horizon else 1
    if start is not None:
        hist = hist.where(day >= F.date_sub(as_date(start), window))
    if stop is not None:
        hist = hist.where(day < F.date_add(as_date(stop), horizon or 0))
    k = F.col("k")
    exploded = (hist.select("*", F.explode(F.sequence(F.lit(lo_k), F.lit(window))).alias("k"))
                .withColumn("as_of", F.date_add(day, k)))
    if start is not None:
        exploded = exploded.where(F.col("as_of") >= as_date(start))
    if stop is not None:
        exploded = exploded.where(F.col("as_of") <= as_date(stop))
    if where is not None:
        exploded = exploded.where(where(F.col("as_of")))

    in_w = k >= 1

    def within(w):
        return (k >= 1) & (k <= w)

    aggs = [
        F.min(F.when(in_w, k)).alias("recency_days"),
        F.count(F.when(in_w, 1)).alias("frequency_days"),
        F.min(F.when(in_w, F.col("first_day"))).alias("first_day"),
        F.max(F.when(in_w, F.col("h_days"))).alias("h_days"),
        F.max(F.when(in_w, F.col("h_txns"))).alias("h_txns"),
        F.max(F.when(in_w, F.col("h_earned"))).alias("h_earned"),
        F.max(F.when(in_w, F.col("h_last"))).alias("h_last"),
    ]
    for w in windows:
        aggs += [
            F.coalesce(F.sum(F.when(within(w), F.col("earned"))), F.lit(0)).cast("long").alias(f"earned_{w}"),
            F.coalesce(F.sum(F.when(within(w), F.col("redeemed"))), F.lit(0)).cast("long").alias(f"redeemed_{w}"),
            F.coalesce(F.sum(F.when(within(w), F.col("txns"))), F.lit(0)).cast("long").alias(f"txns_{w}"),
            F.count(F.when(within(w), 1)).alias(f"active_days_{w}"),
        ]
    if with_products:
        earning_day = in_w & (F.col("earning_txns") > 0)
        aggs += [F.count(F.when(earning_day, 1)).alias("earning_days"),
                 F.sum(F.when(earning_day, F.col("pair_points"))).alias("pair_total")]
        aggs += [F.sum(F.when(earning_day, F.col(f"{c}_points"))).alias(f"{c}_total")
                 for c in CATEGORY_PATTERNS]
    if horizon:
        aggs.append(F.count(F.when(k <= 0, 1)).alias("future_days"))

    grouped = (exploded.groupBy("customer_id", "as_of").agg(*aggs)
               .where(F.col("frequency_days") > 0))

    cols = [
        F.col("as_of"), F.col("customer_id"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency_days"),
        F.col(f"earned_{window}").alias("monetary_points") if window in windows
        else F.lit(None).cast("long").alias("monetary_points"),
        F.datediff("as_of", "first_day").alias("tenure_days"),
        F.floor(F.col("h_txns") / F.col("h_days")).cast("long").alias("txns_per_day"),
        (F.col("h_earned").cast("double") / F.col("h_days")).alias("points_per_day"),
    ]
    cols += [F.col(f"earned_{w}") for w in windows] + [F.col(f"redeemed_{w}") for w in windows]
    if with_products:
        has = F.col("earning_days") > 0
        cols += [F.when(has, ratio_half_up(F.col(f"{c}_total"), F.col("pair_total"))).alias(f"share_{c}")
                 for c in CATEGORY_PATTERNS]
        cols.append(F.when(has, ratio_half_up(F.col("chat_total"), F.col("earning_days")))
                    .alias("chat_points_per_day"))
        cols.append(has.alias("has_product_row"))
    cols += [F.col(f"txns_{w}") for w in windows] + [F.col(f"active_days_{w}") for w in windows]
    cols.append(ratio_half_up(F.datediff("h_last", "first_day"), F.col("h_days") - 1)
                .alias("mean_gap_days"))
    if horizon:
        cols.append((F.col("future_days") == 0).cast("int").alias("churned"))
    return grouped.select(*cols)


def general_features(snap: DataFrame) -> DataFrame:
    return snap.select(*GENERAL_COLUMNS)


def points_features(snap: DataFrame) -> DataFrame:
    return snap.select(*POINTS_COLUMNS)


def product_features(snap: DataFrame) -> DataFrame:
    """Only customers with at least one earning pair in the window have a product row."""
    return snap.where(F.col("has_product_row")).select(*PRODUCT_COLUMNS)


def transaction_features(snap: DataFrame) -> DataFrame:
    return snap.select(*TRANSACTION_COLUMNS)


def feature_table(snap: DataFrame, table: str) -> DataFrame:
    return {"general_features": general_features, "points_features": points_features,
            "product_features": product_features,
            "transaction_features": transaction_features}[table](snap)


def fill_gap_indicator(df: DataFrame, column: str = "mean_gap_days", flag: str = "is_repeat",
                       value: float = -1.0) -> DataFrame:
    """Replace a null gap with a sentinel and add a flag that is 1 where the gap was present.

    The flag marks two or more distinct active days before the snapshot, not two purchases.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.coalesce(F.col(column), F.lit(value)).cast("double").alias(column),
                     F.col(column).isNotNull().cast("int").alias(flag))


def rfm(snap: DataFrame) -> DataFrame:
    """Recency, frequency and earned points: who was active in the window and how much."""
    return snap.select("as_of", "customer_id", "recency_days", "frequency_days", "monetary_points")
