"""Keeping a feature store right: late arrivals, affected dates and quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import as_date
from lapse.sources.tables import is_valid_delivery

KEYS = ["as_of", "customer_id"]


def late_transactions(raw: DataFrame, mark: Column) -> DataFrame:
    """Valid transactions with no delivery before ``mark``: one row per txn_id.

    A transaction with any delivery (valid or not) before the mark counts as
    already loaded.
    """
    valid = is_valid_delivery()
    return (raw.where(F.col("txn_id").isNotNull())
            .groupBy("txn_id")
            .agg(F.min("loaded_at").alias("first_loaded_at"),
                 F.min(F.when(valid, F.col("customer_id"))).alias("customer_id"),
                 F.min(F.when(valid, F.to_date("ts"))).alias("event_day"))
            .where((F.col("first_loaded_at") >= mark) & F.col("customer_id").isNotNull()))


def changed_transactions(raw: DataFrame, mark: Column) -> DataFrame:
    """Transactions whose clean row deliveries since ``mark`` added or completed: one row per txn_id.

    Before the mark they had no valid delivery, or none that carries their points.
    """
    at, early = F.col("loaded_at"), F.col("loaded_at") < mark
    priced = F.col("points").isNotNull()
    return (raw.where(is_valid_delivery()).groupBy("txn_id")
            .agg(F.min_by("customer_id", at).alias("customer_id"), F.min_by(F.to_date("ts"), at).alias("event_day"),
                 F.max(early).alias("known"), F.min_by("points", F.when(priced, at)).alias("points"),
                 F.min_by("points", F.when(priced & early, at)).alias("known_points"))
            .where(~F.col("known") | ~F.col("points").eqNullSafe(F.col("known_points")))
            .select("txn_id", "customer_id", "event_day"))


def affected_dates(late: DataFrame, start, stop) -> DataFrame:
    """Per snapshot date in ``start..stop``: late transactions and customers dated before it.

    Lifetime features make every later snapshot affected, so a late row of day
    ``e`` touches all dates ``d > e``.  Transactions are first reduced to
    counts per day (and customers to their first late day), so the fan-out to
    dates works on a calendar-sized table.
    """
    per_day = late.groupBy("event_day").agg(F.count(F.lit(1)).alias("late_rows"))
    firsts = (late.groupBy("customer_id").agg(F.min("event_day").alias("event_day"))
              .groupBy("event_day").agg(F.count(F.lit(1)).alias("customers")))
    days = per_day.join(firsts, "event_day", "full")
    lo, hi = as_date(start), as_date(stop)
    fan = (days.where(F.col("event_day") < hi)
           .select(F.explode(F.sequence(F.greatest(F.date_add("event_day", 1), lo), hi)).alias("as_of"),
                   F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                   F.coalesce("customers", F.lit(0)).alias("customers")))
    return (fan.groupBy("as_of").agg(F.sum("late_rows").cast("long").alias("late_rows"),
                                     F.sum("customers").cast("long").alias("customers"))
            .where(F.col("late_rows") > 0))


def _between_ordered(*cols: Column) -> Column:
    cond = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        cond = cond & (a <= b)
    return cond


def table_violations(table: str) -> Column:
    """A row-level predicate that is true where the row breaks its table's value laws."""
    c = F.col
    if table == "general_features":
        ok = (c("recency_days").between(1, 21) & c("frequency_days").between(1, 21)
              & (c("tenure_days") >= c("recency_days")))
    elif table == "points_features":
        ok = (_between_ordered(c("earned_7"), c("earned_14"), c("earned_21"))
              & _between_ordered(c("redeemed_21"), c("redeemed_14"), c("redeemed_7"), F.lit(0)))
    elif table == "product_features":
        ok = F.lit(True)
        for s in ("share_chat", "share_reward", "share_checkin", "share_streak"):
            ok = ok & (c(s).isNull() | c(s).between(0.0, 1.0))
    elif table == "transaction_features":
        ok = (_between_ordered(c("txns_7"), c("txns_14"), c("txns_21"))
              & _between_ordered(c("active_days_7"), c("active_days_14"), c("active_days_21"))
              & (c("active_days_7") <= c("txns_7")) & (c("active_days_14") <= c("txns_14"))
              & (c("active_days_21") <= c("txns_21")))
    else:
        raise ValueError(table)
    return ~F.coalesce(ok, F.lit(False))


def quality_checks(table: str, rows: DataFrame, general: DataFrame, dates) -> DataFrame:
    """Per stored date of one table: rows, repeated keys, law violations and missing keys.

    Missing keys compare with the general snapshot of the same date: both
    directions for the points and transaction tables, only extra keys for the
    product table (customers without earning rows have none), 0 for general.
    """
    from lapse.sources.store import to_date

    spark = rows.sparkSession
    dates = [to_date(d) for d in dates]
    cal = spark.createDataFrame([(d,) for d in dates], "as_of date")
    base = rows.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("distinct_keys"),
        F.count_if(table_violations(table)).alias("violations"))
    if table == "general_features":
        missing = None
    else:
        mine = rows.select(*KEYS).distinct().withColumn("in_t", F.lit(1))
        gen = general.select(*KEYS).distinct().withColumn("in_g", F.lit(1))
        both = mine.join(gen, KEYS, "full")
        gap = F.col("in_t").isNull() | F.col("in_g").isNull() if table != "product_features" \
            else F.col("in_g").isNull()
        missing = both.groupBy("as_of").agg(F.count_if(gap).alias("missing_keys"))
    out = cal.join(base, "as_of", "left")
    if missing is not None:
        out = out.join(missing, "as_of", "left")
    else:
        out = out.withColumn("missing_keys", F.lit(0))
    n = F.coalesce("n_rows", F.lit(0))
    return out.select(F.lit(table).alias("table_name"), "as_of", n.cast("long").alias("n_rows"),
                      (n - F.coalesce("distinct_keys", F.lit(0))).cast("long").alias("duplicate_keys"),
                      F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
                      F.coalesce("missing_keys", F.lit(0)).cast("long").alias("missing_keys"))


def changed_rows(old: DataFrame, new: DataFrame, columns) -> DataFrame:
    """Per date: rows added, removed or altered between two versions of a snapshot table."""
    rest = [c for c in columns if c not in KEYS]
    o = old.select(*KEYS, F.struct(*rest).alias("o"))
    n = new.select(*KEYS, F.struct(*rest).alias("n"))
    diff = o.join(n, KEYS, "full").where(~F.col("o").eqNullSafe(F.col("n")))
    return diff.groupBy("as_of").agg(F.count(F.lit(1)).alias("changed"))
