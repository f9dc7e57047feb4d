"""Activity dashboards, churn-rate reports and score-history reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import CATEGORY_PATTERNS, matches_category, month_start


def daily_active_customers(daily: DataFrame) -> DataFrame:
    """Per event day: active and new customers, transactions, points earned and redeemed.

    A customer is new on its first clean day in the log.  Daily rows are unique
    per customer and day, so counting rows counts distinct customers.
    """
    firsts = (daily.groupBy("customer_id").agg(F.min("event_day").alias("event_day"))
              .groupBy("event_day").agg(F.count(F.lit(1)).alias("new_customers")))
    days = daily.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("txns").alias("txns"),
        F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"))
    return (days.join(firsts, "event_day", "left")
            .select("event_day", "active_customers",
                    F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
                    F.col("txns").cast("long"), F.col("earned").cast("long"),
                    F.col("redeemed").cast("long")))


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Share of each first-month cohort active in each later month, up to the log's last month.

    Months without activity are kept with ``active = 0``.  Work is on one row
    per customer and month; the calendar of offsets is generated per cohort.
    """
    months = daily.select("customer_id", month_start("event_day").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    last_month = months.select(F.max("month")).scalar()
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_id")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("month_offset"))
    return (grid.join(active, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", "month_offset", "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def activity_episodes(daily: DataFrame, quiet_days: int = 21) -> DataFrame:
    """Episodes of activity per customer, split by gaps of more than ``quiet_days``.

    ``ended`` is 1 when ``quiet_days`` quiet days after the episode were
    observed before the log's last day.  The window runs over daily rows
    partitioned by customer (at most one row per calendar day).
    """
    w = Window.partitionBy("customer_id").orderBy("event_day")
    last_day = daily.select(F.max("event_day")).scalar()
    marked = daily.select("customer_id", "event_day", "txns",
                          F.coalesce(F.datediff("event_day", F.lag("event_day").over(w)) > quiet_days,
                                     F.lit(True)).cast("int").alias("starts"))
    numbered = marked.withColumn(
        "episode_no", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("customer_id", "episode_no").agg(
        F.min("event_day").alias("start_day"), F.max("event_day").alias("end_day"),
        F.count(F.lit(1)).alias("active_days"), F.sum("txns").cast("long").alias("txns"))
        .withColumn("ended", (F.date_add("end_day", quiet_days) <= last_day).cast("int")))


def points_balance(clean: DataFrame) -> DataFrame:
    """Lifetime earned, redeemed and net points per customer over the given clean rows."""
    p = F.col("points")
    return clean.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0)).cast("long").alias("earned"),
        F.coalesce(F.sum(F.when(p < 0, p)), F.lit(0)).cast("long").alias("redeemed"),
        F.max("ts").alias("last_ts")) \
        .select("customer_id", "earned", "redeemed",
                (F.col("earned") + F.col("redeemed")).alias("balance"), "last_ts")


def categories_of(product: str) -> Column:
    """The categories that a product name matches; 'other' if none or if it is null."""
    tags = [F.when(F.coalesce(matches_category(product, p), F.lit(False)), F.lit(c)) for c, p in CATEGORY_PATTERNS.items()]
    matched = F.filter(F.array(*tags), lambda x: x.isNotNull())
    return F.when(F.size(matched) > 0, matched).otherwise(F.array(F.lit("other")))


def category_points_daily(pairs: DataFrame) -> DataFrame:
    """Lines and points per event day and product category (overlapping matches count in each).

    ``pairs`` holds one row per clean transaction and product line.  A line
    matching no category, or with a null product, is 'other'.
    """
    return (pairs.select(F.to_date("ts").alias("event_day"), "points",
                         F.explode(categories_of("product")).alias("category"))
            .groupBy("event_day", "category")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points")))


def approx_distinct_active(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: HyperLogLog estimate of distinct active customers, exact transactions."""
    return (clean.groupBy(month_start(F.to_date("ts")).alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers"),
                 F.count(F.lit(1)).alias("txns")))


def approx_quantiles(scores: DataFrame, probs: Sequence[float], by: str = "as_of",
                     value: str = "score", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``by`` group (rank error about 1/accuracy)."""
    probs = [float(p) for p in probs]
    q = F.percentile_approx(value, probs, accuracy)
    return (scores.groupBy(by).agg(q.alias("qs"))
            .select(by, F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                               F.col("qs").alias("v"))).alias("z"))
            .select(by, F.col("z.q").alias("q"), F.col("z.v").alias(value)))


def latest_per_customer(scores: DataFrame, value: str = "churn_probability") -> DataFrame:
    """Each customer's own newest score."""
    newest = F.max_by(F.struct("as_of", value), F.col("as_of"))
    return (scores.groupBy("customer_id").agg(newest.alias("n"))
            .select("customer_id", "n.as_of", F.col(f"n.{value}").alias(value)))


def campaign_tiers(scores: DataFrame, low: float = 0.4, high: float = 0.7,
                   value: str = "score") -> DataFrame:
    """Customers at or above ``low``: 'strategic' above ``high``, else 'mass'."""
    return (scores.where(F.col(value) >= low)
            .select("as_of", "customer_id", value,
                    F.when(F.col(value) > high, F.lit("strategic")).otherwise(F.lit("mass"))
                    .alias("tier")))


def rate_by(df: DataFrame, by: Sequence[str] | str, label: str = "churned") -> DataFrame:
    """Rows, positives and rate of ``label`` per group."""
    by = [by] if isinstance(by, str) else list(by)
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.count_if(F.col(label) == 1).alias(label))
            .withColumn(f"{label.replace('churned', 'churn')}_rate",
                        F.col(label) / F.col("n_rows")))


def score_band(score: Column, width: float = 0.1) -> Column:
    """``floor(score / width) * width``, with the top score 1 put in the last band."""
    n = int(round(1 / width))
    return (F.least(F.floor(score * n), F.lit(n - 1)) / F.lit(float(n))).cast("double")


def backtest(scores: DataFrame, outcome: DataFrame) -> DataFrame:
    """Realised churn rate by snapshot date and score band."""
    banded = scores.join(outcome, ["as_of", "customer_id"]).withColumn("band", score_band(F.col("score")))
    return (banded.groupBy("as_of", "band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("churned") == 1).alias("churned"),
        F.avg("score").alias("mean_score"))
        .select("as_of", "band", "n_rows", "churned",
                (F.col("churned") / F.col("n_rows")).alias("churn_rate"), "mean_score"))


def month_starts(first, last) -> list:
    """First days of the months from ``first`` to ``last`` inclusive."""
    import datetime as dt

    from lapse.sources.store import to_date

    a, b = to_date(first).replace(day=1), to_date(last)
    out = []
    while a <= b:
        out.append(a)
        a = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def churn_rate_by_snapshot(snap: DataFrame, dates: Sequence) -> DataFrame:
    """Active customers, churned and churn rate per listed snapshot date (zero rows kept)."""
    spark = snap.sparkSession
    cal = spark.createDataFrame([(d,) for d in dates], "as_of date")
    agg = snap.groupBy("as_of").agg(F.count(F.lit(1)).alias("active"),
                                    F.count_if(F.col("churned") == 1).alias("churned"))
    return (cal.join(agg, "as_of", "left")
            .select("as_of", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    F.coalesce("churned", F.lit(0)).cast("long").alias("churned"))
            .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                   F.col("active").cast("double"))))



def feature_drift(reference: DataFrame, current: DataFrame, features: Sequence[str],
                  by: str = "as_of") -> DataFrame:
    """Per date of ``current`` and feature: its mean and null share against the reference table.

    ``shift`` is the difference of means in units of the reference standard
    deviation (null when that deviation is 0), a cheap signal that the scored
    population no longer looks like the one the model was trained on.  Both
    sides are single grouped passes; the reference side has one row per
    feature and is joined by feature name.
    """
    def stacked(df, keys):
        cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                          for f in features])
        return df.select(*keys, F.explode(cells).alias("c")).select(*keys, "c.feature", "c.v")

    ref = (stacked(reference, []).groupBy("feature")
           .agg(F.avg("v").alias("ref_mean"), F.stddev_pop("v").alias("ref_std")))
    cur = (stacked(current, [by]).groupBy(by, "feature")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("v").alias("mean"),
                F.avg(F.col("v").isNull().cast("double")).alias("null_share")))
    return (cur.join(ref, "feature", "left")
            .select(by, "feature", "n_rows", "mean", "null_share", "ref_mean",
                    F.try_divide(F.col("mean") - F.col("ref_mean"),
                                 F.when(F.col("ref_std") > 0, F.col("ref_std"))).alias("shift")))


def balances_before(clean: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``customer_id``, ``as_of``) with the customer's ``balance`` of points before that day.

    Requests take their place among the customer's daily sums, and a running
    sum answers them, so no date is joined with the history before it.
    """
    moves = (clean.groupBy("customer_id", F.to_date("ts").alias("as_of"))
             .agg(F.coalesce(F.sum("points"), F.lit(0)).alias("points")).withColumn("asked", F.lit(0)))
    asked = wanted.select("customer_id", "as_of", F.lit(0).cast("bigint").alias("points"), F.lit(1).alias("asked"))
    before = (Window.partitionBy("customer_id").orderBy("as_of", F.desc("asked"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (moves.unionByName(asked).withColumn("balance", F.sum("points").over(before))
            .where("asked = 1").select("customer_id", "as_of", "balance"))


def value_at_risk(scores: DataFrame, clean: DataFrame, threshold: Column) -> DataFrame:
    """Per date: customers scored at or above ``threshold`` and the points they hold.

    ``balance`` adds up all their balances, ``spendable`` only those above 0.
    Dates with nobody at risk stay, with zeros.
    """
    held = balances_before(clean, scores.where(F.col("score") >= threshold).select("customer_id", "as_of"))
    sums = held.groupBy("as_of").agg(F.count(F.lit(1)).alias("customers"), F.sum("balance").alias("balance"),
                                     F.sum(F.greatest("balance", F.lit(0))).alias("spendable"))
    return scores.select("as_of").distinct().join(sums, "as_of", "left").select(
        "as_of", threshold.alias("threshold"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "balance", "spendable")])


def retention_by_first_product(rows: DataFrame, clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Churn rate of labelled ``rows`` by the product categories of the customer's first earning transaction.

    A row counts in each category among that transaction's lines, and in 'none'
    if it has no line or came after the row's date.
    """
    first = (clean.where("points > 0").groupBy("customer_id")
             .agg(F.min_by("txn_id", F.struct("ts", "txn_id")).alias("txn_id"), F.min("ts").alias("first_ts")))
    ways = (first.join(lines.select("txn_id", "product"), "txn_id")
            .select("customer_id", "first_ts", F.explode(categories_of("product")).alias("category"))
            .groupBy("customer_id").agg(F.min("first_ts").alias("first_ts"), F.collect_set("category").alias("found")))
    category = F.when(F.col("first_ts") < F.col("as_of").cast("timestamp_ntz"), F.col("found")) \
        .otherwise(F.array(F.lit("none")))
    return (rows.select("as_of", "customer_id", "churned").join(ways, "customer_id", "left")
            .select("customer_id", "churned", F.explode(category).alias("category")).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.col("churned") == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("n_rows")))
