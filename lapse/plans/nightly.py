"""The nightly churn run: new transactions in, one day's features and scores out.

A night reads what arrived since the last one and what earlier nights stored,
never the history.  Beside the clean log a lake keeps three tables by run date:

* ``changes``  -- transactions that the night added or gave points to,
* ``activity`` -- what they add to the daily rows of their customers,
* ``totals``   -- each customer's lifetime totals up to the run date.

The features of a date follow from the activity of its 21-day window and the
totals of that date.  Every table is written by run date and replaced as a whole.
The changes are written before the clean log is touched, so a night that stopped
anywhere can be run again, and repeating one, even an old one, gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.operators.activity import PRODUCT_DAILY_COLUMNS, daily_activity
from lapse.operators.features import FEATURE_TABLES, features_in_windows
from lapse.operators.labels import model_table_from_snapshot
from lapse.plans import modeling
from lapse.plans.features import materialise, ts_literal, write_tables
from lapse.plans.ingest import merge_clean_rows, read_clean_log
from lapse.sources.erased import without_erased
from lapse.sources.schemas import struct
from lapse.sources.store import (completed_dates, newest_completed, read_snapshots, to_date,
                                 write_snapshots)
from lapse.sources.tables import CLEAN_LOG_COLUMNS, clean_log

WINDOW = 21
SUMS = ["txns", "earned", "redeemed", *PRODUCT_DAILY_COLUMNS]

CHANGES_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("points", T.LongType()), T.StructField("first_loaded_at", T.TimestampNTZType()),
    T.StructField("tx_date", T.DateType()), T.StructField("known", T.BooleanType())])
ACTIVITY_SCHEMA = struct(("as_of", "date"), ("customer_id", "bigint"), ("event_day", "date"), ("new_day", "int"),
                         *((c, "bigint") for c in SUMS))
TOTALS_SCHEMA = struct(("as_of", "date"), ("customer_id", "bigint"), ("first_day", "date"), ("h_days", "bigint"),
                       ("h_txns", "bigint"), ("h_earned", "bigint"), ("h_last", "date"))


def _done(spark: SparkSession, lake: str, table: str, day: dt.date) -> bool:
    return not completed_dates(spark, lake, table, [day]).isEmpty()


def _store(df: DataFrame, lake: str, table: str, schema: T.StructType, day: dt.date) -> DataFrame:
    rows = materialise(df.withColumn("as_of", F.lit(day)).select(*[F.col(f.name).cast(f.dataType) for f in schema]))
    write_snapshots(rows, lake, table, [day])
    return rows


def take_in(raw: DataFrame, lake: str, day) -> DataFrame:
    """Merge what arrived since the last run, and before ``day``, into the clean log; returns the changes.

    Nights run in order: a night that was skipped is part of the next one.
    """
    spark, day = raw.sparkSession, to_date(day)
    if not _done(spark, lake, "changes", day):
        newest = newest_completed(spark, lake, "changes")
        if newest is not None and newest > day:
            raise ValueError(f"{day} was not run before {newest}, whose run took in its rows")
        batch = raw.where(F.col("loaded_at") < ts_literal(day))
        last = newest_completed(spark, lake, "changes", before=day)
        if last is not None:
            batch = batch.where(F.col("loaded_at") >= ts_literal(last))
        fresh = materialise(clean_log(without_erased(batch, lake)))
        days = [r[0] for r in fresh.select("tx_date").distinct().collect()]
        stored = read_clean_log(spark, lake).where(F.col("tx_date").isin(days)).select(
            "tx_date", "txn_id", F.col("points").alias("old_points"), F.lit(True).alias("known"))
        changed = (fresh.join(stored, ["tx_date", "txn_id"], "left").withColumn("known", F.coalesce("known", F.lit(False)))
                   .where("NOT known OR old_points IS NULL AND points IS NOT NULL"))
        _store(changed, lake, "changes", CHANGES_SCHEMA, day)
    changes = read_snapshots(spark, lake, "changes", CHANGES_SCHEMA, [day])
    merge_clean_rows(changes.select(*CLEAN_LOG_COLUMNS), lake)
    return changes


def add_activity(changes: DataFrame, lines: DataFrame, lake: str, day, last: dt.date | None) -> DataFrame:
    """What ``changes`` add to each customer's days; ``new_day`` is 1 where the customer was not active before.

    Points that reached a known transaction later add points, but no transaction.
    """
    spark = changes.sparkSession
    own = lines.join(changes.select("txn_id"), "txn_id", "left_semi")
    added = daily_activity(changes.where("NOT known"), own)
    late = daily_activity(changes.where("known"), own).withColumn("txns", F.lit(0).cast("bigint"))
    rows = added.unionByName(late).groupBy("customer_id", "event_day").agg(*[F.sum(c).alias(c) for c in SUMS])
    if last is None:
        return rows.withColumn("new_day", F.lit(1))
    days = [r[0] for r in changes.select("tx_date").distinct().collect()]
    before = (read_clean_log(spark, lake)
              .where(F.col("tx_date").isin(days) & (F.col("first_loaded_at") < ts_literal(last)))
              .select("customer_id", F.col("tx_date").alias("event_day")).distinct().withColumn("seen", F.lit(1)))
    return (rows.join(before, ["customer_id", "event_day"], "left")
            .withColumn("new_day", F.when(F.col("seen").isNull(), 1).otherwise(0)).drop("seen"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.min("first_day").alias("first_day"), F.sum("h_days").alias("h_days"), F.sum("h_txns").alias("h_txns"),
        F.sum("h_earned").alias("h_earned"), F.max("h_last").alias("h_last"))


def update_state(raw: DataFrame, lines: DataFrame, lake: str, day) -> None:
    """Take in a night's rows and bring activity and totals to ``day``.

    The first run of a lake reads all rows before ``day`` and starts its tables.
    """
    spark, day = raw.sparkSession, to_date(day)
    changes = take_in(raw, lake, day)
    last = newest_completed(spark, lake, "totals", before=day)
    rows = materialise(add_activity(changes, lines, lake, day, last))
    # totals hold the days before their date, so a transaction dated ahead of its arrival waits in the activity
    new = rows.where(F.col("event_day") < F.lit(day))
    if last is not None:
        waiting = read_snapshots(spark, lake, "activity", ACTIVITY_SCHEMA).where(
            (F.col("as_of") <= F.lit(last)) & (F.col("event_day") >= F.lit(last)) & (F.col("event_day") < F.lit(day)))
        new = new.unionByName(waiting.select(*new.columns))
    totals = new.select("customer_id", F.col("event_day").alias("first_day"), F.col("new_day").alias("h_days"),
                        F.col("txns").alias("h_txns"), F.col("earned").alias("h_earned"),
                        F.col("event_day").alias("h_last"))
    if last is not None:
        totals = totals.unionByName(read_snapshots(spark, lake, "totals", TOTALS_SCHEMA, [last]).drop("as_of"))
    # no later window reaches further back
    _store(rows.where(F.col("event_day") >= F.lit(day - dt.timedelta(days=WINDOW))), lake, "activity",
           ACTIVITY_SCHEMA, day)
    _store(_summed(totals), lake, "totals", TOTALS_SCHEMA, day)


def snapshot_from_state(spark: SparkSession, lake: str, day) -> DataFrame:
    """All features of one date from the activity of its window and the totals of that date."""
    day = to_date(day)
    first = day - dt.timedelta(days=WINDOW)
    window = (read_snapshots(spark, lake, "activity", ACTIVITY_SCHEMA)
              .where((F.col("as_of") <= F.lit(day)) & (F.col("event_day") >= F.lit(first)) & (F.col("event_day") < F.lit(day)))
              .groupBy("customer_id", "event_day").agg(*[F.sum(c).alias(c) for c in SUMS]))
    totals = read_snapshots(spark, lake, "totals", TOTALS_SCHEMA, [day]).drop("as_of")
    return features_in_windows(window.join(totals, "customer_id"), day, day, window=WINDOW)


def run_night(raw: DataFrame, lines: DataFrame, lake: str, store: str, model: PipelineModel, day) -> None:
    """One night: take in new rows, store the four feature tables of ``day`` and score its customers.

    Only rows with ``loaded_at`` before ``day`` are seen.  Other dates of the
    store stay untouched.
    """
    spark, day = raw.sparkSession, to_date(day)
    update_state(raw, lines, lake, day)
    snapshot = materialise(snapshot_from_state(spark, lake, day))
    write_tables(snapshot, store, {t: [day] for t in FEATURE_TABLES})
    scores = materialise(modeling.score_snapshot(model, model_table_from_snapshot(snapshot, labelled=False)))
    modeling.write_scores(scores, store, [day])


def scored_snapshots(spark: SparkSession, store: str, dates) -> DataFrame:
    """The model features and churn probability of every scored customer of the listed dates."""
    scores = modeling.read_scores(spark, store).where(F.col("as_of").isin([to_date(d) for d in dates]))
    return modeling.scoring_table_for_dates(spark, store, dates).join(scores, ["as_of", "customer_id"])
