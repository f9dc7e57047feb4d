"""Standard runs of every job on a folder of raw tables.

Each function takes a session and the folder holding ``point_transactions``,
``customers`` and ``product_lines`` and runs one job with the parameters the
project documents for it (snapshot dates in 2024, a 21-day window and
horizon, anchor 2024-07-01 and hold-out 2024-07-22).  Stores, lakes and
model registries are created in a new folder under the session's checkpoint
folder, so runs never share state unless a job asks for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import evaluation as ev
from lapse.operators import maintenance, reports, splits
from lapse.operators.activity import active_day_gaps, daily_activity
from lapse.operators.features import (GENERAL_COLUMNS, MODEL_FEATURES, fill_gap_indicator, general_features, rfm,
                                      transaction_features)
from lapse.operators.intervals import metric_intervals
from lapse.operators.labels import (churn_labels, cohort_keys, latest_snapshot_spine, newest_first,
                                    with_newest_snapshot)
from lapse.operators.summaries import active_in_periods, daily_sketches
from lapse.plans import features as fp
from lapse.plans import ingest as ip
from lapse.plans import modeling
from lapse.plans.custom import run_feature_query
from lapse.plans.erasure import erase_customers, write_product_lines
from lapse.session import work_folder
from lapse.sources import store as st
from lapse.sources.schemas import FEATURE_SCHEMAS
from lapse.sources.tables import (current_customers, orphan_lines, read_customers, read_product_lines, read_transactions,
                                  with_customer, with_products)

JUNE = ("2024-06-01", "2024-06-30")
SEPTEMBER = ("2024-09-01", "2024-09-30")
ANCHOR, HOLDOUT, HORIZON = "2024-07-01", "2024-07-22", 21


def d(value) -> dt.date:
    return st.to_date(value)


# ---------------------------------------------------------------- clean log and joins

def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fp.load_clean(spark, data_dir)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the raw feed into a new lake: clean log by event date, quarantine beside it."""
    lake = work_folder(spark, "lake")
    return ip.ingest(read_transactions(spark, data_dir), lake)


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot enter the clean log, with the reason, as written by the load."""
    lake = work_folder(spark, "lake")
    ip.ingest(read_transactions(spark, data_dir), lake)
    return ip.read_quarantine(spark, lake)


def incremental_transaction_load(spark: SparkSession, data_dir: str,
                                 mark: str = "2024-07-01 00:00:00") -> DataFrame:
    """Load rows that arrived before ``mark``, record the mark, then merge the rest."""
    lake = work_folder(spark, "lake")
    raw = read_transactions(spark, data_dir)
    cut = F.lit(mark).cast("timestamp_ntz")
    ip.ingest(raw.where(F.col("loaded_at") < cut), lake)
    ip.seed_mark(spark, lake, dt.datetime.fromisoformat(mark))
    return ip.incremental_load(raw, lake)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every customer, merged into a customer table."""
    lake = work_folder(spark, "customers")
    return modeling.merge_customers(read_customers(spark, data_dir), lake)


def transactions_with_email_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_customer(clean(spark, data_dir), current_customers(read_customers(spark, data_dir)))


def transactions_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_products(clean(spark, data_dir), read_product_lines(spark, data_dir))


def orphan_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_lines(read_transactions(spark, data_dir), read_product_lines(spark, data_dir))


def daily_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per customer, written partitioned by day and read back."""
    out = work_folder(spark, "daily_activity")
    daily = daily_activity(clean(spark, data_dir))
    daily.repartitionByRange("event_day", "customer_id").write.mode("overwrite") \
        .partitionBy("event_day").parquet(out)
    return spark.read.parquet(out).select("customer_id", "event_day", "txns", "earned", "redeemed",
                                          "first_ts", "last_ts")


def active_day_gaps_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_day_gaps(daily_activity(clean(spark, data_dir)))


# ---------------------------------------------------------------- feature snapshots

def rfm_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2024-06-01") -> DataFrame:
    snap = fp.build_snapshots(spark, data_dir, as_of, as_of, with_products=False, lifetime=False)
    return rfm(snap)


def _backfill_one(spark, data_dir, table, start=JUNE[0], stop=JUNE[1]):
    store = work_folder(spark, "store")
    return fp.backfill_table(spark, data_dir, store, table, start, stop)


def backfill_general_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backfill_one(spark, data_dir, "general_features")


def backfill_points_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backfill_one(spark, data_dir, "points_features")


def backfill_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backfill_one(spark, data_dir, "product_features")


def backfill_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backfill_one(spark, data_dir, "transaction_features")


def backfill_feature_store(spark: SparkSession, data_dir: str, start=SEPTEMBER[0],
                           stop=SEPTEMBER[1]) -> DataFrame:
    """All four tables for the range in one run; the rows stored per table and date."""
    store = work_folder(spark, "store")
    return fp.backfill(spark, data_dir, store, start, stop)


def general_features_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fp.build_snapshots(spark, data_dir, *JUNE, history="full", with_products=False)
    return general_features(snap)


def transaction_features_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fp.build_snapshots(spark, data_dir, *JUNE, history="full", with_products=False)
    return transaction_features(snap)


def fill_gap_indicator_run(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fp.build_snapshots(spark, data_dir, "2024-06-01", "2024-06-01", with_products=False)
    return fill_gap_indicator(transaction_features(snap)).select(
        "as_of", "customer_id", "mean_gap_days", "is_repeat")


# ---------------------------------------------------------------- store operations

def rewrite_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 06-01..06-10, then replace 06-05 and 06-06 with new rows for 06-05."""
    store = work_folder(spark, "store")
    table = "general_features"
    fp.backfill(spark, data_dir, store, "2024-06-01", "2024-06-10", (table,))
    new_rows = general_features(fp.build_snapshots(spark, data_dir, "2024-06-05", "2024-06-05",
                                                   with_products=False))
    new_rows = fp.materialise(new_rows)
    st.write_snapshots(new_rows, store, table, ["2024-06-05", "2024-06-06"])
    return st.read_snapshots(spark, store, table, FEATURE_SCHEMAS[table])


def read_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    fp.backfill(spark, data_dir, store, *JUNE, ("points_features",))
    return st.read_snapshots(spark, store, "points_features", FEATURE_SCHEMAS["points_features"],
                             ["2024-06-03", "2024-06-17", "2024-07-15"])


def general_scores(spark: SparkSession, data_dir: str, start, stop, horizon=None,
                   clean: DataFrame | None = None) -> DataFrame:
    """Stand-in score history: (recency + 40 div frequency) / 62 on general snapshot rows."""
    snap = fp.build_snapshots(spark, data_dir, start, stop, with_products=False, horizon=horizon, clean=clean)
    score = ((F.col("recency_days") + F.floor(F.lit(40) / F.col("frequency_days")))
             .cast("double") / F.lit(62.0))
    extra = ["churned"] if horizon else []
    return snap.select("as_of", "customer_id", score.alias("score"), *extra)


def read_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "scores")
    scores = fp.materialise(general_scores(spark, data_dir, "2024-09-28", "2024-09-30")
                            .withColumnRenamed("score", "churn_probability"))
    for day, factor in (("2024-09-28", 1.0), ("2024-09-30", 1.0), ("2024-09-30", 0.5)):
        modeling.write_scores(scores.where(F.col("as_of") == d(day))
                              .withColumn("churn_probability", F.col("churn_probability") * factor),
                              store, [day])
    return modeling.read_scores(spark, store)


def features_before_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redemption with its customer's newest features of a Monday up to its day."""
    store = work_folder(spark, "store")
    mondays = st.date_range("2024-01-08", "2024-09-30")[::7]
    fp.backfill(spark, data_dir, store, tables=("general_features",), dates=mondays)
    stored = st.read_snapshots(spark, store, "general_features", FEATURE_SCHEMAS["general_features"])
    redeemed = clean(spark, data_dir).where("points < 0").select("txn_id", "customer_id", "ts", "points", "tx_date")
    found = with_newest_snapshot(redeemed, stored, "tx_date")
    return found.select("txn_id", "customer_id", "ts", "points", "as_of",
                        F.datediff("tx_date", "as_of").alias("age_days"), *GENERAL_COLUMNS[2:])


def erase_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a lake and a store, then erase every customer whose current e-mail flag is missing."""
    lake, store = work_folder(spark, "lake"), work_folder(spark, "store")
    ip.ingest(read_transactions(spark, data_dir), lake)
    customers = modeling.merge_customers(read_customers(spark, data_dir), lake)
    write_product_lines(read_product_lines(spark, data_dir), lake)
    clean = ip.read_clean_log(spark, lake)
    fp.backfill(spark, data_dir, store, *SEPTEMBER, clean=clean)
    scores = fp.materialise(general_scores(spark, data_dir, *SEPTEMBER, clean=clean)
                            .withColumnRenamed("score", "churn_probability"))
    modeling.write_scores(scores, store, st.date_range(*SEPTEMBER))
    return erase_customers(customers.where("has_email IS NULL"), lake, store)


def latest_snapshot_spine_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    dates = st.date_range(*SEPTEMBER) + [d("2024-06-15")]
    fp.backfill(spark, data_dir, store, tables=("general_features",), dates=dates)
    stored = st.read_snapshots(spark, store, "general_features", FEATURE_SCHEMAS["general_features"])
    return latest_snapshot_spine(stored)


def custom_feature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    return run_feature_query(spark, data_dir, store, "signup_features", *JUNE, days=21)


def feature_store_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    fp.backfill(spark, data_dir, store, *JUNE)
    return fp.check_store(spark, store, *JUNE)


def snapshot_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a store around New Year in three runs that leave out dates and tables, then list what is missing."""
    store = work_folder(spark, "store")
    for start, stop, tables in (("2023-12-28", "2024-01-10", fp.ALL_TABLES),
                                ("2024-01-11", "2024-01-15", ("general_features", "transaction_features")),
                                ("2024-01-18", "2024-01-31", fp.ALL_TABLES)):
        fp.backfill(spark, data_dir, store, start, stop, tables)
    return fp.calendar_gaps(spark, store, "2023-12-25", "2024-01-31")


def late_rows_affected_dates(spark: SparkSession, data_dir: str,
                             mark: str = "2024-07-01 00:00:00") -> DataFrame:
    late = maintenance.late_transactions(read_transactions(spark, data_dir),
                                         F.lit(mark).cast("timestamp_ntz"))
    return maintenance.affected_dates(late, "2024-01-01", "2024-06-30")


# ---------------------------------------------------------------- dashboards and reports

def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_customers(daily_activity(clean(spark, data_dir)))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(daily_activity(clean(spark, data_dir)))


def activity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_episodes(daily_activity(clean(spark, data_dir)))


def points_balance_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    return reports.points_balance(fp.load_clean(spark, data_dir, None, as_of))


def category_points_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = clean(spark, data_dir).join(read_product_lines(spark, data_dir), "txn_id")
    return reports.category_points_daily(pairs)


def approx_distinct_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_active(clean(spark, data_dir))


def active_customers_by_period(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                               stop: str = SEPTEMBER[1], lengths: tuple[int, ...] = (1, 7, 28, 91)) -> DataFrame:
    """Store a sketch per day, then answer the periods of all ``lengths`` that end on each date from these alone."""
    stored = work_folder(spark, "daily_sketches")
    sketches = daily_sketches(clean(spark, data_dir))
    sketches.write.parquet(stored)
    last = F.explode(F.sequence(F.lit(d(start)), F.lit(d(stop)))).alias("last_day")
    periods = (spark.range(1).select(last).withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
               .select(F.expr("date_sub(last_day, days - 1)").alias("first_day"), "last_day"))
    return active_in_periods(periods, spark.read.schema(sketches.schema).parquet(stored))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = general_scores(spark, data_dir, *SEPTEMBER)
    return reports.approx_quantiles(scores, [i / 10 for i in range(1, 10)])


def latest_score_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = general_scores(spark, data_dir, *SEPTEMBER).withColumnRenamed("score", "churn_probability")
    return reports.latest_per_customer(scores)


def campaign_target_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_tiers(general_scores(spark, data_dir, "2024-09-30", "2024-09-30"))


def customer_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points held in September by customers scored at or above the threshold tuned on the training table."""
    scores = fp.materialise(general_scores(spark, data_dir, *SEPTEMBER))
    return reports.value_at_risk(scores, fp.load_clean(spark, data_dir, None, SEPTEMBER[1]),
                                 ev.tuned_threshold(scored(spark, data_dir), "dev"))


def backtest_scores_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = general_scores(spark, data_dir, *JUNE, horizon=HORIZON)
    return reports.backtest(scored.drop("churned"), scored.select("as_of", "customer_id", "churned"))


def churn_rate_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = reports.month_starts("2024-02-01", "2024-09-01")
    snap = fp.build_snapshots(spark, data_dir, dates[0], dates[-1], with_products=False,
                              horizon=HORIZON, where=lambda c: c.isin(dates))
    return reports.churn_rate_by_snapshot(snap, dates)


# ---------------------------------------------------------------- labels and model tables

def churn_labels_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    built = st.date_range("2024-05-01", "2024-06-30")
    fp.backfill(spark, data_dir, store, built[0], built[-1], ("general_features",))
    stored = st.read_snapshots(spark, store, "general_features", FEATURE_SCHEMAS["general_features"])
    return churn_labels(stored, HORIZON, built)


def training_cohort_run(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = fp.build_snapshots(spark, data_dir, "2024-01-01", "2024-09-10", with_products=False)
    return cohort_keys(snap, ANCHOR, HOLDOUT, HORIZON)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training table for the standard cohort, written to a new store and read back."""
    store = work_folder(spark, "store")
    return modeling.write_training_table(
        modeling.training_table(spark, data_dir, ANCHOR, HOLDOUT, HORIZON), store)


def newest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard training table, its newest snapshot first."""
    return newest_first(training(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return fp.materialise(modeling.training_table(spark, data_dir, ANCHOR, HOLDOUT, HORIZON))


def build_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_folder(spark, "store")
    fp.backfill(spark, data_dir, store, *SEPTEMBER)
    return modeling.scoring_table(spark, store)


def out_of_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.out_of_time_split(training(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    oot = splits.out_of_time_split(training(spark, data_dir))
    return splits.stratified_split(oot.where(F.col("split") == "dev"))


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    oot = splits.out_of_time_split(training(spark, data_dir))
    strat = splits.stratified_split(oot.where(F.col("split") == "dev"))
    return splits.cross_validation_folds(strat.where(F.col("split") == "train"))


def _dev_rows(spark, data_dir):
    table = training(spark, data_dir)
    newest = table.select(F.max("as_of")).scalar()
    return table.where(F.col("as_of") < newest)


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.class_profile(_dev_rows(spark, data_dir), MODEL_FEATURES)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.rank_features(splits.class_profile(_dev_rows(spark, data_dir), MODEL_FEATURES))


def churn_rate_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_by(training(spark, data_dir), "active_days_21")


def churn_rate_by_email_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = current_customers(read_customers(spark, data_dir)).select("customer_id", "has_email")
    rows = training(spark, data_dir).select("customer_id", "churned").join(flags, "customer_id", "left")
    return reports.rate_by(rows, "has_email")


def retention_by_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention_by_first_product(training(spark, data_dir), clean(spark, data_dir),
                                              read_product_lines(spark, data_dir))


# ---------------------------------------------------------------- evaluation on the stand-in score

def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return fp.materialise(ev.scored_set(modeling.training_table(spark, data_dir, ANCHOR, HOLDOUT,
                                                                HORIZON)))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored(spark, data_dir))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ks_curve(scored(spark, data_dir)).select("split", "score", "cdf_0", "cdf_1", "gap")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ks_statistic(scored(spark, data_dir))


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.gain_curve(scored(spark, data_dir))


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.lift_curve(scored(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_curve(scored(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_f1_threshold(ev.precision_recall_curve(scored(spark, data_dir)))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir)
    return ev.apply_threshold(s, ev.tuned_threshold(s, "dev"))


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_report(scored(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of the stand-in score with its 95% confidence interval over redrawn customers."""
    return metric_intervals(scored(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str, run_id: str = "standin-1") -> DataFrame:
    history = work_folder(spark, "runs")
    s = scored(spark, data_dir)
    for _ in range(2):
        modeling.write_run_metrics(ev.run_metrics(s, run_id), history)
    return modeling.read_run_metrics(spark, history, run_id)



def score_drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the September scoring population's model features against the training table."""
    store = work_folder(spark, "store")
    fp.backfill(spark, data_dir, store, *SEPTEMBER)
    current = fp.materialise(modeling.scoring_table_for_dates(spark, store, st.date_range(*SEPTEMBER)))
    return reports.feature_drift(training(spark, data_dir), current, MODEL_FEATURES)
