"""Model tables, training, scoring and their sinks.

* training table -- labelled cohort snapshots with the 25 features,
* scoring table  -- the newest stored snapshot with the same features,
* model registry -- ``<registry>/<name>/<version>/`` holding a ``PipelineModel``,
* scores         -- churn probability per key, partitioned by ``as_of``,
* run history    -- metrics per run, partitioned by ``run_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import evaluation as ev
from lapse.operators import model as ml
from lapse.operators import splits
from lapse.operators.features import MODEL_FEATURES
from lapse.operators.labels import KEYS, assemble, model_table_from_snapshot, training_cohort
from lapse.plans.features import build_snapshots, materialise
from lapse.sources import store as st
from lapse.sources.erased import without_erased
from lapse.sources.schemas import FEATURE_SCHEMAS, RUN_METRICS_SCHEMA, SCORES_SCHEMA
from lapse.sources.tables import CUSTOMERS_SCHEMA, current_customers


#: Folders a customer table is divided into.
CUSTOMER_PARTS = 64


def training_table(spark: SparkSession, data_dir: str, anchor, holdout, horizon: int = 21,
                   history: str = "as_of", raw: DataFrame | None = None,
                   lines: DataFrame | None = None) -> DataFrame:
    """Cohort snapshots with label and the 25 model features, built in one pass.

    Only the cohort dates are materialised: the snapshot explode keeps month
    starts before ``anchor - horizon`` and the hold-out date, and the label
    period rows of the same pass give the label.
    """
    anchor, holdout = st.to_date(anchor), st.to_date(holdout)
    stop = max(holdout, anchor - dt.timedelta(days=horizon + 1))
    snap = build_snapshots(spark, data_dir, None, stop, history, True, horizon,
                           where=training_cohort(anchor, holdout, horizon), raw=raw, lines=lines)
    return model_table_from_snapshot(snap, labelled=True)


def write_training_table(table: DataFrame, store: str) -> DataFrame:
    """Store the training table; dates of an earlier cohort go."""
    spark = table.sparkSession
    location = st.table_location(store, "training_table")
    table.repartitionByRange("as_of", "customer_id").write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("as_of").parquet(location)
    return spark.read.parquet(location).select(*table.columns)


def scoring_table(spark: SparkSession, store: str) -> DataFrame:
    """Every key of the newest stored general snapshot with the 25 model features."""
    newest = st.newest_stored(spark, store, "general_features")
    return scoring_table_for_dates(spark, store, [newest] if newest else [])


def scoring_table_for_dates(spark: SparkSession, store: str, dates) -> DataFrame:
    """The 25 model features for every general-feature key of the listed stored dates."""
    tables = {t: st.read_snapshots(spark, store, t, FEATURE_SCHEMAS[t], dates) for t in FEATURE_SCHEMAS}
    spine = tables["general_features"].select(*KEYS)
    return assemble(spine, tables["general_features"], tables["points_features"],
                    tables["product_features"], tables["transaction_features"])


def merge_customers(incoming: DataFrame, lake: str) -> DataFrame:
    """Merge customer rows into the customer table of ``lake`` and return its current rows.

    ``<lake>/customer_versions`` keeps one row per (customer, updated_at);
    ``<lake>/customers`` holds the newest version of each customer with its
    version count.  Incoming rows may be raw versions or rows of an earlier
    merge; merging the same rows again, or in another order, changes nothing.
    """
    spark = incoming.sparkSession
    versions_path = f"{lake.rstrip('/')}/customer_versions"
    current_path = f"{lake.rstrip('/')}/customers"
    cols = CUSTOMERS_SCHEMA.fieldNames()
    rows = without_erased(incoming.select(*cols).where(F.col("customer_id").isNotNull()), lake)
    existing = st.read_table(spark, versions_path, CUSTOMERS_SCHEMA)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    versions = rows.dropDuplicates(["customer_id", "updated_at"]).checkpoint(eager=True)
    # partitions are replaced once all rows are written, so a job that dies before loses nothing
    part = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_PARTS)).cast("int")
    for rows, path in ((versions, versions_path), (current_customers(versions), current_path)):
        (rows.withColumn("part", part).repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
    return spark.read.parquet(current_path).drop("part")


# ---------------------------------------------------------------- scores and run history

def write_scores(scores: DataFrame, store: str, dates) -> None:
    """Replace the listed dates of the score table; other dates stay."""
    st.replace_partitions(scores.select(*SCORES_SCHEMA.fieldNames()),
                          st.table_location(store, "scores"), "as_of", dates)


def read_scores(spark: SparkSession, store: str) -> DataFrame:
    return st.read_snapshots(spark, store, "scores", SCORES_SCHEMA)


def write_run_metrics(metrics: DataFrame, history: str) -> None:
    """Replace the run's partition of the run history, keeping other runs."""
    runs = [r[0] for r in metrics.select("run_id").distinct().collect()]
    st.replace_partitions(metrics.select(*RUN_METRICS_SCHEMA.fieldNames()), history, "run_id", runs)


def read_run_metrics(spark: SparkSession, history: str, run_id: str | None = None) -> DataFrame:
    df = st.read_table(spark, history, RUN_METRICS_SCHEMA)
    if df is None:
        return spark.createDataFrame([], RUN_METRICS_SCHEMA)
    df = df.select(*RUN_METRICS_SCHEMA.fieldNames())
    return df if run_id is None else df.where(F.col("run_id") == run_id)


# ---------------------------------------------------------------- model registry

def model_location(registry: str, name: str, version: int) -> str:
    return f"{registry.rstrip('/')}/{name}/{version}"


def save_model(model: PipelineModel, registry: str, name: str, version: int) -> str:
    path = model_location(registry, name, version)
    model.write().overwrite().save(path)
    return path


def load_model(registry: str, name: str, version: int) -> PipelineModel:
    return PipelineModel.load(model_location(registry, name, version))


def remembered_features(model: PipelineModel) -> list[str]:
    """The input names a saved pipeline assembles, in its order."""
    from pyspark.ml.feature import VectorAssembler

    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[len("_in_"):] if c.startswith("_in_") else c for c in stage.getInputCols()]
    raise ValueError("model has no assembler stage")


# ---------------------------------------------------------------- splits of a training table

def split_rows(table: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Every training row with split 'train', 'test' (stratified) or 'oot' (newest date)."""
    oot = splits.out_of_time_split(table)
    dev = oot.where(F.col("split") == "dev")
    strat = splits.stratified_split(dev, train_share=train_share, seed=seed)
    labels = strat.unionByName(oot.where(F.col("split") == "oot"))
    return table.join(labels.select(*KEYS, "split"), KEYS)


def with_folds(train_rows: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    f = splits.cross_validation_folds(train_rows, folds=folds, seed=seed)
    return train_rows.join(f.select(*KEYS, "fold"), KEYS)


def split_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy on every split, precision, recall and AUC on test and out-of-time rows."""
    s = predictions.select("as_of", "customer_id", "split", F.col("churned").alias("label"),
                           F.col("churn_probability").alias("score"))
    m = ev.run_metrics(s, "run").drop("run_id")
    keep = (F.col("metric") == "accuracy") | F.col("split").isin("test", "oot")
    return m.where(keep)


def score_snapshot(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """Keys and churn probability, the model's inputs selected by their remembered names."""
    inputs = scoring.select(*KEYS, *remembered_features(model))
    return ml.churn_probability(model, inputs, KEYS).drop("predicted")


def score_latest(spark: SparkSession, store: str, registry: str, name: str = "churn_forest",
                 version: int = 1) -> DataFrame:
    """Score the newest stored snapshot with a saved model and replace that date's scores."""
    model = load_model(registry, name, version)
    scores = materialise(score_snapshot(model, scoring_table(spark, store)))
    dates = [r[0] for r in scores.select("as_of").distinct().collect()]
    write_scores(scores, store, dates)
    return read_scores(spark, store).where(F.col("as_of").isin(dates))
