"""Churn labels, training cohort and the assembly of model tables from the store."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import as_date
from lapse.operators.features import (GENERAL_COLUMNS, MODEL_FEATURES, POINTS_COLUMNS,
                                      PRODUCT_COLUMNS, TRANSACTION_COLUMNS, fill_gap_indicator)
from lapse.sources.store import to_date

KEYS = ["as_of", "customer_id"]


def training_cohort(anchor, holdout, horizon: int = 21) -> Callable[[Column], Column]:
    """Predicate on ``as_of``: month starts before ``anchor - horizon``, or the hold-out date.

    Sampling one snapshot a month limits the weight of very active customers;
    month starts on or after ``anchor - horizon`` are left out because their
    label period is not over yet.
    """
    cutoff = F.date_sub(as_date(anchor), horizon)
    hold = as_date(holdout)
    return lambda d: ((F.dayofmonth(d) == 1) & (d < cutoff)) | (d == hold)


def cohort_keys(snapshot_keys: DataFrame, anchor, holdout, horizon: int = 21) -> DataFrame:
    """Keys of the training cohort, each once."""
    keep = training_cohort(anchor, holdout, horizon)
    return snapshot_keys.select(*KEYS).where(keep(F.col("as_of"))).distinct()


def one_row_per_key(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Collapse repeated rows of a key into the greatest row, compared column by column.

    ``max`` over a struct of the non-key columns in table order (nulls lowest)
    is deterministic and runs as a partial aggregate, so a key repeated many
    times never gathers its rows in one place before the reduction.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest]))


def churn_labels(snapshots: DataFrame, horizon: int = 21,
                 built_dates: Iterable | None = None) -> DataFrame:
    """Label each stored key: 1 when the customer is absent from the snapshot ``horizon`` days later.

    With ``built_dates`` the label is null when that later snapshot was never
    built (an immature label), instead of calling everyone churned.
    """
    keys = snapshots.select(*KEYS).distinct()
    later = keys.select(F.date_sub("as_of", horizon).alias("as_of"), "customer_id",
                        F.lit(1).alias("seen_later"))
    churned = F.when(F.col("seen_later").isNull(), 1).otherwise(0)
    if built_dates is not None:
        built = sorted({to_date(d) for d in built_dates})
        churned = F.when(F.date_add("as_of", horizon).isin(built), churned)
    return keys.join(later, KEYS, "left").select(*KEYS, churned.cast("int").alias("churned"))


def latest_snapshot_spine(snapshots: DataFrame) -> DataFrame:
    """Keys at the table's newest date (one date for everyone, not each customer's newest)."""
    newest = snapshots.select(F.max("as_of")).scalar()
    return snapshots.where(F.col("as_of") == newest).select(*KEYS).distinct()


def with_newest_snapshot(events: DataFrame, snapshots: DataFrame, day: str = "event_day") -> DataFrame:
    """Attach to each event its customer's newest snapshot row that is not later than the event's ``day``.

    Events without one stay, with nulls.  Snapshots and the days with events are
    put in one order and the last snapshot is carried forward.  A customer has
    one row per day there, however many events, so no range join and no large
    window is needed.
    """
    values = [c for c in snapshots.columns if c != "customer_id"]
    found = snapshots.select("customer_id", F.col("as_of").alias(day), F.struct(*values).alias("snapshot"))
    asked = events.where(F.col("customer_id").isNotNull()).select("customer_id", day).distinct()
    days = (asked.withColumn("snapshot", F.lit(None).cast(found.schema["snapshot"].dataType)).unionByName(found)
            .groupBy("customer_id", day).agg(F.max("snapshot").alias("snapshot")))
    before = Window.partitionBy("customer_id").orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.select("customer_id", day, F.last("snapshot", ignorenulls=True).over(before).alias("snapshot"))
    return (events.join(carried, ["customer_id", day], "left")
            .select(*events.columns, *[F.col(f"snapshot.{c}").alias(c) for c in values]))


def assemble(spine: DataFrame, general: DataFrame, points: DataFrame, product: DataFrame,
             transaction: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Join the four feature tables onto a spine of keys: the 25 model features per key.

    Each table is reduced to one row per key first, so repeated stored rows
    cannot multiply the spine.  Product shares stay null for a customer without
    a product row; the mean gap gets its sentinel and presence flag.
    """
    out = spine.select(*KEYS).distinct()
    if labels is not None:
        out = out.join(one_row_per_key(labels.select(*KEYS, "churned")), KEYS, "left")
    for table, cols in ((general, GENERAL_COLUMNS), (points, POINTS_COLUMNS),
                        (product, PRODUCT_COLUMNS), (transaction, TRANSACTION_COLUMNS)):
        out = out.join(one_row_per_key(table.select(*cols)), KEYS, "left")
    out = fill_gap_indicator(out)
    head = KEYS + (["churned"] if labels is not None else [])
    return out.select(*head, *MODEL_FEATURES)


def model_table_from_snapshot(snap: DataFrame, labelled: bool = True) -> DataFrame:
    """The model table straight from a combined snapshot (one row per key by construction)."""
    out = fill_gap_indicator(snap.drop("has_product_row"))
    head = KEYS + (["churned"] if labelled else [])
    return out.select(*head, *MODEL_FEATURES)


def newest_first(table: DataFrame) -> DataFrame:
    """The table ordered by snapshot date, newest first, then customer."""
    return table.orderBy(F.desc("as_of"), F.asc("customer_id"))
