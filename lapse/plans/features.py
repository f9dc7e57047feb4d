"""Feature backfill jobs: build snapshots for a date range and store them by date.

One backfill computes every requested date in a single plan (see
:mod:`lapse.operators.features`), materialises the snapshot once in the
checkpoint folder and writes each feature table from it, replacing only the
requested dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.activity import daily_activity
from lapse.operators.features import (FEATURE_TABLES, feature_table, scan_bounds,
                                      snapshot_features)
from lapse.session import checkpoint_root
from lapse.sources.store import (completed_dates, date_range, read_snapshots, record_completed,
                                 stored_counts, to_date, write_snapshots)
from lapse.sources.tables import clean_log, read_product_lines, read_transactions
from lapse.sources.schemas import FEATURE_SCHEMAS

ALL_TABLES = tuple(FEATURE_TABLES)
#: Tables with features of the trailing window only; they never need older transactions.
WINDOW_TABLES = {"points_features", "product_features"}


def ts_literal(day) -> Column:
    return F.lit(f"{to_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def bounded_raw(raw: DataFrame, low=None, high=None) -> DataFrame:
    """Raw deliveries with ``low <= ts < high`` (open ends allowed).

    All deliveries of a transaction share ``ts``, so filtering before the
    deduplication is exact, and the predicate is pushed into the Parquet scan.
    """
    if low is not None:
        raw = raw.where(F.col("ts") >= ts_literal(low))
    if high is not None:
        raw = raw.where(F.col("ts") < ts_literal(high))
    return raw


def bounded_log(clean: DataFrame, low=None, high=None) -> DataFrame:
    """Rows of the stored clean log with ``low <= tx_date < high``; other dates are not read."""
    if low is not None:
        clean = clean.where(F.col("tx_date") >= F.lit(to_date(low)))
    if high is not None:
        clean = clean.where(F.col("tx_date") < F.lit(to_date(high)))
    return clean


def load_clean(spark: SparkSession, data_dir: str, low=None, high=None,
               raw: DataFrame | None = None) -> DataFrame:
    raw = read_transactions(spark, data_dir) if raw is None else raw
    return clean_log(bounded_raw(raw, low, high))


def build_snapshots(spark: SparkSession, data_dir: str, start=None, stop=None,
                    history: str = "as_of", with_products: bool = True,
                    horizon: int | None = None,
                    where: Callable[[Column], Column] | None = None,
                    raw: DataFrame | None = None, lines: DataFrame | None = None,
                    lifetime: bool = True, clean: DataFrame | None = None) -> DataFrame:
    """Snapshot features for ``start``..``stop`` read from the raw tables of ``data_dir``.

    ``raw`` and ``lines`` replace the tables of ``data_dir`` when given, and a
    stored ``clean`` log replaces ``raw``, which saves removing repeated deliveries.
    ``lifetime=False`` allows the scan to skip history older than the window
    (only valid when no lifetime feature is used).
    """
    low, high = scan_bounds(start, stop, history if lifetime else None, 21, horizon)
    clean = load_clean(spark, data_dir, low, high, raw) if clean is None else bounded_log(clean, low, high)
    if with_products and lines is None:
        lines = read_product_lines(spark, data_dir)
    daily = daily_activity(clean, lines if with_products else None)
    return snapshot_features(daily, start, stop, where, history, horizon=horizon,
                             with_products=with_products)


def snapshots_for_tables(spark: SparkSession, data_dir: str, dates: Sequence[dt.date], tables: Sequence[str],
                         history: str = "as_of", raw: DataFrame | None = None,
                         lines: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Snapshots of exactly ``dates`` with what ``tables`` need, read from no more of the log than they need."""
    return build_snapshots(spark, data_dir, min(dates), max(dates), history, "product_features" in tables,
                           where=lambda c: c.isin(sorted(set(dates))), raw=raw, lines=lines,
                           lifetime=not WINDOW_TABLES.issuperset(tables), clean=clean)


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage: write the rows to the session's checkpoint folder and read them back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_tables(snap: DataFrame, store: str, dates_by_table: dict) -> list[DataFrame]:
    """Write several feature tables from one materialised snapshot, as concurrent Spark jobs.

    Each table's write is independent (its own folder), so the jobs share the
    cluster instead of queueing one after another; the completion entries of
    all tables are appended together once every write has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not dates_by_table:
        return []
    with ThreadPoolExecutor(max_workers=len(dates_by_table)) as pool:
        futures = [pool.submit(write_snapshots, feature_table(snap, t), store, t, dates, False)
                   for t, dates in dates_by_table.items()]
        counts = [f.result() for f in futures]
    record_completed(snap.sparkSession, store, reduce(DataFrame.unionByName, counts))
    return counts


def backfill(spark: SparkSession, data_dir: str, store: str, start=None, stop=None,
             tables: Sequence[str] = ALL_TABLES, history: str = "as_of",
             raw: DataFrame | None = None, lines: DataFrame | None = None,
             dates: Iterable | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Fill feature tables for ``start``..``stop`` inclusive (default: today) in one run.

    Returns ``(table_name, as_of, n_rows)`` for every requested table and date,
    read back from the store.  Requested dates without rows end empty; other
    dates keep their content; a rerun leaves the same store and report.
    """
    today = dt.date.today()
    start = to_date(start) if start is not None else today
    stop = to_date(stop) if stop is not None else today
    wanted = [to_date(d) for d in dates] if dates is not None else date_range(start, stop)
    if not wanted:
        return spark.createDataFrame([], "table_name string, as_of date, n_rows bigint")
    snap = materialise(snapshots_for_tables(spark, data_dir, wanted, tables, history, raw, lines, clean))
    reports = write_tables(snap, store, {t: wanted for t in tables})
    return reduce(DataFrame.unionByName, reports)


def backfill_table(spark: SparkSession, data_dir: str, store: str, table: str, start, stop,
                   history: str = "as_of") -> DataFrame:
    """Backfill one feature table and return its stored rows for the requested dates."""
    backfill(spark, data_dir, store, start, stop, (table,), history)
    return read_snapshots(spark, store, table, FEATURE_SCHEMAS[table], date_range(start, stop))


def resume_backfill(spark: SparkSession, data_dir: str, store: str, start, stop,
                    tables: Sequence[str] = ALL_TABLES, history: str = "as_of") -> DataFrame:
    """Finish a backfill that stopped part way.

    A date counts as done for a table when its newest completion entry matches
    the rows stored now; every other requested date (never reached, or half
    written) is rebuilt in one pass and replaced whole.  Resuming a complete
    store changes nothing.  Returns rows stored per table and date.
    """
    wanted = date_range(start, stop)
    if not wanted:
        return spark.createDataFrame([], "table_name string, as_of date, n_rows bigint")
    todo: set[dt.date] = set()
    per_table: dict[str, list[dt.date]] = {}
    for t in tables:
        done = {r[0] for r in completed_dates(spark, store, t, wanted).collect()}
        missing = [d for d in wanted if d not in done]
        per_table[t] = missing
        todo.update(missing)
    if todo:
        snap = materialise(snapshots_for_tables(spark, data_dir, sorted(todo), tables, history))
        write_tables(snap, store, {t: per_table[t] for t in tables if per_table[t]})
    return reduce(DataFrame.unionByName, [stored_counts(spark, store, t, wanted) for t in tables])


def check_store(spark: SparkSession, store: str, start, stop,
                tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Quality report of a stored feature store: one row per table and date of the range."""
    from lapse.operators.maintenance import quality_checks

    dates = date_range(start, stop)
    general = read_snapshots(spark, store, "general_features", FEATURE_SCHEMAS["general_features"],
                             dates)
    parts = [quality_checks(t, read_snapshots(spark, store, t, FEATURE_SCHEMAS[t], dates),
                            general, dates) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def calendar_gaps(spark: SparkSession, store: str, start, stop, tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Dates of the range without stored rows, per table, and whether a run found nothing to store or never came.

    ``status`` is 'empty' or 'never_built'.  A reversed range has no dates.
    """
    dates = date_range(start, stop)
    if not dates:
        return spark.createDataFrame([], "table_name string, as_of date, status string")
    gaps = []
    for table in tables:
        built = completed_dates(spark, store, table, dates).withColumn("built", F.lit(True))
        gaps.append(stored_counts(spark, store, table, dates).where("n_rows = 0").join(built, "as_of", "left").select(
            "table_name", "as_of", F.when(F.col("built"), F.lit("empty")).otherwise(F.lit("never_built")).alias("status")))
    return reduce(DataFrame.unionByName, gaps)


def rebuild_after_late_rows(spark: SparkSession, data_dir: str, store: str, mark: Column,
                            start, stop, tables: Sequence[str] = ALL_TABLES,
                            raw: DataFrame | None = None,
                            lines: DataFrame | None = None) -> DataFrame:
    """Bring stored snapshots up to date after late transactions, touching only what changed.

    Transactions that deliveries since ``mark`` added or completed decide the affected dates
    (every date after a late row's day) and customers.  Only those customers'
    rows are recomputed; each affected date is then replaced by the stored
    rows of the other customers plus the recomputed ones.  Returns, per table
    and date whose rows changed, the rows stored afterwards and the rows
    added, removed or altered.
    """
    from lapse.operators.maintenance import affected_dates, changed_rows, changed_transactions

    raw = read_transactions(spark, data_dir) if raw is None else raw
    late = materialise(changed_transactions(raw, mark))
    dates = sorted(r[0] for r in affected_dates(late, start, stop).select("as_of").collect())
    empty = spark.createDataFrame([], "table_name string, as_of date, n_rows bigint, changed bigint")
    if not dates:
        return empty
    who = late.select("customer_id").distinct()
    mine = raw.join(who, "customer_id", "left_semi")
    snap = materialise(snapshots_for_tables(spark, data_dir, dates, tables, raw=mine, lines=lines))
    reports = []
    for t in tables:
        old = read_snapshots(spark, store, t, FEATURE_SCHEMAS[t], dates)
        new_rows = feature_table(snap, t)
        old_mine = old.join(who, "customer_id", "left_semi")
        diff = {r["as_of"]: r["changed"]
                for r in changed_rows(old_mine, new_rows, FEATURE_SCHEMAS[t].fieldNames()).collect()}
        touched = sorted(d for d, n in diff.items() if n > 0)
        if not touched:
            continue
        merged = materialise(old.join(who, "customer_id", "left_anti")
                             .unionByName(new_rows.select(*FEATURE_SCHEMAS[t].fieldNames())))
        counts = write_snapshots(merged, store, t, touched)
        changes = spark.createDataFrame([(d, diff[d]) for d in touched], "as_of date, changed bigint")
        reports.append(counts.join(changes, "as_of").select("table_name", "as_of", "n_rows", "changed"))
    return reduce(DataFrame.unionByName, reports) if reports else empty
