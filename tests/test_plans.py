"""Physical plans: filters reach the scan, no Python UDF, no Cartesian product, no global sort."""

import os

from lapse.plans import features as fp
from lapse.plans import runs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_has_pushed_filters_and_no_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    snap = fp.build_snapshots(spark, d, "2024-06-01", "2024-06-30")
    text = plan_text(snap)
    assert "PushedFilters" in text and "LessThan(ts" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_windowed_only_plans_bound_both_ends(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    snap = fp.build_snapshots(spark, d, "2024-06-01", "2024-06-01", with_products=False,
                              lifetime=False)
    text = plan_text(snap)
    assert "GreaterThanOrEqual(ts" in text and "LessThan(ts" in text


def test_only_lifetime_tables_read_the_whole_history(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    dates = fp.date_range("2024-06-01", "2024-06-02")
    for tables, bounded in ((["points_features"], True), (["product_features", "points_features"], True),
                            (["points_features", "general_features"], False)):
        text = plan_text(fp.snapshots_for_tables(spark, d, dates, tables))
        assert "LessThan(ts" in text
        assert ("GreaterThanOrEqual(ts" in text) == bounded


def test_scan_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(runs.points_balance_as_of(spark, d))
    assert "ReadSchema: struct<txn_id:string,customer_id:bigint,ts:timestamp_ntz,points:bigint,loaded_at" in text


def test_curves_do_not_sort_a_whole_split_in_one_task(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(runs.precision_recall_curve(spark, d))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text
    assert "_bucket" in text


def test_daily_reduction_combines_map_side(spark, data_root):
    from lapse.operators.activity import daily_activity

    d = os.path.join(data_root, "sf0.001")
    text = plan_text(daily_activity(fp.load_clean(spark, d)))
    first_exchange = text.index("Exchange")
    assert "partial_" in text[first_exchange:]


def test_one_hot_customer_gives_one_row_per_day(spark):
    import datetime as dt

    from lapse.operators.activity import daily_activity
    from lapse.sources.tables import TRANSACTIONS_SCHEMA, clean_log

    # made-up log where one account holds a third of all rows
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        cust = 1 if i % 3 == 0 else 100 + i % 97
        rows.append((f"x{i}", cust, base + dt.timedelta(hours=i % 240), i % 11 - 3, base))
    raw = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    daily = daily_activity(clean_log(raw))
    hot = daily.where("customer_id = 1")
    assert hot.count() == hot.select("event_day").distinct().count() <= 10
    assert daily.agg({"txns": "sum"}).first()[0] == 3000


def test_no_single_partition_window_over_rows(spark, data_root):
    import re

    d = os.path.join(data_root, "sf0.001")
    for df in (runs.precision_recall_curve(spark, d), runs.stratified_split(spark, d),
               runs.activity_episodes(spark, d), fp.build_snapshots(spark, d, "2024-06-01", "2024-06-30")):
        text = plan_text(df)
        specs = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", text)
        assert specs
        for spec in specs:
            assert "," in spec, spec
