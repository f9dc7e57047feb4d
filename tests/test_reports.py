import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from fixtures import golden_tables
from lapse.operators import reports
from lapse.operators.activity import daily_activity
from lapse.sources.tables import clean_log


def test_feature_drift_matches_a_direct_computation(spark):
    ref_rows = [(float(i % 7), None if i % 4 == 0 else float(i)) for i in range(40)]
    cur_rows = [(dt.date(2024, 9, 1 + i % 2), float(i % 5) + 1, float(i)) for i in range(30)]
    ref = spark.createDataFrame(ref_rows, "a double, b double")
    cur = spark.createDataFrame(cur_rows, "as_of date, a double, b double")
    out = {(r["as_of"], r["feature"]): r for r in reports.feature_drift(ref, cur, ["a", "b"]).collect()}
    ref_a = [a for a, _ in ref_rows]
    day = dt.date(2024, 9, 1)
    cur_a = [a for d, a, _ in cur_rows if d == day]
    expected = (statistics.mean(cur_a) - statistics.mean(ref_a)) / statistics.pstdev(ref_a)
    assert out[(day, "a")]["shift"] == pytest.approx(expected)
    assert out[(day, "a")]["n_rows"] == 15 and out[(day, "a")]["null_share"] == 0.0


def test_episodes_split_on_quiet_gaps(spark):
    raw, _, _ = golden_tables(spark)
    eps = {(r["customer_id"], r["episode_no"]): r
           for r in reports.activity_episodes(daily_activity(clean_log(raw))).collect()}
    # customer 3 is active on 05-30 and 06-22: a 23-day gap starts a second episode
    assert eps[(3, 1)]["end_day"] == dt.date(2024, 5, 30)
    assert eps[(3, 2)]["start_day"] == dt.date(2024, 6, 22)
    assert eps[(3, 1)]["ended"] == 1 and eps[(3, 2)]["ended"] == 0
    assert eps[(1, 1)]["active_days"] == 6 and eps[(1, 1)]["txns"] == 7


def test_cohort_retention_keeps_empty_months(spark):
    raw, _, _ = golden_tables(spark)
    cells = {(r["cohort_month"], r["month_offset"]): r
             for r in reports.cohort_retention(daily_activity(clean_log(raw))).collect()}
    april = dt.date(2024, 4, 1)
    assert cells[(april, 0)]["retention"] == 1.0
    assert cells[(april, 1)]["active"] == 0 and cells[(april, 2)]["active"] == 0
    may = dt.date(2024, 5, 1)
    assert cells[(may, 0)]["cohort_size"] == 5 and cells[(may, 1)]["active"] == 3


def test_approximate_quantiles_stay_within_rank_bounds(spark):
    values = [((i * 7919) % 1000) / 1000 for i in range(5000)]
    df = spark.createDataFrame([(dt.date(2024, 9, 1), v) for v in values], "as_of date, score double")
    ordered = sorted(values)
    n = len(ordered)
    for r in reports.approx_quantiles(df, [i / 10 for i in range(1, 10)]).collect():
        lo, hi = int((r["q"] - 0.01) * n), int((r["q"] + 0.01) * n + 0.999)
        assert ordered[max(lo, 1) - 1] <= r["score"] <= ordered[min(hi, n) - 1]


def test_approximate_distinct_is_close(spark):
    rows = [(f"t{i}", i % 3000, dt.datetime(2024, 1 + i % 3, 5), 1) for i in range(20000)]
    clean = spark.createDataFrame(rows, "txn_id string, customer_id bigint, ts timestamp_ntz, points bigint")
    for r in reports.approx_distinct_active(clean).collect():
        exact = clean.where(F.trunc(F.to_date("ts"), "month") == r["month_start"]) \
            .select("customer_id").distinct().count()
        assert abs(r["active_customers"] - exact) <= 0.05 * exact
