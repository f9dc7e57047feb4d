import datetime as dt

import pytest

from fixtures import golden_tables
from lapse.operators.activity import daily_activity
from lapse.operators.features import snapshot_features
from lapse.sources.tables import clean_log

D = dt.date(2024, 6, 1)


def snapshot(spark, history="as_of"):
    raw, _, lines = golden_tables(spark)
    daily = daily_activity(clean_log(raw), lines)
    snap = snapshot_features(daily, D, D, history=history, horizon=21)
    return {r["customer_id"]: r for r in snap.collect()}


def test_windows_and_label(spark):
    rows = snapshot(spark)
    assert sorted(rows) == [1, 2, 3, 4, 5]
    expected = {
        1: (1, (80, 70, 20), (-30, -30, -30), (5, 4, 3), (4, 3, 2), 0),
        2: (12, (40, 40, 0), (0, 0, 0), (2, 2, 0), (1, 1, 0), 1),
        3: (2, (0, 0, 0), (-40, -40, -40), (1, 1, 1), (1, 1, 1), 1),
        4: (17, (0, 0, 0), (0, 0, 0), (1, 0, 0), (1, 0, 0), 0),
        5: (3, (30, 30, 30), (0, 0, 0), (2, 2, 2), (2, 2, 2), 1),
    }
    for c, (rec, earned, redeemed, txns, days, churned) in expected.items():
        r = rows[c]
        assert r["recency_days"] == rec
        assert (r["earned_21"], r["earned_14"], r["earned_7"]) == earned
        assert (r["redeemed_21"], r["redeemed_14"], r["redeemed_7"]) == redeemed
        assert (r["txns_21"], r["txns_14"], r["txns_7"]) == txns
        assert (r["active_days_21"], r["active_days_14"], r["active_days_7"]) == days
        assert r["frequency_days"] == r["active_days_21"]
        assert r["monetary_points"] == r["earned_21"]
        assert r["churned"] == churned


@pytest.mark.parametrize("history,expected", [
    ("full", {1: (22, 1, 40.0, 4.4), 2: (12, 2, 40.0, None), 3: (2, 1, 5.0, 23.0),
              4: (17, 1, 4.0, 37.0), 5: (4, 1, 15.0, 1.0)}),
    ("as_of", {1: (22, 1, 36.0, 5.25), 2: (12, 2, 40.0, None), 3: (2, 1, 0.0, None),
               4: (17, 1, 0.0, None), 5: (4, 1, 15.0, 1.0)}),
])
def test_history_features(spark, history, expected):
    rows = snapshot(spark, history)
    for c, (tenure, per_day, points, gap) in expected.items():
        r = rows[c]
        assert (r["tenure_days"], r["txns_per_day"], r["points_per_day"], r["mean_gap_days"]) == \
            (tenure, per_day, pytest.approx(points), gap)


def test_product_shares(spark):
    rows = snapshot(spark)
    expected = {1: (0.19, 0.0, 0.63, 0.19, 5.0), 2: (0.58, 0.0, 0.0, 0.0, 23.0),
                4: (None, None, None, None, 0.0), 5: (0.4, 0.4, 0.0, 0.0, 10.0)}
    for c, values in expected.items():
        r = rows[c]
        got = (r["share_chat"], r["share_reward"], r["share_checkin"], r["share_streak"],
               r["chat_points_per_day"])
        assert got == values
        assert r["has_product_row"]
    assert not rows[3]["has_product_row"]
    assert rows[3]["share_chat"] is None and rows[3]["chat_points_per_day"] is None


def test_backfill_equals_union_of_single_dates(spark):
    raw, _, lines = golden_tables(spark)
    daily = daily_activity(clean_log(raw), lines)
    start, stop = dt.date(2024, 5, 20), dt.date(2024, 6, 5)
    whole = snapshot_features(daily, start, stop)
    singles = None
    d = start
    while d <= stop:
        one = snapshot_features(daily, d, d)
        singles = one if singles is None else singles.unionByName(one)
        d += dt.timedelta(days=1)
    assert sorted(whole.collect()) == sorted(singles.collect())


def test_as_of_history_ignores_future_rows(spark):
    raw, _, lines = golden_tables(spark)
    base = snapshot_features(daily_activity(clean_log(raw), lines), D, D)
    cut = raw.where(raw.ts < dt.datetime(2024, 6, 1))
    trimmed = snapshot_features(daily_activity(clean_log(cut), lines), D, D)
    assert sorted(base.collect()) == sorted(trimmed.collect())


def test_window_laws(spark):
    raw, _, lines = golden_tables(spark)
    snap = snapshot_features(daily_activity(clean_log(raw), lines), dt.date(2024, 5, 1),
                             dt.date(2024, 6, 30))
    for r in snap.collect():
        assert r["earned_7"] <= r["earned_14"] <= r["earned_21"]
        assert r["redeemed_21"] <= r["redeemed_14"] <= r["redeemed_7"] <= 0
        assert r["active_days_7"] <= r["active_days_14"] <= r["active_days_21"] <= 21
        assert r["active_days_21"] <= r["txns_21"]
        assert 1 <= r["recency_days"] <= 21


def test_reversed_range_is_empty(spark):
    raw, _, lines = golden_tables(spark)
    snap = snapshot_features(daily_activity(clean_log(raw), lines), dt.date(2024, 6, 2),
                             dt.date(2024, 6, 1))
    assert snap.count() == 0


def test_window_filter_first_per_day_and_ordering(spark):
    from lapse.operators.activity import earning_rows, first_per_day, trailing_window
    from lapse.operators.labels import newest_first

    raw, _, _ = golden_tables(spark)
    clean = clean_log(raw)
    w = trailing_window(clean, D, 21)
    assert sorted(r["txn_id"] for r in w.where("customer_id = 1").collect()) == \
        ["t02", "t03", "t04", "t05", "t06"]
    assert earning_rows(clean).where("txn_id = 't12'").count() == 1
    assert earning_rows(clean).where("points < 0").count() == 0
    firsts = {(r["customer_id"], r["event_day"]): r["txn_id"] for r in first_per_day(clean).collect()}
    assert firsts[(1, dt.date(2024, 5, 31))] == "t05"
    assert firsts[(2, dt.date(2024, 5, 20))] == "t08"
    ordered = newest_first(snapshot_features(daily_activity(clean), dt.date(2024, 5, 30), D,
                                             with_products=False)).collect()
    keys = [(r["as_of"], r["customer_id"]) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (-k[0].toordinal(), k[1]))
