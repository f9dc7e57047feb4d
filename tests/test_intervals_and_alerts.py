import datetime as dt
import random

import numpy as np
import pytest

from lapse.operators.intervals import copies_drawn, metric_intervals, redrawn_metrics
from lapse.operators.summaries import active_in_periods, daily_sketches

SCORED = "as_of date, customer_id bigint, split string, label int, score double"


def scored_rows(n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = int(rng.random() < 0.4)
        score = 0.5 if i % 3 == 0 else round(min(max(rng.gauss(0.4 + 0.2 * label, 0.2), 0.0), 1.0), 2)
        rows.append((dt.date(2024, 6, 1), i // 2, "test" if i % 5 else "train", label, score))
    return rows


def test_redrawn_metrics_equal_a_plain_count(spark):
    rows = scored_rows()
    got = {(r["split"], r["redraw"]): r for r in redrawn_metrics(spark.createDataFrame(rows, SCORED), redraws=4).collect()}
    for split in ("test", "train"):
        own = [r for r in rows if r[2] == split]
        drawn = copies_drawn(np.array([r[1] for r in own]), 4, 42)
        for redraw in range(4):
            times = drawn[:, redraw]
            pos = [(r[4], w) for r, w in zip(own, times) if r[3] == 1]
            neg = [(r[4], w) for r, w in zip(own, times) if r[3] == 0]
            pairs = sum(v * w * ((a > b) + (a == b) / 2) for a, v in pos for b, w in neg)
            r = got[(split, redraw)]
            assert r["auc"] == pytest.approx(pairs / (sum(w for _, w in pos) * sum(w for _, w in neg)))
            assert r["recall"] == pytest.approx(sum(w for a, w in pos if a > 0.5) / sum(w for _, w in pos))
            right = sum(w for r, w in zip(own, times) if (r[4] > 0.5) == (r[3] == 1))
            assert r["accuracy"] == pytest.approx(right / times.sum())


def test_intervals_match_redraws_with_replacement_and_repeat(spark):
    rows = [(d, c, "test", y, s) for d, c, _, y, s in scored_rows(1200, 7)]
    table = spark.createDataFrame(rows, SCORED)
    got = {r["metric"]: r for r in metric_intervals(table).collect()}
    again = {r["metric"]: r for r in metric_intervals(table.repartition(7, "score")).collect()}
    assert got == again
    right = np.array([(s > 0.5) == (y == 1) for *_, y, s in rows]).reshape(-1, 2).sum(axis=1)  # two rows a customer
    drawn = np.random.default_rng(3).integers(0, len(right), (20000, len(right)))
    low, high = np.quantile(right[drawn].mean(axis=1) / 2, [0.025, 0.975])
    r = got["accuracy"]
    assert abs(r["low"] - low) < 0.15 * (high - low) and abs(r["high"] - high) < 0.15 * (high - low)
    assert all(r["low"] <= r["metric_value"] <= r["high"] for r in got.values())


def test_interval_of_one_class_has_no_auc(spark):
    one = spark.createDataFrame([(dt.date(2024, 6, 1), i, "test", 1, 0.7) for i in range(5)], SCORED)
    got = {r["metric"]: r for r in metric_intervals(one).collect()}
    assert got["auc"]["low"] is None and (got["recall"]["low"], got["recall"]["high"]) == (1.0, 1.0)
    assert metric_intervals(one.limit(0)).count() == 0


def test_periods_are_answered_from_daily_sketches(spark):
    day = dt.date(2024, 3, 1)
    seen = [(c, day + dt.timedelta(c % 9 + k)) for c in range(4000) for k in (0, 3)]
    clean = spark.createDataFrame([(c, dt.datetime.combine(d, dt.time(5))) for c, d in seen],
                                  "customer_id bigint, ts timestamp_ntz")
    periods = [(day + dt.timedelta(a), day + dt.timedelta(b)) for a, b in ((0, 0), (0, 30), (2, 5), (-9, -1), (4, 3))]
    table = spark.createDataFrame(periods, "first_day date, last_day date")
    got = {(r[0], r[1]): r[2] for r in active_in_periods(table, daily_sketches(clean)).collect()}
    assert len(got) == len(periods)
    for a, b in periods:
        exact = len({c for c, d in seen if a <= d <= b})
        assert abs(got[(a, b)] - exact) <= 0.05 * exact


def plain_alerts(rows):
    """Ask at every midnight who has been quiet, as the definition of an alert says."""
    rows = [r for r in rows if None not in r[:3]]
    found = {}
    for customer in {r[1] for r in rows}:
        own = [(r[4], r[2].date()) for r in rows if r[1] == customer]
        midnight = dt.datetime(2024, 1, 1)
        while midnight <= END:
            known = [d for at, d in own if at < midnight]
            if known and (midnight.date() - max(known)).days >= 22:
                found.setdefault((customer, max(known)), midnight.date())
            midnight += dt.timedelta(1)
    return {(c, last, alert, int(any(r[1] == c and last < r[2].date() < alert for r in rows)))
            for (c, last), alert in found.items()}


END = dt.datetime(2024, 6, 1)
