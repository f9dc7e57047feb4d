"""The newest snapshot before an event, against a search over all snapshots."""

import datetime as dt
import random

from lapse.operators.labels import with_newest_snapshot


def test_newest_snapshot_equals_a_search(spark):
    random.seed(4)
    day = dt.date(2024, 3, 1)
    snapshots = sorted({(day + dt.timedelta(days=7 * random.randrange(10)), random.randrange(6)) for _ in range(30)})
    snapshots = [(d, c, None if i % 5 == 0 else i) for i, (d, c) in enumerate(snapshots)]
    events = [(i, random.choice([*range(8), None]), day + dt.timedelta(days=random.randrange(-5, 80))) for i in range(200)]
    events.append(events[0])
    got = with_newest_snapshot(
        spark.createDataFrame(events, "id int, customer_id bigint, event_day date"),
        spark.createDataFrame(snapshots, "as_of date, customer_id bigint, value int")).collect()
    want = [(*e, *max(((d, v) for d, c, v in snapshots if c == e[1] and d <= e[2]), key=lambda s: s[0],
                      default=(None, None))) for e in events]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
