"""Small hand-made tables that sit on the window and label boundaries of 2024-06-01."""

import datetime as dt

from lapse.sources.tables import CUSTOMERS_SCHEMA, PRODUCT_LINES_SCHEMA, TRANSACTIONS_SCHEMA


def ts(text):
    return dt.datetime.fromisoformat(text)


# (txn_id, customer, time, points, product names)
GOLDEN = [
    ("t01", 1, "2024-05-10 23:59:59", 100, ["ChatMessage"]),
    ("t02", 1, "2024-05-11 00:00:00", 10, ["ChatMessage"]),
    ("t03", 1, "2024-05-18 00:00:00", 50, ["Lista de presença"]),
    ("t04", 1, "2024-05-25 00:00:00", -30, ["Resgatar Ponei"]),
    ("t05", 1, "2024-05-31 08:00:00", 5, ["chatmessage"]),
    ("t06", 1, "2024-05-31 23:59:59", 15, ["Presença Streak"]),
    ("t07", 1, "2024-06-01 00:00:00", 60, ["ChatMessage"]),
    ("t08", 2, "2024-05-20 09:00:00", 23, ["ChatMessage"]),
    ("t09", 2, "2024-05-20 10:00:00", 17, []),
    ("t10", 3, "2024-05-30 12:00:00", -40, ["Resgatar Ponei"]),
    ("t11", 3, "2024-06-22 00:00:00", 10, []),
    ("t12", 4, "2024-05-15 12:00:00", 0, ["ChatMessage"]),
    ("t13", 4, "2024-06-21 23:59:59", 8, []),
    ("t14", 5, "2024-05-28 12:00:00", 20, ["ChatMessage", "Resgatar Ponei"]),
    ("t15", 5, "2024-05-29 12:00:00", 10, ["PRESENÇA STREAK"]),
    ("t16", 6, "2024-04-01 12:00:00", 5, ["ChatMessage"]),
]


def golden_tables(spark, repeat_deliveries=True):
    loaded = dt.datetime(2024, 7, 1)
    rows = [(t, c, ts(s), p, loaded) for t, c, s, p, _ in GOLDEN]
    if repeat_deliveries:
        # made-up repeated deliveries and invalid rows, as the source system sends them
        rows += [(t, c, ts(s), p, loaded + dt.timedelta(days=3)) for t, c, s, p, _ in GOLDEN[:5]]
        rows += [rows[0], ("t99", None, ts("2024-05-20 00:00:00"), 5, loaded),
                 ("t98", 2, None, 5, loaded)]
    raw = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    lines, n = [], 0
    for t, _, _, _, products in GOLDEN:
        for name in products:
            n += 1
            lines.append((n, t, name, 1))
    lines.append((999, "t404", "ChatMessage", 1))
    product_lines = spark.createDataFrame(lines, PRODUCT_LINES_SCHEMA)
    customers = spark.createDataFrame(
        [(c, 1, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)) for c in (1, 2, 3, 4, 6)],
        CUSTOMERS_SCHEMA)
    return raw, customers, product_lines


SCORES = [(0.9, 0), (0.8, 1), (0.7, 1), (0.5, 1), (0.5, 0), (0.4, 1), (0.2, 0), (0.1, 0)]


def golden_scores(spark):
    rows = [(dt.date(2024, 6, 1), i, "test", label, score) for i, (score, label) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "as_of date, customer_id bigint, split string, label int, score double")
