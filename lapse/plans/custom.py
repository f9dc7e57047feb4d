"""User-written feature queries, evaluated for many snapshot dates at once.

A feature query is Spark SQL over these temporary views:

* ``transactions``      -- the clean log (txn_id, customer_id, ts, points, ...),
* ``customers_current`` -- one row per customer (has_email, created_at, ...),
* ``product_lines``     -- the raw product lines,
* ``snapshot_dates``    -- one row per requested snapshot date (``as_of``).

It must return ``as_of``, ``customer_id`` and its feature columns, one row per
key.  The result is written as a new feature table with the same
replace-by-date rules as the built-in tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapse.plans.features import load_clean, materialise
from lapse.sources import store as st
from lapse.sources.tables import current_customers, read_customers, read_product_lines

# An example feature query: account age, e-mail flag and product lines bought in
# the trailing 21 days, for customers active in that window.  Each daily row is
# sent to the snapshots it belongs to with explode, not with a range join.
SIGNUP_FEATURES = """
WITH daily AS (
  SELECT t.customer_id, to_date(t.ts) AS event_day, count(*) AS txns,
         coalesce(sum(l.qty), 0) AS qty
  FROM transactions t
  LEFT JOIN (SELECT txn_id, sum(qty) AS qty FROM product_lines GROUP BY txn_id) l
    ON l.txn_id = t.txn_id
  GROUP BY t.customer_id, to_date(t.ts)
),
windowed AS (
  SELECT date_add(event_day, k) AS as_of, customer_id, txns, qty
  FROM daily LATERAL VIEW explode(sequence(1, 21)) s AS k
)
SELECT w.as_of, w.customer_id,
       CAST(sum(w.txns) AS BIGINT) AS txns_21,
       CAST(sum(w.qty) AS BIGINT) AS units_21,
       c.has_email,
       datediff(w.as_of, to_date(c.created_at)) AS account_age_days
FROM windowed w
JOIN snapshot_dates d ON d.as_of = w.as_of
LEFT JOIN customers_current c ON c.customer_id = w.customer_id
GROUP BY w.as_of, w.customer_id, c.has_email, c.created_at
"""


def register_views(spark: SparkSession, data_dir: str, dates, days: int | None = None) -> None:
    low, high = (min(dates) - dt.timedelta(days=days), max(dates)) if days and dates else (None, None)
    load_clean(spark, data_dir, low, high).createOrReplaceTempView("transactions")
    current_customers(read_customers(spark, data_dir)).createOrReplaceTempView("customers_current")
    read_product_lines(spark, data_dir).createOrReplaceTempView("product_lines")
    spark.createDataFrame([(d,) for d in dates], "as_of date").createOrReplaceTempView("snapshot_dates")


def feature_query(spark: SparkSession, data_dir: str, sql: str, dates, days: int | None = None) -> DataFrame:
    """Evaluate a feature query for all dates in one plan.

    With ``days`` the query sees only transactions of so many days before the
    dates, and the others are not read.
    """
    register_views(spark, data_dir, [st.to_date(d) for d in dates], days)
    return spark.sql(sql)


def run_feature_query(spark: SparkSession, data_dir: str, store: str, table: str, start, stop,
                      sql: str = SIGNUP_FEATURES, days: int | None = None) -> DataFrame:
    """Evaluate a feature query for ``start..stop`` and store it as feature table ``table``."""
    dates = st.date_range(start, stop)
    df = materialise(feature_query(spark, data_dir, sql, dates, days))
    st.write_snapshots(df, store, table, dates)
    return st.read_snapshots(spark, store, table, df.schema, dates)
