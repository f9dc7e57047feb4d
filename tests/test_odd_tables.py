"""Standard runs on the small tables with nulls, repeated rows and repeated keys."""

import math
import os
from collections import Counter

import duckdb
import pytest

from lapse.plans import runs
from lapse.plans.oracle_sql import BY_QUERY

RUNS = {
    "backfill_general_features": runs.backfill_general_features,
    "backfill_product_features": runs.backfill_product_features,
    "backfill_transaction_features": runs.backfill_transaction_features,
    "ingest_transactions": runs.ingest_transactions,
    "quarantine_invalid_transactions": runs.quarantine_invalid_transactions,
    "upsert_customers": runs.upsert_customers,
    "transactions_with_email_flag": runs.transactions_with_email_flag,
    "orphan_product_lines": runs.orphan_product_lines,
    "daily_active_customers": runs.daily_active_customers,
    "category_points_daily": runs.category_points_daily,
    "build_training_table": runs.build_training_table,
    "churn_rate_by_email_flag": runs.churn_rate_by_email_flag,
    "late_rows_affected_dates": runs.late_rows_affected_dates,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def odd(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    for t in ("point_transactions", "customers", "product_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(RUNS))
def test_odd_tables_match_reference_sql(spark, odd, name):
    d, con = odd
    df = RUNS[name](spark, d)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(norm(v) for v in r) for r in con.sql(BY_QUERY[name]).fetchall())
    assert got == exp
