"""Declared schemas of the stored tables (feature store, scores, run history)."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"date": T.DateType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "string": T.StringType()}


def struct(*fields: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in fields])


KEYS = (("as_of", "date"), ("customer_id", "bigint"))

GENERAL_SCHEMA = struct(*KEYS, ("recency_days", "int"), ("frequency_days", "bigint"),
                        ("monetary_points", "bigint"), ("tenure_days", "int"),
                        ("txns_per_day", "bigint"), ("points_per_day", "double"))
POINTS_SCHEMA = struct(*KEYS, ("earned_21", "bigint"), ("earned_14", "bigint"),
                       ("earned_7", "bigint"), ("redeemed_21", "bigint"),
                       ("redeemed_14", "bigint"), ("redeemed_7", "bigint"))
PRODUCT_SCHEMA = struct(*KEYS, ("share_chat", "double"), ("share_reward", "double"),
                        ("share_checkin", "double"), ("share_streak", "double"),
                        ("chat_points_per_day", "double"))
TRANSACTION_SCHEMA = struct(*KEYS, ("txns_21", "bigint"), ("txns_14", "bigint"),
                            ("txns_7", "bigint"), ("active_days_21", "bigint"),
                            ("active_days_14", "bigint"), ("active_days_7", "bigint"),
                            ("mean_gap_days", "double"))

FEATURE_SCHEMAS = {
    "general_features": GENERAL_SCHEMA,
    "points_features": POINTS_SCHEMA,
    "product_features": PRODUCT_SCHEMA,
    "transaction_features": TRANSACTION_SCHEMA,
}

SCORES_SCHEMA = struct(*KEYS, ("churn_probability", "double"))

RUN_METRICS_SCHEMA = struct(("run_id", "string"), ("split", "string"), ("metric", "string"),
                            ("metric_value", "double"))
