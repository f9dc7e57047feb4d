import datetime as dt

from pyspark.sql import functions as F
from lapse.operators.ordering import ordered_rank, running_sums


def dev_rows(spark, n=997):
    rows = [(dt.date(2024, 1 + i % 6, 1), i * 7919 % 100003, int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "as_of date, customer_id bigint, churned int")


def test_running_sums_match_a_plain_window(spark):
    rows = [(g, float((i * 37) % 101), i % 5) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, x double, v long").groupBy("g", "x").agg(F.sum("v").alias("v"))
    got = {(r["g"], r["x"]): r["cum_v"] for r in running_sums(df, ["g"], ["x"], ["v"], n_buckets=8).collect()}
    totals = {}
    for g, x, v in sorted((r["g"], r["x"], r["v"]) for r in df.collect()):
        totals[g] = totals.get(g, 0) + v
        assert got[(g, x)] == totals[g]


def test_ordered_rank_is_a_permutation(spark):
    df = dev_rows(spark, 500).withColumn("k", F.xxhash64("customer_id"))
    ranks = sorted(r["rank"] for r in ordered_rank(df, ["churned"], ["k", "as_of", "customer_id"]).collect())
    n1 = df.where("churned = 1").count()
    assert ranks == sorted(list(range(1, n1 + 1)) + list(range(1, 500 - n1 + 1)))
