import datetime as dt

from pyspark.sql import functions as F

from fixtures import golden_tables
from lapse.operators.activity import daily_activity
from lapse.operators.features import general_features, snapshot_features
from lapse.sources import store as st
from lapse.sources.schemas import GENERAL_SCHEMA
from lapse.sources.tables import clean_log


def general(spark, start, stop):
    raw, _, lines = golden_tables(spark)
    return general_features(snapshot_features(daily_activity(clean_log(raw), lines), start, stop))


def stored(spark, store):
    return sorted(st.read_snapshots(spark, store, "general_features", GENERAL_SCHEMA).collect())


def test_replace_listed_dates_only_and_clear_empty_ones(spark, scratch):
    rows = general(spark, dt.date(2024, 5, 20), dt.date(2024, 6, 5)).checkpoint()
    st.write_snapshots(rows, scratch, "general_features", st.date_range("2024-05-20", "2024-06-05"))
    before = stored(spark, scratch)
    only_june_first = rows.where(F.col("as_of") == dt.date(2024, 6, 1))
    for _ in range(2):
        counts = st.write_snapshots(only_june_first, scratch, "general_features",
                                    ["2024-06-01", "2024-06-02"])
    after = stored(spark, scratch)
    assert [r for r in after if r["as_of"] == dt.date(2024, 6, 2)] == []
    keep = [r for r in before if r["as_of"] != dt.date(2024, 6, 2)]
    assert after == keep
    assert {r["as_of"]: r["n_rows"] for r in counts.collect()}[dt.date(2024, 6, 2)] == 0


def test_rows_that_lie_together_are_written_as_they_lie(spark, scratch):
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "'a' AS part").checkpoint()
    assert st.replace_partitions(rows, f"{scratch}/t", "part", ["a"]) == {"a": 1000}
    assert [r["id"] for r in spark.read.parquet(f"{scratch}/t").collect()] == list(range(1000))


def test_unlisted_rows_are_not_written(spark, scratch):
    rows = general(spark, dt.date(2024, 5, 30), dt.date(2024, 6, 2)).checkpoint()
    st.write_snapshots(rows, scratch, "general_features", ["2024-05-31"])
    dates = {r["as_of"] for r in stored(spark, scratch)}
    assert dates == {dt.date(2024, 5, 31)}


def test_completion_log_detects_partial_dates(spark, scratch):
    rows = general(spark, dt.date(2024, 5, 30), dt.date(2024, 6, 1)).checkpoint()
    st.write_snapshots(rows, scratch, "general_features", st.date_range("2024-05-30", "2024-06-01"))
    done = {r[0] for r in st.completed_dates(spark, scratch, "general_features",
                                             st.date_range("2024-05-30", "2024-06-01")).collect()}
    assert done == set(st.date_range("2024-05-30", "2024-06-01"))
    partial = rows.where((F.col("as_of") == dt.date(2024, 6, 1)) & (F.col("customer_id") == 1))
    st.replace_partitions(partial, st.table_location(scratch, "general_features"), "as_of",
                          ["2024-06-01"])
    done = {r[0] for r in st.completed_dates(spark, scratch, "general_features",
                                             st.date_range("2024-05-30", "2024-06-01")).collect()}
    assert dt.date(2024, 6, 1) not in done


def test_reading_an_unbuilt_date_gives_no_rows(spark, scratch):
    rows = general(spark, dt.date(2024, 6, 1), dt.date(2024, 6, 1)).checkpoint()
    st.write_snapshots(rows, scratch, "general_features", ["2024-06-01"])
    got = st.read_snapshots(spark, scratch, "general_features", GENERAL_SCHEMA,
                            ["2024-06-01", "2024-07-15"])
    assert got.count() == rows.count()
    assert st.read_snapshots(spark, scratch + "/missing", "general_features", GENERAL_SCHEMA).count() == 0


def test_merging_the_same_customers_again_changes_nothing(spark, scratch):
    from lapse.plans import modeling

    _, customers, _ = golden_tables(spark)
    once = sorted(modeling.merge_customers(customers, scratch).collect())
    assert sorted(modeling.merge_customers(customers, scratch).collect()) == once and len(once) == 5


def test_rebuild_after_late_rows_equals_a_fresh_backfill(spark, scratch):
    from lapse.plans import features as fp
    from lapse.sources.schemas import FEATURE_SCHEMAS

    raw, _, lines = golden_tables(spark)
    # made-up late deliveries: new transactions, and two completed after the load mark
    late = spark.createDataFrame([
        ("t50", 2, dt.datetime(2024, 5, 25, 9), 12, dt.datetime(2024, 7, 20)),
        ("t51", 7, dt.datetime(2024, 5, 30, 9), 4, dt.datetime(2024, 7, 20)),
        ("t60", 1, dt.datetime(2024, 5, 27, 9), 9, dt.datetime(2024, 7, 20)),
        ("t61", 3, dt.datetime(2024, 5, 28, 9), 6, dt.datetime(2024, 7, 20)),
    ], raw.schema)
    # the last two were delivered before, without points and without a customer
    raw = raw.unionByName(spark.createDataFrame([
        ("t60", 1, dt.datetime(2024, 5, 27, 9), None, dt.datetime(2024, 7, 2)),
        ("t61", None, dt.datetime(2024, 5, 28, 9), 6, dt.datetime(2024, 7, 2)),
    ], raw.schema))
    everything = raw.unionByName(late)
    mark = F.lit("2024-07-10 00:00:00").cast("timestamp_ntz")
    stale, fresh = scratch + "/stale", scratch + "/fresh"
    fp.backfill(spark, "", stale, "2024-05-20", "2024-06-05", raw=raw, lines=lines)
    report = fp.rebuild_after_late_rows(spark, "", stale, mark, "2024-05-20", "2024-06-05",
                                        raw=everything, lines=lines)
    fp.backfill(spark, "", fresh, "2024-05-20", "2024-06-05", raw=everything, lines=lines)
    for t, schema in FEATURE_SCHEMAS.items():
        a = sorted(st.read_snapshots(spark, stale, t, schema).collect())
        b = sorted(st.read_snapshots(spark, fresh, t, schema).collect())
        assert a == b, t
    changed = {(r["table_name"], r["as_of"]) for r in report.collect()}
    assert ("general_features", dt.date(2024, 5, 26)) in changed
    assert ("general_features", dt.date(2024, 5, 25)) not in changed


def test_window_tables_are_the_same_alone_and_with_the_others(spark, scratch):
    from lapse.plans import features as fp
    from lapse.sources.schemas import FEATURE_SCHEMAS

    raw, _, lines = golden_tables(spark)
    first, again = (sorted(fp.backfill(spark, "", scratch + "/all", "2024-05-28", "2024-06-05", raw=raw,
                                       lines=lines).collect()) for _ in range(2))
    assert first == again
    for t in sorted(fp.WINDOW_TABLES):
        fp.backfill(spark, "", scratch + "/alone", "2024-05-28", "2024-06-05", (t,), raw=raw, lines=lines)
        alone, together = (sorted(st.read_snapshots(spark, f"{scratch}/{s}", t, FEATURE_SCHEMAS[t]).collect())
                           for s in ("alone", "all"))
        assert alone == together and alone


def test_custom_feature_query_is_stored_and_rerunnable(spark, data_root, scratch):
    import os

    from lapse.plans.custom import run_feature_query

    d = os.path.join(data_root, "sf0.001")
    first = sorted(run_feature_query(spark, d, scratch, "signup_features", "2024-06-01", "2024-06-03").collect())
    again = sorted(run_feature_query(spark, d, scratch, "signup_features", "2024-06-01", "2024-06-03").collect())
    assert first == again and first
    assert {r["as_of"] for r in first} <= set(st.date_range("2024-06-01", "2024-06-03"))
    keys = [(r["as_of"], r["customer_id"]) for r in first]
    assert len(keys) == len(set(keys))
