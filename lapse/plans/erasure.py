"""Erasure of customers from everything that is stored about them.

The keys are listed first, so loads that run meanwhile or later keep the
customers out and a job that stopped can be run again.  Then each table is
rewritten, but only the partitions that hold such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.plans.features import materialise
from lapse.plans.ingest import lake_path
from lapse.session import work_folder
from lapse.sources.erased import add_erased, read_erased, split_erased
from lapse.sources.schemas import FEATURE_SCHEMAS
from lapse.sources.store import COMPLETED, read_table, replace_partitions, table_location, write_snapshots

#: Tables of a lake and the column each is partitioned by.
LAKE_TABLES = {"clean_log": "tx_date", "quarantine": "load_from", "customers": "part", "customer_versions": "part",
               "product_lines": "part", "changes": "as_of", "activity": "as_of", "totals": "as_of"}
STORE_TABLES = {**dict.fromkeys(FEATURE_SCHEMAS, "as_of"), "scores": "as_of"}
#: Tables a customer's erasure is reported for; the others hold copies of the same rows.
REPORTED = ("clean_log", "quarantine", "customers", "product_lines", *STORE_TABLES)
PARTS = 64


def by_part(rows: DataFrame, key: str) -> DataFrame:
    """Rows with a ``part`` by the hash of their key, to store a table that has no date."""
    return rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))


def write_product_lines(lines: DataFrame, lake: str) -> None:
    by_part(lines, "txn_id").repartition("part").write.mode("overwrite").partitionBy("part") \
        .parquet(lake_path(lake, "product_lines"))


def list_keys(requested: DataFrame, lake: str) -> DataFrame:
    """Add the requested customers, and every transaction a delivery ties to them, to the erased keys."""
    spark = requested.sparkSession
    # as files, since Spark knows their size and need not shuffle the log to look up a few customers
    folder = work_folder(spark, "asked")
    requested.select("customer_id").where("customer_id IS NOT NULL").distinct().write.parquet(folder)
    asked = spark.read.parquet(folder)
    found = asked.select("customer_id", F.lit(None).cast("string").alias("txn_id"))
    for table in ("clean_log", "quarantine"):
        rows = read_table(spark, lake_path(lake, table))
        if rows is not None:
            ties = rows.where("txn_id IS NOT NULL").join(asked, "customer_id", "left_semi").select("txn_id")
            found = found.unionByName(ties.select(F.lit(None).cast("bigint").alias("customer_id"), "txn_id"))
    known = read_erased(spark, lake)
    fresh = found.distinct() if known is None else found.distinct().subtract(known)
    add_erased(materialise(fresh), lake)
    return read_erased(spark, lake)


def erase_rows(spark: SparkSession, folder: str, table: str, partition: str, erased: DataFrame) -> tuple[int, int] | None:
    """Rewrite the partitions of a table that hold erased rows; returns its rows before and the rows erased."""
    location = table_location(folder, table)
    rows = read_table(spark, location)
    if rows is None:
        return None
    stay, gone = split_erased(rows, erased)
    counts = {r[0]: r[1] for r in gone.groupBy(partition).count().collect()}
    before = rows.count()
    if counts:
        left = materialise(stay.where(F.col(partition).isin(list(counts))))
        logged = read_table(spark, table_location(folder, COMPLETED)) if partition == "as_of" else None
        if logged is not None and not logged.where(F.col("table_name") == table).isEmpty():
            write_snapshots(left, folder, table, list(counts))  # keeps the dates complete
        else:
            replace_partitions(left, location, partition, list(counts))
    return before, sum(counts.values())


def erase_customers(requested: DataFrame, lake: str, store: str) -> DataFrame:
    """Remove all rows of the ``requested`` customers and report ``rows_before``, ``rows_erased`` and ``rows_left``.

    A row belongs to a customer if it carries the customer's id or the id of a
    transaction that any delivery ties to the customer.  Tables that do not
    exist are not reported.
    """
    spark = requested.sparkSession
    erased = list_keys(requested, lake)
    report = []
    for folder, tables in ((lake, LAKE_TABLES), (store, STORE_TABLES)):
        for table, partition in tables.items():
            done = erase_rows(spark, folder, table, partition, erased)
            if done and table in REPORTED:
                report.append((table, done[0], done[1], done[0] - done[1]))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
