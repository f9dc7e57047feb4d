"""The feature store: Parquet tables partitioned by snapshot date.

A table lives at ``<store>/<table_name>/as_of=YYYY-MM-DD/``.  Writes replace
whole dates: the rows for the requested dates go out in one job with dynamic
partition overwrite, and a requested date that produced no rows is replaced by
an empty partition, so no row of an earlier run survives.  Other dates are never
touched.  Each completed write is recorded in ``<store>/_completed`` with the
rows stored per date, which lets a restarted backfill skip finished dates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPLETED = "_completed"

COMPLETED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("write_id", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


def table_location(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def to_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(start, stop) -> list[dt.date]:
    """Every date from start to stop inclusive; empty when the range is reversed."""
    a, b = to_date(start), to_date(stop)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def read_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               partition_col: str | None = None, values: Iterable | None = None) -> DataFrame | None:
    """Read a partitioned table, optionally only some partitions; None when it does not exist yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if partition_col is not None and values is not None:
        wanted = [to_date(v) if partition_col == "as_of" else v for v in values]
        df = df.where(F.col(partition_col).isin(wanted))
    return df


def read_snapshots(spark: SparkSession, store: str, table: str, schema: T.StructType,
                   dates: Iterable | None = None) -> DataFrame:
    """Stored rows of a snapshot table, for the listed dates only (pruned) or all.

    A listed date that was never built contributes no rows; a missing table is empty.
    """
    df = read_table(spark, table_location(store, table), schema, "as_of",
                    list(dates) if dates is not None else None)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def _empty_partition(spark: SparkSession, df_schema: T.StructType, partition_col: str,
                     location: str, value) -> None:
    data_schema = T.StructType([f for f in df_schema.fields if f.name != partition_col])
    (spark.createDataFrame([], data_schema).write.mode("overwrite")
     .parquet(f"{location}/{partition_col}={quote(str(value), safe=' +,;@~')}"))


def replace_partitions(df: DataFrame, location: str, partition_col: str,
                       values: Iterable) -> dict:
    """Replace the listed partitions of a table with the rows of ``df`` for them.

    Rows for unlisted values are not written.  Listed values with no rows end up
    as empty partitions.  The rows go out in a single dynamic-overwrite job, so
    a rerun with the same input leaves the same table.  Before the write the
    rows are range-partitioned by (partition value, row hash): each task then
    writes to one or two partition folders, and a large partition is still
    spread over several tasks.  Rows that lie together already, as those read
    from such a table do, are written where they are.  ``df`` is read twice (its
    counts, then its rows), so callers pass materialised rows.  Returns rows
    written per value.
    """
    spark = df.sparkSession
    values = list(values)
    if not values:
        return {}
    typed = [to_date(v) for v in values] if partition_col == "as_of" else values
    rows = df.where(F.col(partition_col).isin(typed))
    lying = rows.select(partition_col, F.spark_partition_id().alias("_task")).groupBy(partition_col, "_task").count() \
        .groupBy(partition_col).agg(F.sum("count"), F.count(F.lit(1))).collect()
    counts = {r[0]: r[1] for r in lying}
    if counts:
        others = [c for c in df.columns if c != partition_col]
        # each task writes a file for every value it holds
        if sum(r[2] for r in lying) > len(counts) + int(spark.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartitionByRange(F.col(partition_col), F.xxhash64(*others))
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col)
         .parquet(location))
    for value in typed:
        if value not in counts:
            _empty_partition(spark, df.schema, partition_col, location, value)
    return {v: int(counts.get(v, 0)) for v in typed}


def stored_counts(spark: SparkSession, store: str, table: str, dates: Iterable) -> DataFrame:
    """(table_name, as_of, n_rows) for every listed date, 0 where nothing is stored."""
    dates = [to_date(d) for d in dates]
    calendar = spark.createDataFrame([(d,) for d in dates], "as_of date")
    df = read_table(spark, table_location(store, table), None, "as_of", dates)
    if df is None:
        counts = spark.createDataFrame([], "as_of date, n_rows bigint")
    else:
        counts = df.groupBy("as_of").agg(F.count(F.lit(1)).alias("n_rows"))
    return (calendar.join(counts, "as_of", "left")
            .select(F.lit(table).alias("table_name"), "as_of",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def write_snapshots(df: DataFrame, store: str, table: str, dates: Iterable,
                    record: bool = True) -> DataFrame:
    """Replace the listed dates of a snapshot table and record them as complete.

    Returns ``(table_name, as_of, n_rows)`` for every listed date: the rows now
    stored there (0 for a date cleared because it produced none).  With
    ``record=False`` the caller records the returned counts itself (one
    append for several tables written at once).
    """
    spark = df.sparkSession
    dates = [to_date(d) for d in dates]
    written = replace_partitions(df, table_location(store, table), "as_of", dates)
    counts = spark.createDataFrame([(table, d, written[d]) for d in dates],
                                   "table_name string, as_of date, n_rows bigint")
    if record:
        record_completed(spark, store, counts)
    return counts


def record_completed(spark: SparkSession, store: str, counts: DataFrame) -> None:
    """Append (table, date, rows) entries to the completion log of the store."""
    entries = counts.select("table_name", "as_of", "n_rows",
                            F.lit(uuid.uuid4().hex).alias("write_id"),
                            F.localtimestamp().alias("written_at"))
    entries.coalesce(1).write.mode("append").parquet(table_location(store, COMPLETED))


def completed_dates(spark: SparkSession, store: str, table: str, dates: Iterable) -> DataFrame:
    """Listed dates whose newest completion entry matches the rows stored now.

    A date written part way (rows present, no entry) or changed after its
    entry is not complete.
    """
    dates = [to_date(d) for d in dates]
    log = read_table(spark, table_location(store, COMPLETED), COMPLETED_SCHEMA)
    if log is None:
        return spark.createDataFrame([], "as_of date")
    newest = (log.where((F.col("table_name") == table) & F.col("as_of").isin(dates))
              .groupBy("as_of")
              .agg(F.max_by("n_rows", "written_at").alias("logged")))
    now = stored_counts(spark, store, table, dates)
    return (newest.join(now, "as_of").where(F.col("logged") == F.col("n_rows"))
            .select("as_of"))


def newest_stored(spark: SparkSession, store: str, table: str) -> dt.date | None:
    """The newest date of a table that has rows, by the completion log; the table is not read."""
    log = read_table(spark, table_location(store, COMPLETED), COMPLETED_SCHEMA)
    if log is None:
        return None
    dates = log.where(F.col("table_name") == table).groupBy("as_of").agg(F.max_by("n_rows", "written_at").alias("n"))
    return dates.where("n > 0").agg(F.max("as_of")).first()[0]


def newest_completed(spark: SparkSession, store: str, table: str, before=None) -> dt.date | None:
    """The newest date of a table in the completion log, before a date if one is given."""
    log = read_table(spark, table_location(store, COMPLETED), COMPLETED_SCHEMA)
    if log is None:
        return None
    log = log.where(F.col("table_name") == table)
    if before is not None:
        log = log.where(F.col("as_of") < to_date(before))
    return log.agg(F.max("as_of")).first()[0]
