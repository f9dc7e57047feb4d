"""Raw tables of the points programme, read with declared schemas, and the clean log.

The source system delivers three tables:

* ``point_transactions`` -- one row per delivery of a points transaction; a
  transaction may be delivered several times (later ``loaded_at``), some rows
  lack ``customer_id`` or ``ts``.
* ``customers`` -- one row per version of a viewer record.
* ``product_lines`` -- zero or more lines per transaction.

The *clean log* keeps the valid deliveries (``txn_id``, ``customer_id`` and
``ts`` present) and one row per ``txn_id``.  Every job that counts
transactions starts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.functions.columns import day_of

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("points", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("has_email", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("qty", T.IntegerType()),
])

CLEAN_LOG_COLUMNS = ["txn_id", "customer_id", "ts", "points", "first_loaded_at", "tx_date"]

SCHEMAS = {
    "point_transactions": TRANSACTIONS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "product_lines": PRODUCT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Scan one source table with a declared schema (no inference, no extra columns)."""
    return spark.read.format(fmt).schema(schema).load(location)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, "point_transactions"), TRANSACTIONS_SCHEMA)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, "customers"), CUSTOMERS_SCHEMA)


def read_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, table_path(data_dir, "product_lines"), PRODUCT_LINES_SCHEMA)


def is_valid_delivery() -> Column:
    return F.col("txn_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("ts").isNotNull()


def invalid_reason() -> Column:
    """Why a delivery cannot enter the clean log; null for a valid row."""
    return (F.when(F.col("txn_id").isNull(), F.lit("null_txn_id"))
            .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
            .when(F.col("ts").isNull(), F.lit("null_ts")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot enter the clean log, unchanged, with its reason.

    Repeated rows stay repeated: this is a filter, not a grouping.
    """
    return (raw.select(*[F.col(c) for c in TRANSACTIONS_SCHEMA.fieldNames()],
                       invalid_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def clean_log(raw: DataFrame) -> DataFrame:
    """One row per valid ``txn_id`` with its earliest delivery time and event date.

    Deliveries of a transaction carry the same customer and time; values come
    from the earliest delivery, so the choice is deterministic (deliveries equal
    in ``txn_id`` and ``loaded_at`` are copies).  Points come from the earliest
    delivery that has points, so a redelivery that lost them does not blank
    them; they stay null only when no delivery has points.  The grouping is on
    ``txn_id`` (uniformly spread keys) with fixed-width buffers, so it runs as a
    code-generated hash aggregate with map-side partial aggregation.
    """
    at = F.col("loaded_at")
    return (raw.where(is_valid_delivery())
            .groupBy("txn_id")
            .agg(F.min_by("customer_id", at).alias("customer_id"), F.min_by("ts", at).alias("ts"),
                 F.min_by("points", F.when(F.col("points").isNotNull(), at)).alias("points"),
                 F.min(at).alias("first_loaded_at"))
            .select("txn_id", "customer_id", "ts", "points", "first_loaded_at",
                    day_of("ts").alias("tx_date")))


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer from its newest version, with the number of versions.

    Rows equal in ``customer_id`` and ``updated_at`` are copies, so ``max_by``
    on ``updated_at`` is deterministic.  A null flag in the newest version stays
    null.  The aggregate is associative, so merging already merged rows, or rows
    in any order, gives the same result.
    """
    newest = F.max_by(F.struct("has_email", "created_at", "updated_at"), F.col("updated_at"))
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(newest.alias("v"), F.count_distinct("updated_at").alias("versions"))
            .select("customer_id", "v.has_email", "v.created_at", "v.updated_at", "versions"))


def with_customer(clean: DataFrame, customers_now: DataFrame) -> DataFrame:
    """Attach the current e-mail flag; transactions of unknown customers keep a null flag."""
    flags = customers_now.select("customer_id", "has_email")
    return (clean.join(flags, "customer_id", "left")
            .select("txn_id", "customer_id", "ts", "points", "has_email"))


def with_products(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per transaction and product line; a transaction without lines keeps one row.

    Lines whose transaction is not in the clean log are dropped by the left join.
    """
    return (clean.select("txn_id", "customer_id", "ts", "points")
            .join(lines.select("txn_id", "line_id", "product", "qty"), "txn_id", "left")
            .select("txn_id", "customer_id", "ts", "points", "line_id", "product", "qty"))


def orphan_lines(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Product lines whose transaction is not in the clean log, with the reason.

    ``unknown_txn``: no raw delivery has that id; ``invalid_txn``: only
    quarantined deliveries have it.  One grouped pass over the raw log gives,
    per id, whether any delivery is valid.
    """
    status = (raw.where(F.col("txn_id").isNotNull())
              .groupBy("txn_id")
              .agg(F.max(is_valid_delivery().cast("int")).alias("any_valid")))
    return (lines.join(status, "txn_id", "left")
            .where(F.col("any_valid").isNull() | (F.col("any_valid") == 0))
            .select("line_id", "txn_id", "product", "qty",
                    F.when(F.col("any_valid").isNull(), F.lit("unknown_txn"))
                    .otherwise(F.lit("invalid_txn")).alias("reason")))
