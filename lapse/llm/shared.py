"""Helpers the corpus operators share: written intermediate tables and ranks without hot groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import work_folder

#: A word: a run of characters that are no ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy survives lost executors and is computed once, however often it is read.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Entries of a lookup table that are held by a larger share of the rows than 1 in this number are broadcast.
FREQUENT = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join every row with its entry in ``table``, whose column ``n`` counts the rows of each entry.

    Entries that many rows share are broadcast, which can be ``FREQUENT`` at
    most, so no task gets all rows of one key.  Both should be written tables.
    """
    often = F.col("n") * FREQUENT > rows.count()
    frequent = F.broadcast(table.where(often))
    return rows.join(frequent, keys).unionByName(
        rows.join(frequent, keys, "left_anti").join(table.where(~often), keys))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 without gathering a group in one task.

    Rows of a group are dealt into as many parts as there are shuffle
    partitions, numbered there in ``order``, and each part adds the sizes of
    the parts before it.  ``df`` is read twice and should be a written table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_p"),
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    numbered = dealt.withColumn("_in", F.row_number().over(inside) - 1)
    match = F.col("_part") == F.col("_p")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (numbered.join(sizes, match)
            .select(*df.columns, (F.col("_in") + F.col("_before")).alias(name)))
