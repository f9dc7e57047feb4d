"""Exact copies of whole texts, found by naming their blocks.

A text without its white space is cut into blocks of fixed size.  Equal blocks
get the same integer name, different blocks different ones.  Then each pair of
neighbouring names is named in the same way, and so on until one name is left:
two texts of as many rounds have the same last name exactly if they are equal.

Blocks are sorted and looked up by a hash.  Where different blocks have the same
hash, their order by content tells them apart, so no two texts are ever confused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.shared import look_up, saved

BLOCK_BYTES = 4096
#: Characters in which equal texts may differ.
SPACES = " \t\n\v\f\r"


def without_spaces(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space))
    return text


def _cut(data: Column) -> Column:
    """The blocks of a binary value; an empty one is one empty block."""
    last = F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / BLOCK_BYTES)
    return F.transform(F.sequence(F.lit(0), last.cast("int")),
                       lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))


def text_blocks(docs: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    """Every block of every text: ``at`` (its place), ``parts`` (blocks of the text), ``block`` and its ``hash``.

    The first block of a text carries ``doc_id``, ``size`` (code points of the
    text as it was) and ``sha`` (of the text without white space) as ``info``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    packed = docs.select(F.col("doc_id").cast("bigint"), F.length(text).alias("size"),
                         without_spaces(text).alias("packed"))
    # an array of one element gives the text a name inside the function
    blocks = F.get(F.transform(F.array(F.col("packed").cast("binary")), _cut), F.lit(0))
    info = F.struct("doc_id", "size", F.sha2("packed", 256).alias("sha"), F.monotonically_increasing_id().alias("row"))
    return (packed.select(info.alias("info"), blocks.alias("blocks"))
            .select("info", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("at", "block"))
            .select("info", "parts", "at", "block", hashed(F.col("block")).alias("hash")))


def name_blocks(docs: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    """``row``, ``at``, ``parts``, ``info`` and the keys ``one`` and ``two`` that only equal blocks share."""
    blocks = text_blocks(docs, hashed)
    shared = saved(blocks.groupBy("hash", "block").agg(F.count(F.lit(1)).alias("n")).groupBy("hash")
                   .agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("hash"), "shared-hashes")
    tie = F.lit(0)
    if not shared.isEmpty():
        order = Window.partitionBy("hash").orderBy("block")
        ties = saved(blocks.join(shared, "hash", "left_semi").select("hash", "block").distinct()
                     .withColumn("tie", F.row_number().over(order)), "ties")
        blocks, tie = blocks.join(ties, ["hash", "block"], "left"), F.coalesce("tie", F.lit(0))
    return saved(blocks.select(F.col("info.row").alias("row"), "at", "parts",
                               F.when(F.col("at") == 0, F.col("info")).alias("info"),
                               F.col("hash").alias("one"), tie.cast("bigint").alias("two")), "blocks")


def named(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``name`` for each distinct pair (``one``, ``two``), given in sorted order."""
    names = saved(rows.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("one", "two")
                  .withColumn("name", F.monotonically_increasing_id()), "names")
    return look_up(rows, names, ["one", "two"])


def identities(docs: DataFrame, hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``info`` of every row of ``docs``, with ``rounds`` and ``name``, which exactly the equal texts share."""
    rows, rounds, found = name_blocks(docs, hashed), 0, None
    while not rows.isEmpty():
        names = saved(named(rows), "named")
        whole = names.where("parts = 1").select("info", F.lit(rounds).alias("rounds"), "name")
        found = whole if found is None else found.union(whole)
        first = F.col("at") % 2 == 0
        rows = saved(names.where("parts > 1")
                     .groupBy("row", F.floor(F.col("at") / 2).alias("at"), F.ceil(F.col("parts") / 2).alias("parts"))
                     .agg(F.max("info").alias("info"), F.max(F.when(first, F.col("name"))).alias("one"),
                          F.coalesce(F.max(F.when(~first, F.col("name"))), F.lit(-1)).alias("two")), "pairs")
        rounds += 1
    return found if found is not None else rows.select("info", F.lit(0).alias("rounds"), F.col("one").alias("name"))


def find_copies(docs: DataFrame, hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The group of equal texts of every row of ``docs``, and the row that stays of it.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).  The longest original
    text stays, of several the smallest ``doc_id``; of repeated rows one stays.
    A null text counts as empty, and a null ``doc_id`` stays only among its like.
    """
    texts = saved(identities(docs, hashed), "identities")
    # inverted bits turn the order of ids around
    best = F.max(F.struct("info.size", F.bitwise_not("info.doc_id").alias("id"), F.bitwise_not("info.row").alias("row")))
    groups = saved(texts.groupBy("rounds", "name").agg(F.count(F.lit(1)).alias("n"), best.alias("best")), "groups")
    return look_up(texts, groups, ["rounds", "name"]).select(
        "info.doc_id", F.bitwise_not("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("info.row") == F.bitwise_not("best.row")).alias("kept"), F.col("info.sha").alias("text_sha256"))


def copies_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in all ``documents``."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
