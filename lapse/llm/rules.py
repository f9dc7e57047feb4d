"""Quality rules: word statistics of a text, and lines that many documents of a host share.

Lines are normalised and hashed, and the documents of a host that hold a line
are counted.  Lines above the limit are boilerplate and are removed; a document
that loses nearly all its words that way is rejected.  Versions of one document
count once, or a page that was copied often would condemn its own text: a
document is known by its rarest other line.  A line with nearly the words of a
more frequent one is an edited copy of that, and makes no document of its own.

Everything is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.shared import look_up, saved

#: A text with fewer words fails.
LEAST_WORDS = 50
#: A text fails if more of its words (per cent) stand in repeated three-word windows.
MOST_REPEATED = 50
#: A line in more documents of one host is removed.
LINE_DOCUMENTS = 10
#: Lines with so many equal words at their beginning or end are compared.
END_WORDS = 4
#: A line is compared by so many of its words, those with the smallest hashes.
SKETCH_WORDS = 12
#: Lines that share this part of their words are edited copies.
EDITED_COPY = 2 / 3
#: A document is rejected if less than this share of its words is left.
LEAST_LEFT = 0.2

_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Any character that is part of a word.
_INK = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, _SPACE_RUN), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text has twice or more."""
    windows = F.transform(words, lambda w, i: F.named_struct(
        F.lit("hash"), F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), F.lit("at"), i))
    ordered = F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def places(s: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])),
            lambda x: x["at"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
                           F.lit(0), lambda a, b: a + b)

    # an array of one element gives its value a name inside the function
    return F.get(F.transform(F.transform(F.array(ordered), places), covered), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word counts of each text, and ``base_failed``; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_INK))
    split = (docs.select("doc_id", text.alias("text"))
             .select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"),
                     F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                     lines.alias("lines")))
    counted = split.select(
        "doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"))
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def _hashed(line: Column) -> Column:
    """The hash of a line without outer spaces and in lower case."""
    return F.xxhash64(F.lower(F.trim(line)))


def _sketch(line: Column) -> Column:
    """The smallest hashes of a line's words."""
    hashes = F.transform(F.split(F.lower(F.trim(line)), _SPACE_RUN), lambda word: F.hash(word))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_WORDS)


def edited_copies(lines: DataFrame) -> DataFrame:
    """``key`` of every line that is an edited copy of a more frequent one.

    ``lines`` is a written table with a row for each line: ``key``, in ``n``
    pages, hashes of its first (``head``) and last words (``tail``), ``sketch``.
    A line is compared with the most frequent one that begins like it and the
    most frequent one that ends like it; of equally frequent ones the larger key counts.
    """
    found = None
    for end in ("head", "tail"):
        first = saved(lines.groupBy(end).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("n", "key", "sketch")).alias("first"))
                      .where("n > 1"), f"first-by-{end}")
        pairs = look_up(lines.select(end, "key", "sketch"), first, [end]).where("key != first.key")
        both = F.slice(F.sort_array(F.array_union("sketch", "first.sketch")), 1, SKETCH_WORDS)
        common = F.array_intersect(both, F.array_intersect("sketch", "first.sketch"))
        keys = pairs.where(F.size(common) >= EDITED_COPY * F.size(both)).select("key")
        found = keys if found is None else found.union(keys)
    return found.distinct()


def common_lines(docs: DataFrame, host: str = "source", most: int = LINE_DOCUMENTS) -> DataFrame:
    """Occurrences of lines above the limit: ``doc_id``, ``text_hash``, ``line`` (a hash) and their ``words``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = F.transform(F.split("text", "\n"), lambda x, i: F.named_struct(
        F.lit("line"), _hashed(x), F.lit("at"), i, F.lit("words"), F.size(F.split(F.trim(x), _SPACE_RUN)),
        F.lit("head"), F.xxhash64(F.substring_index(F.lower(F.trim(x)), " ", END_WORDS)),
        F.lit("tail"), F.xxhash64(F.substring_index(F.lower(F.trim(x)), " ", -END_WORDS)),
        F.lit("sketch"), _sketch(x), F.lit("ink"), x.rlike(_INK)))

    def of_host(column: str, name: str) -> Column:
        return F.xxhash64(F.col("host").isNull(), "host", column).alias(name)

    lines = (docs.select("doc_id", F.col(host).cast("string").alias("host"), text.alias("text"))
             .select("doc_id", "host", F.xxhash64("text").alias("text_hash"), F.inline(hashed)).where("ink")
             .select("doc_id", "text_hash", "at", "line", "words", of_host("line", "key"),
                     of_host("text_hash", "page"), of_host("head", "head"), of_host("tail", "tail"), "sketch"))
    lines = saved(lines, "lines")
    # equal texts of a host are one page
    shared = saved(lines.select("key", "page").distinct().groupBy("key")
                   .agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-lines")
    often = shared.where(F.col("n") > most).select("key")
    held = saved(lines.join(often, "key").select("key", "page").distinct(), "held-lines")
    inside = lines.join(held.select("page").distinct(), "page", "left_semi")
    known = saved(inside.groupBy("key").agg(*[F.first(c).alias(c) for c in ("head", "tail", "sketch")])
                  .join(shared, "key", "left").withColumn("n", F.coalesce("n", F.lit(1))), "known-lines")
    own = (inside.select("page", "key").distinct().join(known.select("key", "n"), "key")
           .join(edited_copies(known), "key", "left_anti"))
    rarest = own.groupBy("page").agg(F.min(F.struct("n", "key")).alias("first"), F.slice(
        F.sort_array(F.collect_list(F.struct("n", "key"))), 2, 1).alias("next"))
    other = F.when(F.col("first.key") == F.col("key"), F.get("next", F.lit(0))["key"]).otherwise(F.col("first.key"))
    frequent = (held.join(rarest, "page", "left").select("key", F.coalesce(other, "key").alias("other")).distinct()
                .groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("key"))
    return lines.join(frequent, "key").select("doc_id", "text_hash", "at", "line", "words").distinct()


def judge_documents(docs: DataFrame, host: str = "source", most: int = LINE_DOCUMENTS) -> DataFrame:
    """Statistics of every row of ``docs`` (``doc_id``, ``text``, ``host``) and whether it is ``kept``.

    ``kept`` is false if the statistics fail, or if removing common lines
    leaves less than ``LEAST_LEFT`` of the words.  A null host is a host of its
    own.  Repeated rows are judged alike.
    """
    removed = common_lines(docs, host, most).groupBy("doc_id", "text_hash").agg(F.sum("words").alias("n_removed"))
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    return (text_statistics(docs).join(removed, ["doc_id", "text_hash"], "left")
            .withColumn("n_common_words", F.coalesce("n_removed", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_words")))
            .drop("text_hash", "n_removed"))


def clean_documents(docs: DataFrame, host: str = "source", most: int = LINE_DOCUMENTS) -> DataFrame:
    """The kept rows of ``docs``, with all their columns, without common lines; ``n_chars`` follows the text.

    Null texts are rejected.
    """
    common = saved(common_lines(docs, host, most), "common-lines")
    removed = common.groupBy("doc_id", "text_hash").agg(
        F.sum("words").alias("_removed"), F.collect_set("line").alias("_lines"))
    # written first: a filter on the statistics would be moved below them and repeat their work for every word
    good = (saved(text_statistics(docs), "statistics").where("NOT base_failed").join(removed, ["doc_id", "text_hash"], "left")
            .where((F.col("n_words") - F.coalesce("_removed", F.lit(0))) >= LEAST_LEFT * F.col("n_words"))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_lines").distinct())
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", _hashed(x))), "\n"))
    out = (docs.join(good, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
           .withColumn("text", text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on all ``documents``; their sources are the hosts."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
