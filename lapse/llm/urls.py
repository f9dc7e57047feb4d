"""Allow and block web pages by lists of host and path rules.

Every URL is expanded into the host suffixes and path prefixes that rules can
have, each expression is hashed, and a short prefix of the hash finds candidate
rules in one equi-join.  The full digest then confirms them, and the longest
rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the standard run: (host, path, verdict).
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: The verdict on pages that no rule fits.
DEFAULT = "allow"
#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, lower-cased in ASCII, and the path up to ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with its path; the longest rule
    wins, then the longer host, then ``block``.  Rules with a null are left
    out.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows give repeated results, and other columns are not read.
    """
    rules = (rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).dropna()
             .withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)))
    # labels in a rule's host x length of its path: at most a few hundred forms, whatever the number of rules
    forms = [(r[0], r[1]) for r in rules.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path"))
             .distinct().collect()]
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col("page_id"), F.col("url"), host.alias("host"), path.alias("path"))
    labels = F.length("host") - F.length(F.translate("host", ".", "")) + 1
    expressions = [F.when((labels >= n) & (F.length("path") >= size),
                          _digest(F.substring_index("host", ".", -n), F.substring("path", 1, size)))
                   for n, size in forms]
    expanded = pages.select("*", F.posexplode(F.array(F.lit(""), *expressions)).alias("form", "digest"))
    candidates = expanded.withColumn("rule_prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(rules, "rule_prefix", "left")
    rule = F.concat("rule_host", "rule_path")
    # a candidate may share the prefix by chance; only an equal digest makes it a match
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.struct(
        F.length(rule), F.length("rule_host"), (F.col("rule_verdict") == "block"), F.col("rule_verdict").alias("verdict"),
        rule.alias("rule"))))
    judged = candidates.groupBy("page_id", "url", "host", "path").agg(
        best.alias("best"), F.count_if(F.col("form") == 0).cast("int").alias("copies"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                         F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = tuple(RULES)) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every URL of ``pages`` under the standard rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark))
