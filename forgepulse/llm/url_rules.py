"""Allow and block rules for URLs by host suffix and path prefix.

A URL is expanded into expressions: every suffix of its host joined to every
prefix of its path that ends in a slash. Rules are filed under the expression
of their own host and path up to its last slash. Both sides meet in an
equi-join on the first digits of the expression's digest; the full digest and
the rest of the rule's path then confirm a match, and the longest rule wins.

Expressions longer than the longest rule cannot match and are not made, which
bounds the rows per URL by the rules, whatever a URL looks like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``rule_host, rule_path, rule_verdict`` from ``(host, path, verdict)``, e.g. ``("net", "/es/", "block")``."""
    return spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")


def _folder(path: Column) -> Column:
    """A path up to and with its last slash; empty without one."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _up_to(text: Column, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(mark), count.cast("int"))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    A rule fits its host and all subdomains when the path starts with the
    rule's. Of several, the longest host and path together wins, then the
    longer host, then ``block``. ``rule`` is null and the verdict ``default``
    where none fits. Rules with a null host or path are left out.
    """
    filed = rules.filter(F.col("rule_host").isNotNull() & F.col("rule_path").isNotNull()).select(
        F.lower("rule_host").alias("rule_host"), "rule_path", "rule_verdict",
        _digest(F.lower("rule_host"), _folder(F.col("rule_path"))).alias("rule_digest")).distinct()
    deepest = filed.agg(F.max(F.size(F.split("rule_host", "[.]"))).alias("labels"),
                        F.max(F.length(F.regexp_replace("rule_path", "[^/]", ""))).alias("slashes")).first()
    labels, slashes = deepest["labels"] or 1, deepest["slashes"] or 0

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda n: _up_to(F.col("host"), ".", -n))
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(slashes)), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(_up_to(F.col("path"), "/", n), F.lit("/"))))
    prefixes = F.filter(prefixes, lambda p: F.col("path").startswith(p))
    expanded = (urls.select("*", F.explode(F.array_distinct(suffixes)).alias("suffix"))
                .select("*", F.explode(F.array_distinct(prefixes)).alias("folder"))
                .select("page_id", "row", "host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest")))
    short = F.substring("digest", 1, PREFIX_DIGITS)
    met = expanded.select("*", short.alias("short")).join(
        filed.select("*", F.substring("rule_digest", 1, PREFIX_DIGITS).alias("short")), "short", "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    ranked = F.when(fits, F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule")))
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(ranked).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
