"""Block or allow pages by host and path rules.

A URL is expanded into the host suffixes and path prefixes that a rule could
name.  Their digests meet the rules' in an equi-join on a short prefix; the full
digest confirms a hit, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"),
         UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))
#: Hex digits of a digest that the join compares.
SHORT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, part, 1), UPPER, LOWER),
            F.regexp_extract(url, part, 2))


def judge(pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = "allow") -> DataFrame:
    """Verdict for each row of ``pages`` by its ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule
    that decided, or null) and ``verdict`` (``default`` without a rule).  Among
    rules of equal length the one on the longer host wins.  Null ids, null URLs
    and repeated rows each keep their row.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                         host.alias("host"), path.alias("path"))
    listed = pages.sparkSession.createDataFrame(
        [(r.host + r.path, len(r.host), r.verdict) for r in rules],
        "rule string, host_length int, verdict string").select(
            F.sha2("rule", 256).alias("rule_digest"), "rule", "host_length", "verdict")
    listed = listed.withColumn("rule_short", F.substring("rule_digest", 1, SHORT))
    # Only suffixes of so many labels and prefixes of such a length can be a rule's.
    labels = sorted({r.host.count(".") + 1 for r in rules})
    lengths = sorted({len(r.path) for r in rules})
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    expressions = F.array_compact(F.array(*[
        F.when((dots >= n - 1) & (F.length("path") >= k),
               F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, k)))
        for n in labels for k in lengths]))
    hits = (pages.select("*", F.explode_outer(expressions).alias("expression"))
            .withColumn("digest", F.sha2("expression", 256)))
    found = hits.join(listed, (F.substring("digest", 1, SHORT) == F.col("rule_short"))
                      & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), "host_length", "rule", "verdict")))
    return (found.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    return judge(read_table(spark, data_dir, "pages"))
