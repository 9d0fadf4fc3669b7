"""Allow and block rules for web addresses, by host suffix and path prefix.

Each address is expanded into the host suffixes and path prefixes that a rule
could name. These expressions meet the rules in an equi-join on a short hash
prefix; full digests confirm the match, and the longest rule decides. The
number of expressions is bounded by the deepest rule, whatever the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", otherwise: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for each row of `pages` (key, url).

    `rules` has (host, path, verdict), for example ("example.net", "/en/", "allow").
    A rule fits its host and all subdomains when the path starts with the rule's
    path. The longest rule wins: the longer host, then the longer path, then
    `block` before `allow`. Addresses that no rule fits get `otherwise`; null and
    addresses without `://` have an empty host and path, which no rule fits.
    Rules with a null are left out. Repeated pages each get the same answer.
    """
    labels = F.size(F.split("rule_host", r"\."))
    rules = rules.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    rules = rules.dropna().where("rule_host != ''").distinct()
    expression = F.concat("rule_host", F.lit(" "), _folder(F.col("rule_path")))
    rules = rules.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, 8))
    # One row: how many labels and path folders the deepest rule has.
    deepest = rules.agg(
        F.coalesce(F.max(labels), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(0)).alias("folders"),
    ).first()

    pages = pages.select(F.col(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    sites = pages.select("host", "path").where("host != ''").distinct()
    parts, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.greatest(F.lit(deepest["labels"]), F.lit(1)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    depth = F.least(F.size(folders), F.greatest(F.lit(deepest["folders"]), F.lit(1)))
    prefixes = F.transform(
        F.sequence(F.lit(1), depth),
        lambda n: F.when(n == 1, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.lit("/"))),
    )
    expanded = sites.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    expanded = expanded.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
    expanded = expanded.withColumn("full", F.sha2(F.concat("suffix", F.lit(" "), "prefix"), 256))
    expanded = expanded.withColumn("short", F.substring("full", 1, 8))
    fitting = expanded.join(rules, "short").where("full = digest AND startswith(path, rule_path)")
    rank = F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict") == "block")
    best = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")
    )
    return pages.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
