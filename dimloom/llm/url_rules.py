"""Allow and block rules for URLs, found by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the crawl: verdict, host and path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]
#: Verdict for a URL that no rule fits.
DEFAULT = "allow"


def _short(digest: Column) -> Column:
    """The first 32 bits of a SHA-256 digest."""
    return F.substring(digest, 1, 8)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Give each row of ``urls`` (``url``) the verdict of the longest rule that fits.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    the host's subdomains if the URL's path starts with the rule's. Every URL
    is expanded into the suffixes of its host, combined with its path up to
    each slash; the expressions meet the rules on a short hash, then the full
    digest and the rest of the rule's path are compared. Equally long rules
    are taken in the order of their text, and block wins over allow.

    Adds ``host``, ``path``, ``rule`` (null without one) and ``verdict``;
    columns of these names are replaced. A null URL and one without ``://``
    have an empty host and path. All rows stay, repeated ones too.
    """
    found = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", 0) != ""
    part = [F.when(F.coalesce(found, F.lit(False)), F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i))
            .otherwise("") for i in (1, 2)]
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(*own, F.translate(part[0], upper, lower).alias("host"), part[1].alias("path"))

    # Only distinct hosts and paths are expanded, whatever the number of their pages.
    places = rows.select("host", "path").distinct()
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.size(steps) - 1),
                           lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, i), "/"),
                                                                           F.lit("/"))))
    expressions = (places.withColumn("_host", F.explode(suffixes)).withColumn("_path", F.explode(prefixes))
                   .withColumn("_digest", F.sha2(F.concat_ws("\n", "_host", "_path"), 256)))

    to_slash = F.regexp_extract("_rule_path", "(?s)^(.*/)?", 0)
    known = (rules.select(F.col("verdict").alias("_verdict"), F.translate("host", upper, lower).alias("_rule_host"),
                          F.col("path").alias("_rule_path"))
             .withColumn("_rule_digest", F.sha2(F.concat_ws("\n", F.col("_rule_host"), to_slash), 256)))
    rule = F.concat("_rule_host", "_rule_path")
    fits = (expressions.join(known, _short(F.col("_digest")) == _short(F.col("_rule_digest")))
            .where((F.col("_digest") == F.col("_rule_digest")) & F.col("path").startswith(F.col("_rule_path")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "_verdict")).alias("_best")))
    return (rows.join(fits, ["host", "path"], "left")
            .select(*own, "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best._verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all pages of a corpus folder."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
