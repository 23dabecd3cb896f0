"""URL filters: rules on hosts and paths, found by their rarest literal token.

A rule is a host, a path prefix and a verdict.  It fits the host and all its
subdomains where the URL's path starts with the rule's.  Each rule becomes a
regular expression, and is listed under the token it holds (a host label or a
whole path segment) that the fewest URLs have.  A URL runs only the expressions
listed under its own tokens.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.tables import read_table

# (host, path, verdict): what a crawl of this corpus keeps and leaves out.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(host: Column, segments: Column) -> Column:
    """Host labels and path segments, marked so that they don't mix."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    return F.array_distinct(F.concat(labels, F.transform(segments, lambda x: F.concat(F.lit("/"), x))))


def _literal(text: Column) -> Column:
    """A regular expression for just this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def compile_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with their text, regular expression and whole literal tokens.

    Rules without a host or verdict are left out; a null path is empty and fits every path.
    """
    path = F.coalesce("path", F.lit(""))
    segments = F.split(path, "/")
    # A URL's last segment may go on where the rule's path ends, so that one is no token.
    whole = F.slice(segments, F.lit(1), F.size(segments) - 1)
    return rules.where("host <> '' and verdict is not null").select(
        F.concat("host", path).alias("rule"),
        "verdict",
        F.concat(
            F.lit(r"^([^/]*\.)?"), _literal(F.col("host")), F.when(path == "", r"(/|$)").otherwise(_literal(path))
        ).alias("pattern"),
        _tokens(F.col("host"), whole).alias("tokens"),
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """The verdict on every URL: the id, host, path, rule (null if none fits) and verdict.

    The longest rule that fits decides; of equally long ones `block` wins,
    then the one that sorts last.  Where none fits, the verdict is `default`.
    Each distinct URL is judged once, however many rows have it.  Null URLs
    have an empty host and path.  Ids may be null or repeated.
    """
    compiled = compile_rules(rules)
    urls = pages.select(F.col(url_column).alias("url")).where("url is not null").distinct()
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    seen = urls.select("url", F.concat(host, path).alias("address"), F.explode(_tokens(host, F.split(path, "/"))).alias("token"))
    listed = compiled.select("rule", F.explode("tokens").alias("token"))
    common = seen.join(listed.select("token").distinct(), "token").groupBy("token").count()
    rarest = (
        listed.join(common, "token", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token"))
    )
    index = compiled.drop("tokens").join(rarest, "rule")
    rank = F.struct(F.length("rule"), F.col("verdict") == "block", "rule")
    best = (
        seen.join(index, "token")
        .where("address rlike pattern")
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    page_url = F.col(f"p.{url_column}")
    return (
        pages.select(id_column, url_column)
        .alias("p")
        .join(best.alias("b"), page_url == F.col("b.url"), "left")
        .select(
            F.col(f"p.{id_column}"),
            url_host(page_url).alias("host"),
            url_path(page_url).alias("path"),
            F.col("b.best.rule").alias("rule"),
            F.coalesce("b.best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def judge_crawled_pages(spark: SparkSession, base: str) -> DataFrame:
    """Judge every crawled page's URL by the rules of this corpus."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base, "pages"), rules)
