"""Judge URLs by many rules without trying each rule on each URL.

Every rule names literal tokens that a matching URL must contain, and is filed
under the one that is rarest among the URLs. A URL's own tokens fetch the rules
filed under them, and only the regular expressions of those run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eolaudit.session import staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN_GAP = "[^a-z0-9]+"

#: Rule and action.
SITES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
#: Words that hosts of gambling, drug, advertising and link-farm sites carry in their names.
HOST_WORDS = ("ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from (name, action), where name is like `example.com/de/`: a host with all subdomains, and a path's start.

    `example.com` alone also fits addresses without a path. Longer rules rank higher; of the same rule with several actions the last in the
    alphabet counts. A token that the rule's end may cut short is no literal.
    Rows without a name are left out. Hosts are written in lower case.
    """
    lower = F.translate("name", _UPPER, _LOWER)
    whole = F.when(F.col("name").rlike("/.*[A-Za-z0-9]$"), F.regexp_replace(lower, "[a-z0-9]+$", "")).otherwise(lower)
    quoted = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"),
                      F.when(F.col("name").contains("/"), "").otherwise("(?=/|$)"))
    return sites.filter("name IS NOT NULL").select(
        "name", "action", quoted.alias("pattern"), F.length("name").alias("rank"),
        F.filter(F.split(whole, _TOKEN_GAP), lambda token: token != "").alias("literals"))


def host_word_rules(words: DataFrame) -> DataFrame:
    """Rules from (word, action): a word that stands alone between the dots and hyphens of the host.

    They have no name, and any site rule outranks them.
    """
    return words.select(
        F.lit(None).cast("string").alias("name"), "action",
        F.concat(F.lit("^[^/]*(?<![a-z0-9])"), "word", F.lit("(?![a-z0-9])")).alias("pattern"),
        F.lit(0).alias("rank"), F.array("word").alias("literals"))


def default_rules(spark: SparkSession) -> DataFrame:
    """The rules for SITES and HOST_WORDS."""
    def table(column: str, rows: list[tuple[str, str]]) -> DataFrame:
        listed = F.array(*[F.struct(F.lit(a).alias(column), F.lit(b).alias("action")) for a, b in rows])
        return spark.range(1).select(F.inline(listed))

    words = table("word", [(word, "block") for word in HOST_WORDS])
    return site_rules(table("name", list(SITES))).unionByName(host_word_rules(words))


def split_url(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for null and for texts without `://`.

    The host ends at the first `/`, `?` or `#`, the path at `?` or `#`.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _filed(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules, each with its rarest token; a rule without literals is filed under the empty token."""
    literals = F.when(F.size("literals") > 0, F.col("literals")).otherwise(F.array(F.lit("")))
    table = staged(rules.select("name", "action", "pattern", "rank", F.explode(literals).alias("token")))
    counts = (urls.select(F.explode("tokens").alias("token"))
              .join(table.select("token").distinct(), "token", "left_semi").groupBy("token").count())
    filed = table.join(counts, "token", "left").groupBy("name", "action", "pattern", "rank")
    return staged(filed.agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, url: str = "url", default: str = "allow") -> DataFrame:
    """pages with host, path, rule and verdict; columns already named so are replaced.

    rules has (name, action, pattern, rank, literals), by default those of default_rules:
    pattern is searched for in host and path together and matches only where all literals
    are tokens in lower case. There may be far more rules than fit into a plan.
    rule is the name of the matching rule of the highest rank, verdict its
    action; without one they are null and the default. Each distinct URL is judged once.
    """
    urls = pages.select(F.col(url).alias("__url")).filter(F.col("__url").isNotNull()).distinct()
    host_of, path_of = split_url("__url")
    urls = urls.withColumn("site", F.concat(host_of, path_of))
    urls = urls.withColumn("tokens", F.array_distinct(F.concat(
        F.array(F.lit("")), F.split(F.translate("site", _UPPER, _LOWER), _TOKEN_GAP))))
    table = _filed(urls, default_rules(pages.sparkSession) if rules is None else rules)
    best = (urls.select("__url", "site", F.explode("tokens").alias("token")).join(table, "token")
            .filter(F.rlike("site", F.col("pattern")))
            .groupBy("__url").agg(F.max(F.struct("rank", "name", "action")).alias("__best")))
    host, path = split_url(url)
    judged = pages.join(best, pages[url] == best["__url"], "left")
    return judged.withColumns({
        "host": host, "path": path, "rule": F.col("__best.name"),
        "verdict": F.coalesce("__best.action", F.lit(default)),
    }).drop("__url", "__best")
