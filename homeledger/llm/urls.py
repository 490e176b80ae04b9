"""URL filtering with pattern rules that are found by a token, not tried one by one.

Every rule names literal tokens that any URL it matches must contain. The rule is filed under the one of them that
fewest URLs have. The tokens of a URL fetch the rules filed under them, and only for those the regular expression runs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.tables import carried, lookup

TOKEN_BREAK = r"[^\p{L}\p{N}]+"


class UrlRule(NamedTuple):
    """A regular expression over host and path, the whole tokens it needs, and what to do with a URL it matches.

    Of several matching rules the one with the highest rank decides, then the alphabetically first name.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int
    listed: bool = False


def listed_rule(rule: str, verdict: str) -> UrlRule:
    """A rule such as ``example.org/es/``: a host with its subdomains, and how the path starts; longer ones win."""
    host, _, path = rule.partition("/")
    tokens = [t for t in re.split(r"[\W_]+", host) if t]
    tokens += [t for t in re.split(r"[\W_]+", path)[:-1] if t]  # the last one may go on in the URL
    return UrlRule(rule, rf"^(?:[^/]*\.)?\Q{host}/{path}\E", tuple(tokens), verdict, 1000 + len(rule), True)


LISTED_RULES = (
    listed_rule("org/", "allow"),
    listed_rule("example.org/es/", "block"),
    listed_rule("example.org/en/1", "block"),
    listed_rule("com/fr/", "allow"),
    listed_rule("com/de/", "block"),
)

#: Kinds of URL that are no use as training text.
PATTERN_RULES = (
    UrlRule("link farms", r"^[^/]*\b(spam|link)-farm\b", ("farm",), "block", 1),
    UrlRule("pill shops", r"^[^/]*\b(cheap|buy|online)-pills\b", ("pills",), "block", 1),
    UrlRule("casinos", r"^[^/]*\bcasino\b", ("casino",), "block", 1),
    UrlRule("adult sites", r"^[^/]*\bxxx\b", ("xxx",), "block", 1),
    UrlRule("carts", r"/cart/(add|checkout)\b", ("cart",), "block", 1),
    UrlRule("sign-in pages", r"/(user|account)/login\b", ("login",), "block", 1),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; such columns are replaced.

    ``rule`` names the listed rule that decided, or is null. Without a matching rule the verdict is ``default``; a
    missing URL or one without ``://`` has an empty host and path and matches no rule.
    """
    rows = df.select(
        F.struct(*[f"`{c}`" for c in carried(df, "host", "path", "rule", "verdict").columns]).alias("row"),
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    tokens = F.explode(F.array_distinct(F.split("address", TOKEN_BREAK)))
    addresses = rows.select("address").distinct().select("address", tokens.alias("token"))

    held = [r._asdict() | {"tokens": list(r.tokens)} for r in rules]
    table = lookup(df.sparkSession, held, "name string, pattern string, tokens array<string>, verdict string, rank int, listed boolean")
    of_token = table.select("*", F.explode("tokens").alias("token")).drop("tokens")
    frequency = addresses.join(of_token.select("token").distinct(), "token").groupBy("token").count()
    rarest = F.min_by(F.struct("token", "pattern", "verdict", "rank", "listed"), F.struct("count", "token"))
    index = of_token.join(frequency, "token").groupBy("name").agg(rarest.alias("rule")).select("name", "rule.*")

    best = F.min_by(F.struct("name", "verdict", "listed"), F.struct(-F.col("rank"), "name"))
    judged = addresses.join(index, "token").where("address rlike pattern").groupBy("address").agg(best.alias("best"))
    return rows.join(judged, "address", "left").select(
        "row.*",
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL: the listed hosts first, then patterns of useless pages."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, LISTED_RULES + PATTERN_RULES).select("page_id", "host", "path", "rule", "verdict")
