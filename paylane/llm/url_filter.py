"""URL filtering with rules indexed by their rarest literal token."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.names import free_name
from paylane.session import Staging

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, and literals that every URL it fits contains.

    A literal's tokens are its runs of a-z and 0-9 with another character, or the start, on both sides.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that start with ``path``; longer ones win."""
    # The path's last token may go on in the URL, so only what stands before its last separator counts.
    whole = re.match(r"(.*[^a-z0-9])?", path.lower(), re.S)[0]
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", (f"{host}/{whole}",), len(host + path))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for a word anywhere in host or path. It ranks below all site rules."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:[^a-z0-9]|$)", (f"/{word}/",), 0)


SITE_RULES = (site_rule("allow", "org", "/"), site_rule("block", "example.org", "/es/"),
              site_rule("block", "example.org", "/en/1"), site_rule("allow", "com", "/fr/"), site_rule("block", "com", "/de/"))
#: Words of sites that sell adult content, bets, pills, pirated goods or quick money.
WORD_RULES = tuple(word_rule("block", w) for w in """
    adult-video betting bingo camgirls casino cheap-pills cialis crack-download escort-service essay-writing fake-watches free-spins
    gambling get-rich hookup jackpot keygen levitra nude nudes online-pharmacy payday-loan poker porn porno replica-watches roulette
    sex-cam slots sportsbook torrent viagra warez xanax xxx""".split())


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + WORD_RULES,
               default: str = "allow", url_col: str = "url") -> DataFrame:
    """All columns of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``word``.

    The fitting rule of the highest rank decides; of equal ranks, a blocking one, then the first by
    name. ``rule`` names a site rule that decides, ``word`` the word of a word rule that does. A URL that
    no rule fits has neither and gets the ``default`` verdict; so does a null URL or one without
    ``://``, whose host and path are empty. Given columns with these five names are replaced.

    Each distinct address is judged once. A rule is filed under the one of its literal tokens that
    is rarest among all addresses, or under the empty token, which every address fetches, if it has
    none. An address fetches the rules filed under its tokens; only these run as expressions.
    """
    made = ("host", "path", "rule", "verdict", "word")
    best_rule = free_name(pages.columns, "url_best")
    if url_col in made:
        raise ValueError("the URL column needs another name than the result's columns")
    staging = Staging(spark, "url_rules")
    named = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in made),
                         host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    tokens = staging.table("tokens", named.select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_union(_tokens(F.concat("host", "path")), F.array(F.lit("")))).alias("token")))
    listed = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.literals), r.rank) for r in rules],
                                   "rule string, verdict string, pattern string, literals array<string>, rank int")
    literal = listed.select("*", F.explode("literals").alias("literal")).select("*", F.explode(F.array_union(
        _tokens(F.col("literal")), F.array(F.lit("")))).alias("token")).drop("literals", "literal")
    uses = tokens.join(literal.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("uses"))
    # Staged, the index has a known size: Spark broadcasts a short one and shuffles a long one.
    filed = staging.table("filed", literal.join(uses, "token", "left").groupBy("rule", "verdict", "pattern", "rank").agg(
        F.min_by("token", F.struct(F.col("token") == "", F.coalesce("uses", F.lit(0)), "token")).alias("token")))

    fits = tokens.join(filed, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.min(F.struct(
        (-F.col("rank")).alias("order"), (F.col("verdict") != "block").alias("mild"), "rank", "rule", "verdict")).alias(best_rule))
    return named.join(best, ["host", "path"], "left").select(
        *(F.col(f"`{c}`") for c in named.columns), F.when(F.col(best_rule)["rank"] > 0, F.col(best_rule)["rule"]).alias("rule"),
        F.coalesce(F.col(best_rule)["verdict"], F.lit(default)).alias("verdict"),
        F.when(F.col(best_rule)["rank"] == 0, F.col(best_rule)["rule"]).alias("word"))
