"""Removal of boilerplate lines that spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.names import free_name
from paylane.session import Staging

#: A sketch of 2**LG_K registers; its relative standard error is about 1.04 / sqrt(2**LG_K).
LG_K = 10
_ERROR = 1.04 / 2 ** (LG_K / 2)
#: Most boilerplate lines whose hashes go to every task; documents then stay where they are.
LISTED = 10_000
#: Two texts agree on an end of their sorted word pairs if its SAMPLE hashes are the same: always for
#: equal texts, for four pairs in five with one word in a hundred changed, hardly ever below a half in common.
SAMPLE = 8
#: Share of agreeing pairs of texts from which a line is copied text. A group of copies that makes up
#: two fifths of the texts reaches it; a passage in front of different articles doesn't.
ALIKE = 0.15


def _trimmed(line: Column) -> Column:
    return F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))


def _ends(text: Column) -> Column:
    """Two samples of a text's word pairs: the lowest and the highest of their hashes."""
    def pairs(words: Column) -> Column:
        return F.sort_array(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))

    def ends(pairs: Column) -> Column:
        return F.array(F.xxhash64(F.slice(pairs, 1, SAMPLE)),
                       F.xxhash64(F.lit("high"), F.slice(pairs, F.greatest(F.size(pairs) - SAMPLE + 1, F.lit(1)), SAMPLE)))

    # As a lambda's argument, the words and the pairs are made once, not for each use.
    return F.transform(F.transform(F.array(F.split(text, " ")), pairs), ends)[0]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document's key and samples, its place, a 128-bit hash and length."""
    line = _trimmed(F.col("line"))
    return (docs.select("id", "version", "site", "ends", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .where(line != "").select("id", "version", "site", "ends", "place", F.xxhash64(line).alias("h1"),
                                      F.xxhash64(F.lit("line"), line).alias("h2"), F.length(line).alias("chars")))


def _copied(found: DataFrame) -> DataFrame:
    """Lines whose texts are mostly copies of one another."""
    texts = found.groupBy("h1", "h2", "id", "version", "site").agg(F.first("ends").alias("ends"))
    alike = texts.select("h1", "h2", F.explode("ends").alias("end")).groupBy("h1", "h2", "end").agg(F.count("*").alias("n"))
    # Each text counts twice, once for each end.
    return alike.groupBy("h1", "h2").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("agree"), (F.sum("n") / 2).alias("texts")).where(
        F.col("agree") >= 2 * ALIKE * F.col("texts") * (F.col("texts") - 1)).select("h1", "h2")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, min_sites: int = 5,
                       id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Remove lines that many distinct sites have around texts of their own from the texts of ``docs``.

    Returns all rows and columns of ``docs`` with the remaining text, and ``n_lines_removed``, which
    replaces a given column of that name. Lines are equal if they are so without outer white space; lines
    without a word stay. A null site is no site, a null text stays null, repeated rows are treated
    alike. A line of any length is spread if at least ``min_sites`` sites have it.

    Each spread line is judged once, over all texts that hold it. If these are mostly copies of one
    another, it is part of a text that spread as a whole: it stays in every copy, edited ones
    included, and near-duplicate removal decides on them. Otherwise it is boilerplate and goes from
    every text, however much of the text it makes up.

    One aggregation merges a HyperLogLog sketch of the sites per line, so a line of any frequency
    sends one small sketch per task. Estimates within three standard errors of the wanted number are
    settled by an exact count of those lines' sites. Texts are compared by two samples of their word
    pairs, whose equal values are counted per line. Up to ``LISTED`` boilerplate lines are then known to
    every task, which filters its texts in place. More are joined with the documents by their places.
    """
    staging = Staging(spark, "line_dedup")
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.col(site_col).cast("string").alias("site"),
                        text.alias("text"), _ends(text).alias("ends"))
    lines = _lines(keyed)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K)))
    spread = staging.table("spread", lines.where("site is not null").groupBy("h1", "h2").agg(sites.alias("sites")).where(
        F.col("sites") >= min_sites * (1 - 3 * _ERROR)).withColumn("sure", F.col("sites") > min_sites * (1 + 3 * _ERROR)))
    found = staging.table("found", lines.join(spread, ["h1", "h2"]).select("id", "version", "site", "ends", "place", "h1", "h2", "sure"))
    exact = found.where("not sure").groupBy("h1", "h2").agg(F.count_distinct("site").alias("sites"))
    common = spread.where("sure").select("h1", "h2").union(exact.where(F.col("sites") >= min_sites).select("h1", "h2"))
    boilerplate = staging.table("boilerplate", common.join(_copied(found), ["h1", "h2"], "left_anti"))

    kept = [c for c in docs.columns if c != "n_lines_removed"]
    listed = boilerplate.limit(LISTED + 1).collect()
    if len(listed) <= LISTED:
        left, removed = _without(text_col, [(r.h1, r.h2) for r in listed])
        joined = docs
    else:
        at, version, places = (free_name(docs.columns, name) for name in ("spread_id", "spread_version", "spread_places"))
        held = staging.table("places", found.join(boilerplate, ["h1", "h2"]).groupBy(
            F.col("id").alias(at), F.col("version").alias(version)).agg(F.collect_set("place").alias(places)))
        joined = docs.join(held, F.col(id_col).eqNullSafe(F.col(at)) & (F.xxhash64(text) == F.col(version)), "left")
        left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
        removed = F.coalesce(F.size(places), F.lit(0))
    staging.drop("spread", "found", "boilerplate")
    return joined.select(*(F.when(removed > 0, left).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in kept),
                         F.coalesce(removed, F.lit(0)).cast("long").alias("n_lines_removed"))


def _without(text_col: str, lines: list[tuple[int, int]]) -> tuple[Column, Column]:
    """A text without the lines of the given hashes, and how many of them it had."""
    text = F.col(text_col)
    if not lines:
        return text, F.lit(0)
    # As SQL text, long lists parse at once, and Spark looks values up in hash sets.
    first, second = (", ".join(f"bigint('{h}')" for h in sorted(set(column))) for column in zip(*lines))
    line = "trim(translate(line, '\\t\\r\\u000B\\u000C', '    '))"
    left = F.expr(f"filter(split(`{text_col}`, '\\n'), line -> NOT (xxhash64({line}) IN ({first}) AND xxhash64('line', {line}) IN ({second})))")
    return F.array_join(left, "\n"), F.size(F.split(text, "\n")) - F.size(left)
