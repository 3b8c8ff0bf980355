"""Mixing documents to target token weights by raking and calibrated sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylane.llm.names import free_name
from paylane.session import Staging

#: The most that one source, language or topic keeps of all tokens. A larger share is cut down to
#: it before all shares are scaled to 1, so dominant values are thinned and rare ones stay whole.
MOST = {"source": 0.25, "lang": 0.7, "topic": 0.9}
#: Cells with the largest weights, holding up to this share of the tokens, may stay below their target.
SPARE = 0.01
#: A text's topic is the first of these with one of its words in the text, or ``general``.
TOPICS = {"licence": ("license", "copyright"), "accounts": ("password", "token")}


def topic_of(text: Column) -> Column:
    low = F.lower(text)
    topic = F.lit("general")
    for name, words in reversed(TOPICS.items()):
        has = F.contains(low, F.lit(words[0]))
        for word in words[1:]:
            has |= F.contains(low, F.lit(word))
        topic = F.when(has, name).otherwise(topic)
    return topic


def capped_shares(cells: DataFrame, most: dict[str, float]) -> DataFrame:
    """Target shares of the tokens: ``dimension``, ``value``, ``share``, with dominant values cut."""
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.lit(m).alias("most"))
                                 for d, m in most.items()))).alias("v")
    shares = cells.select(values, "tokens").groupBy("v").agg(F.sum("tokens").alias("tokens")).select("v.*", "tokens")
    sums = shares.groupBy("dimension").agg(F.sum("tokens").alias("total"))
    cut = shares.join(sums, "dimension").select("dimension", "value", F.least(F.col("tokens") / F.col("total"), "most").alias("share"))
    return cut.join(cut.groupBy("dimension").agg(F.sum("share").alias("all")), "dimension").select(
        "dimension", "value", (F.col("share") / F.col("all")).alias("share"))


def rake(staging: Staging, cells: DataFrame, targets: DataFrame, dimensions: tuple[str, ...],
         tolerance: float = 1e-4, most_rounds: int = 50) -> DataFrame:
    """Weight cells so that the weighted tokens of every dimension have the target shares.

    ``cells`` has one row per combination of values, with its ``tokens``; ``targets`` is as made by
    ``capped_shares``. Adds ``factor``. Each round scales to one dimension after the other. Rounds
    end when every share is within ``tolerance`` of its target, or when they come hardly closer, as
    where empty cells make the targets contradict each other. A null is a value like any other, and values
    without a target or without tokens keep their weight.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    current = staging.table("cells_0", cells.withColumn("factor", F.lit(1.0)))
    before = float("inf")
    weight = F.sum(F.col("factor") * F.col("tokens")).alias("weight")
    for step in range(1, most_rounds + 1):
        scaled = current
        for dimension in dimensions:
            wanted = targets.where(F.col("dimension") == dimension).select("value", "share")
            sums = scaled.groupBy(F.col(dimension).alias("has")).agg(weight).where("weight > 0")
            scales = sums.join(wanted, F.col("has").eqNullSafe(F.col("value"))).select(
                "has", (F.col("share") * total / F.col("weight")).alias("scale"))
            scaled = scaled.join(scales, F.col(dimension).eqNullSafe(F.col("has")), "left").withColumn(
                "factor", F.col("factor") * F.coalesce("scale", F.lit(1.0))).drop("has", "scale")
        current = staging.table(f"cells_{step}", scaled)
        staging.drop(f"cells_{step - 1}")
        values = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.col(d).alias("v")) for d in dimensions))).alias("has")
        sums = current.select(values, "factor", "tokens").groupBy("has").agg(weight)
        off = sums.join(targets, (F.col("has.d") == F.col("dimension")) & F.col("has.v").eqNullSafe(F.col("value"))).agg(
            F.max(F.abs(F.col("weight") - F.col("share") * total))).first()[0] or 0.0
        if off <= tolerance * total or off > 0.9 * before:
            break
        before = off
    return current


def mix_documents(spark: SparkSession, docs: DataFrame, most: dict[str, float] = MOST, targets: DataFrame | None = None,
                  seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it goes into a mixture with the target token shares.

    Returns all rows and columns of ``docs`` with ``topic``, ``tokens`` (words), ``probability`` and
    ``chosen``; given columns with these names are replaced. Tokens are summed per source, language
    and topic; raking weights these cells to the targets; a document's probability is its cell's
    weight over the largest one, so that the expected mixture has the raked shares. Documents can't be
    chosen more than once, so a few texts of a rare value could thin out all others: the largest weight
    is therefore taken without the cells of largest weight that hold ``SPARE`` of the tokens. These are
    kept whole and may fall short of their share. The draw
    hashes the seed, id and text, so repeated rows share their fate and a repeated task gives the
    same result. Nulls in source or language are a value of their own; a null text has no tokens.
    ``targets`` overrides the default of cutting each dimension's dominant values to ``most``.
    """
    staging = Staging(spark, "mixing")
    made = ("topic", "tokens", "probability", "chosen")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in made), topic_of(text).alias("topic"),
                         F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    cells = staging.table("sums", marked.groupBy(*(F.col(d).cast("string").alias(d) for d in most)).agg(
        F.sum("tokens").alias("tokens")))
    targets = staging.table("targets", capped_shares(cells, most) if targets is None else targets)
    weighted = rake(staging, cells, targets, tuple(most))
    top = weighted.where("tokens > 0").agg(F.percentile("factor", F.lit(1 - SPARE), F.col("tokens"))).first()[0] or 1.0
    # One row per cell; staged, its size is known and Spark broadcasts it if it is small.
    cell = {d: free_name(docs.columns, f"cell_{d}") for d in most}
    chances = staging.table("chances", weighted.select(
        *(F.col(d).alias(cell[d]) for d in most), F.least(F.col("factor") / top, F.lit(1.0)).alias("probability")))
    same = F.lit(True)
    for d in most:
        same &= F.col(d).cast("string").eqNullSafe(F.col(cell[d]))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(2**52)) / 2.0**52
    return marked.join(chances, same).withColumn("chosen", draw < F.col("probability")).select(
        *(F.col(f"`{c}`") for c in marked.columns), "probability", "chosen")
