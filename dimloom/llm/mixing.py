"""A training mixture that draws sources by a temperature and a token budget."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.llm.tables import stored

#: Blocks that the documents of a source are dealt into; an order of blocks is drawn for each epoch.
BLOCKS = 1024
#: Share of the largest possible entropy that the weights should reach.
EVENNESS = 0.95
#: How often a source may be repeated to reach it.
REPEATS = 4.0
#: Halvings of the exponent's interval that one pass over the sources settles, and passes.
HALVINGS, PASSES = 4, 6


def _bisect(low: float, high: float, values: Callable[[list[float]], list[bool]]) -> float:
    """The largest exponent that passes, if smaller ones do; several halvings are asked at once."""
    for _ in range(PASSES):
        width = (high - low) / (1 << HALVINGS)
        points = [low + width * i for i in range(1, 1 << HALVINGS)]
        passed = sum(values(points))
        low, high = low + width * passed, low + width * (passed + 1)
    return low


def exponent(sources: DataFrame, budget: float, evenness: float = EVENNESS, repeats: float = REPEATS) -> float:
    """The exponent of the shares (1 keeps them, 0 makes them equal).

    It is the largest one whose weights reach ``evenness``, but no smaller
    than the one at which the most repeated source is read ``repeats`` times.
    """
    total = sources.agg(F.sum("tokens"), F.count("*"), F.min("tokens")).first()
    if not total[1] or total[1] == 1:
        return 1.0
    share = F.col("tokens") / F.lit(float(total[0]))
    target, least = evenness * math.log(total[1]), total[2] / total[0]

    def sums(points: list[float]) -> list[tuple[float, float]]:
        row = sources.agg(*[F.sum(x) for p in points
                            for x in (F.pow(share, F.lit(p)), F.pow(share, F.lit(p)) * F.log(share))]).first()
        return list(zip(row[::2], row[1::2], strict=True))

    def even(points: list[float]) -> list[bool]:
        return [math.log(z) - p * s / z >= target for p, (z, s) in zip(points, sums(points), strict=True)]

    def repeated(points: list[float]) -> list[bool]:
        return [budget / total[0] * least ** (p - 1) / z > repeats for p, (z, _) in
                zip(points, sums(points), strict=True)]

    return max(_bisect(0.0, 1.0, even), _bisect(0.0, 1.0, repeated))


def mixture(documents: DataFrame, budget: float | None = None, evenness: float = EVENNESS,
            repeats: float = REPEATS, keep: list[str] | None = None) -> DataFrame:
    """Draw documents until the mixture holds ``budget`` words (by default as many as there are).

    Returns one row per drawn document: ``doc_id``, ``source``, ``tokens``,
    ``epoch`` (from 0) and ``progress`` (0 to 1). Ordered by ``progress`` every
    part of the mixture holds the sources by their weights. A source's blocks
    come in a new order in each epoch; in the last one the draw stops within a
    block where the source's budget ends. Documents without words are never
    drawn; a null source counts as one source. Other columns of ``documents``
    come along if ``keep`` names them. A budget of more than ``repeats`` times
    all words repeats every source more often than that.
    """
    own = [c for c in keep or [] if c not in ("doc_id", "source", "tokens", "epoch", "progress")]
    words = documents.select(
        "doc_id", "source", F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("tokens"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("_block"),
        *([F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row")] if own else []))
    words = stored(words.where("tokens > 0"))
    blocks = stored(words.groupBy("_key", "_block").agg(F.sum("tokens").alias("tokens")))
    sources = stored(blocks.groupBy("_key").agg(F.sum("tokens").alias("tokens")))
    total = float(sources.agg(F.sum("tokens")).first()[0] or 0)
    budget = total if budget is None else float(budget)
    power = exponent(sources, budget, evenness, repeats)
    weight = F.pow(F.col("tokens") / F.lit(total or 1.0), F.lit(power))
    scale = sources.agg(F.sum(weight)).first()[0] or 1.0
    plan = sources.select("_key", F.col("tokens").alias("_all"), (weight / scale * budget).alias("_goal"))

    order = Window.partitionBy("_key", "epoch").orderBy(F.xxhash64("_key", "_block", "epoch"), "_block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    drawn = (blocks.join(plan, "_key")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("_goal") / F.col("_all")).cast("int"))))
             .withColumn("_before", F.coalesce(before, F.lit(0)) + F.col("epoch") * F.col("_all"))
             .where("_before < _goal")
             .select("_key", "_block", "epoch", "_goal", "_before", (F.col("_before") + F.col("tokens")).alias("_end")))
    rows = words.join(drawn, ["_key", "_block"])
    inside = Window.partitionBy("_key", "_block", "epoch").orderBy(F.xxhash64("doc_id", "epoch"), "doc_id")
    cut = (rows.where("_end > _goal")
           .withColumn("_sum", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
           .where("_before + _sum < _goal").drop("_sum"))
    return rows.where("_end <= _goal").union(cut).select(
        "doc_id", "source", *[F.col(f"_row.`{c}`").alias(c) for c in own], "tokens", "epoch", (F.col("_before") / F.col("_goal")).alias("progress"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents of a corpus folder."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet"))


def mix_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The mixture of the documents that a pipeline has kept, with their texts and all other columns."""
    return mixture(documents, keep=documents.columns)
