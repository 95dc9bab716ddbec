"""Mixing text sources to target weights by weighted fair queueing.

Every document of a source, in a seeded shuffled order, gets a virtual finish time: the tokens its
source has sent up to and including it, divided by the source's target. Sending documents in the
order of their finish times keeps all sources in step with their targets, so the mix is the first
part of that order, cut where the token budget is spent. A source whose target exceeds its size is
sent again, up to ``epochs`` times.

Defined results: a null source is a source of its own; a document without words has size 0 and is
never taken; rows that are equal in every column count separately; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.session import written
from tonefield.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's documents are dealt into this many parts, so no window holds a whole source.
PARTS = 1024
#: Steps in which the cut is narrowed down, and intervals of each step.
CUT_STEPS, CUT_INTERVALS = 5, 1024


def word_count(text: Column) -> Column:
    """Words of a text, divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source name in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def capped_targets(sources: DataFrame, budget: Column, epochs: int) -> DataFrame:
    """Adds ``target``: the budget shared by ``weight``, but at most ``epochs`` times ``source_size``.

    What capped sources leave over goes to the others by weight until none is above its cap. That
    fixed point gives every uncapped source the same budget per weight, the largest rate reached
    when sources are capped one after the other from the lowest cap per weight upwards.
    """
    cap = F.col("source_size") * epochs
    earlier = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    spent = F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    gone = F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rates = sources.withColumn("rate", (budget - spent) / (F.sum("weight").over(everywhere) - gone))
    return rates.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * F.max("rate").over(everywhere))
    ).drop("rate")


def finish_cut(copies: DataFrame, budget: float) -> float:
    """The latest finish time up to which the sizes of ``copies`` add up to ``budget`` at most.

    Sums by interval are narrowed down step by step; each step brings one row to the driver.
    """
    low, width, left = 0.0, 2.0, budget
    for _ in range(CUT_STEPS):
        step = width / CUT_INTERVALS
        # An interval holds finish times above its start, up to and including its end.
        place = F.ceil((F.col("finish") - low) / step)
        by_place = (
            copies.filter((F.col("finish") > low) & (F.col("finish") <= low + width))
            .groupBy(place.alias("place")).agg(F.sum("size").alias("size"))
            .withColumn("total", F.sum("size").over(Window.orderBy("place")))
        )
        over = by_place.filter(F.col("total") > left).orderBy("place").limit(1).collect()
        if not over:
            return low + width
        low, width, left = low + (over[0]["place"] - 1) * step, step, left - (over[0]["total"] - over[0]["size"])
    return low


def fair_mix(docs: DataFrame, weigh=repeating_weights, epochs: int = 3, seed: int = 42) -> DataFrame:
    """The mix of ``docs`` (doc_id, source, size), as many tokens as ``docs`` has in all.

    ``weigh`` adds a ``weight`` above 0 to a table of (source, source_size), one row per source.
    Returns every document with ``source_size``, ``target`` (its source's), ``taken`` (tokens the mix
    takes from it, repeats counted) and ``finish`` (virtual time of its first copy), in mix order.
    """
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    docs = written(docs.select("doc_id", "source", "size", order.alias("place")), "mixing")
    part = F.pmod("place", F.lit(PARTS)).alias("part")
    parts = docs.groupBy("source", part).agg(F.sum("size").alias("part_size"))
    whole = Window.partitionBy("source")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(Window.partitionBy())
    targets = capped_targets(weigh(sources), total, epochs).select(
        F.col("source").alias("of"), "source_size", "target")
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("part").alias("in"), "before", "source_size", "target")
    sent = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = docs.withColumn("part", part).withColumn("sent", F.sum("size").over(sent)).join(
        parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    queued = written(queued.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("sent")).alias("sent")), "mixing")

    def finish(epoch: Column) -> Column:
        return F.try_divide(F.col("sent") + epoch * F.col("source_size"), F.col("target"))

    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    copies = queued.filter("size > 0").select("*", epoch.alias("epoch")).select("size", finish(F.col("epoch")).alias("finish"))
    budget = queued.agg(F.sum("size")).collect()[0][0] or 0
    cut = finish_cut(copies, budget)
    times = sum((F.coalesce(finish(F.lit(e)) <= cut, F.lit(False)).cast("long") for e in range(epochs)), F.lit(0))
    return queued.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
        finish(F.lit(0)).alias("finish"),
    ).orderBy("finish", "doc_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents")
    return fair_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, one row for each time that it takes them.

    Rows that share ``doc_id``, source and size are taken as often as the most taken of them.
    """
    size = word_count(F.col("text"))
    plan = fair_mix(docs.select("doc_id", "source", size.alias("size"))).filter("taken > 0")
    times = plan.groupBy("doc_id", "source", "size").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    times = times.select(*(F.col(c).alias(f"__{c}") for c in times.columns))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").eqNullSafe(F.col("__source"))
    return docs.join(times, same & (size == F.col("__size"))).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), "__times")).alias("__copy")).drop("__copy")
