"""Bounded-memory word statistics: distinct-word estimate and frequent-word summary.

Both are Spark's own mergeable sketches, so memory does not grow with the number of distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(words: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row ``approx_distinct``: HyperLogLog++ estimate of the distinct words."""
    return words.agg(F.approx_count_distinct("word", relative_sd).cast("double").alias("approx_distinct"))


def frequent_words(words: DataFrame, k: int = 80, tracked: int = 10_000) -> DataFrame:
    """``rank, word, est_frequency``: the ``k`` most frequent words by a sketch of ``tracked`` words.

    An estimate is off by at most 3.5 / ``tracked`` of all words, 0.035% with the default.
    """
    found = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("below"), t["item"].alias("word"))))
    return found.select(F.posexplode(ordered).alias("place", "t")).select(
        (F.col("place") + 1).alias("rank"), "t.word", (-F.col("t.below")).alias("est_frequency")
    )
