"""Word-cloud weights: frequent words and two-word collocations, normalised to the heaviest.

Words are runs of a word character followed by word characters or apostrophes, lower-cased,
with a trailing ``'s`` removed, numbers and stop words dropped. A plural (``-s``, not ``-ss``)
folds into its singular when both occur. Adjacent word pairs (stop words break pairs) whose
Dunning log-likelihood ratio exceeds a threshold become terms of their own, and their counts
are taken from both words. The ``k`` heaviest terms are kept and divided by the largest count.
Everything is counting and joining on word keys; documents are tokenised separately, so no
pair spans two documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield.session import broadcast_if_small, written

WORD = r"[\p{L}\p{N}_][\p{L}\p{N}_']+"
COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 200


def dunning_score(c12: F.Column, c1: F.Column, c2: F.Column, n: F.Column) -> F.Column:
    """Log-likelihood ratio that word 2 follows word 1 more often than chance.

    Twice the sum over the four cells (word 1 or not, word 2 or not) of observed x log(observed / expected).
    """

    def cell(observed: F.Column, row: F.Column, column: F.Column) -> F.Column:
        ratio = F.try_divide(observed * n, row * column)
        return F.when((observed > 0) & (ratio > 0), observed * F.log(ratio)).otherwise(F.lit(0.0))

    return 2 * (cell(c12, c1, c2) + cell(c1 - c12, c1, n - c2) + cell(c2 - c12, n - c1, c2)
                + cell(n - c1 - c2 + c12, n - c1, n - c2))


def term_weights(
    docs: DataFrame, text_col: str, stop_list: DataFrame, k: int = TOP_TERMS, by: tuple[str, ...] = ()
) -> DataFrame:
    """``*by, term, kind, frequency, weight`` for the ``k`` heaviest words and collocations.

    With ``by``, each group of documents has its own counts, collocations and heaviest term.
    """
    raw = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), 0)
    cleaned = F.filter(
        F.transform(raw, lambda w: F.regexp_replace(w, "'s$", "")), lambda w: ~w.rlike(r"^\p{N}+$")
    )
    # A struct equals another with nulls in the same places, so a null group is a group too.
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    tokens = written(docs.select(group.alias("g"), cleaned.alias("tokens")), "word-cloud")
    stops = broadcast_if_small(stop_list.select(F.col("word").alias("w")).distinct())

    words = tokens.select("g", F.explode("tokens").alias("w")).groupBy("g", "w").agg(F.count(F.lit(1)).alias("c"))
    counts = words.join(stops, "w", "left_anti")
    # Plural folding: a word ending in s (not ss) whose singular also occurs counts as the singular.
    singular = counts.select("g", F.col("w").alias("s"))
    plurals = counts.where(F.col("w").rlike("[^s]s$")).select("g", "w", F.expr("left(w, length(w) - 1)").alias("s"))
    named = counts.join(plurals.join(singular, ["g", "s"]), ["g", "w"], "left").select(
        "g", "w", "c", F.coalesce("s", "w").alias("name")
    )
    folded = named.groupBy("g", "name").agg(F.sum("c").alias("c"))

    follows = F.arrays_zip(
        F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))).alias("w1"),
        F.slice("tokens", 2, F.size("tokens")).alias("w2"),
    )
    # Pairs are counted before any join, so a frequent pair is one row.
    pairs = tokens.select("g", F.explode(follows).alias("p")).groupBy("g", "p.w1", "p.w2").agg(F.count(F.lit(1)).alias("n"))
    for i in "12":
        pairs = pairs.join(named.select("g", F.col("w").alias(f"w{i}"), F.col("name").alias(f"name{i}")), ["g", f"w{i}"])
    bigrams = pairs.groupBy("g", "name1", "name2").agg(F.sum("n").alias("c12"))
    for i in "12":
        bigrams = bigrams.join(folded.select("g", F.col("name").alias(f"name{i}"), F.col("c").alias(f"c{i}")), ["g", f"name{i}"])
    # Token totals count stop words too.
    totals = tokens.groupBy("g").agg(F.sum(F.size("tokens")).cast("double").alias("total"))
    score = dunning_score(F.col("c12"), F.col("c1"), F.col("c2"), F.col("total"))
    found = bigrams.join(totals, "g").where(score > COLLOCATION_THRESHOLD).select("g", "name1", "name2", "c12")

    taken = found.select("g", F.explode(F.array("name1", "name2")).alias("name"), "c12")
    taken = taken.groupBy("g", "name").agg(F.sum("c12").alias("taken"))
    single = folded.join(taken, ["g", "name"], "left").select(
        "g", F.col("name").alias("term"), F.lit("word").alias("kind"), (F.col("c") - F.coalesce("taken", F.lit(0))).alias("frequency")
    )
    double = found.select(
        "g", F.concat_ws(" ", "name1", "name2").alias("term"), F.lit("bigram").alias("kind"), F.col("c12").alias("frequency")
    )
    heaviest_first = Window.partitionBy("g").orderBy(F.desc("frequency"), "term")
    ranked = single.unionByName(double).where("frequency > 0").withColumn("place", F.row_number().over(heaviest_first))
    top = ranked.where(F.col("place") <= k)
    weight = F.col("frequency") / F.max("frequency").over(Window.partitionBy("g"))
    return top.select(*[F.col("g")[c].alias(c) for c in by], "term", "kind", "frequency", weight.alias("weight"))
