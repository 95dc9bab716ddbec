"""Feature vocabularies and word-presence encoding.

A vocabulary is a table ``idx, term[, frequency]`` of at most ``size`` rows, so it is small by
construction and safe to broadcast. Encoding joins each document's distinct tokens to it with a
broadcast hash join (a constant-time lookup per token in the JVM) and gathers the matching
``idx`` values back per document, sorted: the sparse presence vector as ``array<int>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield.functions.text import corpus_tokens, vocabulary_terms
from tonefield.session import broadcast_if_small

DEFAULT_SIZE = 3000


def term_counts(corpus: DataFrame, text_col: str = "body") -> DataFrame:
    """``term, frequency`` of every term; the count is one shuffle with map-side combining."""
    terms = corpus.select(F.explode(vocabulary_terms(text_col)).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))


def vocabulary_top(
    corpus: DataFrame, size: int = DEFAULT_SIZE, text_col: str = "body", stop_list: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """``idx, term, frequency``: the ``size`` terms with most occurrences, indexed alphabetically.

    Terms are lower-cased runs of two or more word characters. Stop words are kept unless ``stop_list`` (a
    column ``word``) is given; later terms then move up. Ties at the
    cut-off go to the smaller term (code-point order, which is Spark's binary string order).
    The cut is a bounded top-k. Give ``counts``, the corpus's ``term_counts``, to choose several vocabularies from
    one count.
    """
    counts = counts or term_counts(corpus, text_col)
    if stop_list is not None:
        counts = counts.join(broadcast_if_small(stop_list.withColumnRenamed("word", "term")), "term", "left_anti")
    top = counts.orderBy(F.desc("frequency"), F.asc("term")).limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"),
        "term",
        "frequency",
    )


def vocabulary_first_seen(
    corpus: DataFrame, stop_list: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """``idx, term``: the first ``size`` distinct non-stop training tokens in corpus order.

    Corpus order is path, then token position; punctuation runs are tokens too. Each token's
    first occurrence is a ``min`` aggregate (partially combined per partition), then a bounded
    top-k picks the earliest ``size``.
    """
    tokens = corpus.select(
        "path", "review_id", F.posexplode(corpus_tokens("body")).alias("pos", "term")
    )
    kept = tokens.join(broadcast_if_small(stop_list.withColumnRenamed("word", "term")), "term", "left_anti")
    first = kept.groupBy("term").agg(F.min(F.struct("path", "review_id", "pos")).alias("first"))
    top = first.orderBy("first").limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy("first")) - 1).cast("int").alias("idx"), "term"
    )


def presence_features(
    docs: DataFrame, key: str, tokens: Column, vocabulary: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """``key, *keep, features``: ascending vocabulary indices present among ``tokens``.

    Repeats count once and unknown tokens are ignored; a document without known tokens gets an
    empty array, never null. One shuffle groups the matches back by document; the vocabulary
    side is broadcast (it has at most its configured size). Unknown tokens are dropped before they are
    grouped, but for the first of each document, which keeps documents without known tokens.
    """
    keep = keep or []
    exploded = docs.select(key, *keep, F.posexplode_outer(F.array_distinct(tokens)).alias("pos", "term"))
    vocab = F.broadcast(vocabulary.select("term", "idx"))
    first = F.coalesce("pos", F.lit(0)) == 0
    matched = exploded.join(vocab, "term", "left").where(F.col("idx").isNotNull() | first)
    return matched.groupBy(key, *keep).agg(
        F.array_sort(F.collect_set("idx")).alias("features")
    )


def active_features(features: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """``key, idx, term`` for every present term of every document."""
    exploded = features.select(key, F.explode("features").alias("idx"))
    return exploded.join(F.broadcast(vocabulary.select("idx", "term")), "idx").select(key, "idx", "term")
