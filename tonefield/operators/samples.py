"""Training samples: labels, the seeded shuffle order, stratified folds and hold-out splits.

The shuffle is a hash, not a physical reorder: ``order_key = md5("<seed>:<id>")``, and sample
order is ``(order_key, id)``. Ranks in that order are computed without a global sort: rows are
ranked inside buckets of the hash prefix (uniform, so balanced, and a hot label is split over
all buckets), and broadcast cumulative bucket counts turn local ranks into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield.operators.vocabulary import presence_features
from tonefield.session import broadcast_if_small

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
# Hex digits of the order key that name a ranking bucket (16**3 = 4096 buckets).
BUCKET_DIGITS = 3


def encode_labels(corpus: DataFrame) -> DataFrame:
    """``category, label``: categories numbered 0.. in code-point order, frequency ignored."""
    cats = corpus.select("category").distinct()
    return cats.select(
        "category", (F.dense_rank().over(Window.orderBy("category")) - 1).cast("int").alias("label")
    )


def class_distribution(corpus: DataFrame) -> DataFrame:
    """``category, label, n_reviews``."""
    counts = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.join(F.broadcast(encode_labels(corpus)), "category").select(
        "category", "label", "n_reviews"
    )


def order_key(id_col: str, seed: int = DEFAULT_SEED) -> F.Column:
    """Lower-case hex MD5 of ``"<seed>:<id>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def build_samples(
    corpus: DataFrame,
    vocabulary: DataFrame,
    tokens: F.Column,
    id_col: str = "review_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``id, label, features, order_key``: one row per corpus document."""
    labels = F.broadcast(encode_labels(corpus))
    docs = corpus.join(labels, "category")
    feats = presence_features(docs, id_col, tokens, vocabulary, keep=["label"])
    return feats.select(
        id_col, F.col("label").cast("int").alias("label"), "features", order_key(id_col, seed).alias("order_key")
    )


def _ranked_in_buckets(df: DataFrame, id_col: str, part: list[str]) -> DataFrame:
    """Add ``bucket`` and ``local_rank`` (1-based, sample order) within ``part + bucket``."""
    bucket = F.substring("order_key", 1, BUCKET_DIGITS)
    w = Window.partitionBy(*part, "bucket").orderBy("order_key", id_col)
    return df.withColumn("bucket", bucket).withColumn("local_rank", F.row_number().over(w))


def _bucket_offsets(df: DataFrame, part: list[str], sums: dict[str, F.Column]) -> DataFrame:
    """Per ``part + bucket``: totals of earlier buckets for each column in ``sums``."""
    per_bucket = df.groupBy(*part, "bucket").agg(*[s.alias(name) for name, s in sums.items()])
    before = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        *part,
        "bucket",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums],
    )


def stratified_folds(
    samples: DataFrame, k: int = DEFAULT_FOLDS, id_col: str = "review_id"
) -> DataFrame:
    """``id, label, fold``: each class cut into k contiguous slices of sample order.

    Fold sizes are ``n // k + 1`` for the first ``n % k`` folds and ``n // k`` after, as
    ``ntile`` would give, but computed from a global rank so no window spans a whole class.
    """
    ranked = _ranked_in_buckets(samples.select(id_col, "label", "order_key"), id_col, ["label"])
    offsets = _bucket_offsets(ranked, ["label"], {"rows": F.count(F.lit(1))})
    sizes = samples.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    rank = F.col("rows_before") + F.col("local_rank")
    q = F.floor(F.col("n") / k)
    r = F.col("n") - q * k
    big = r * (q + 1)
    fold = F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1
    )
    joined = ranked.join(broadcast_if_small(offsets), ["label", "bucket"]).join(
        F.broadcast(sizes), "label"
    )
    return joined.select(id_col, "label", fold.cast("int").alias("fold"))


def holdout_split(folds: DataFrame, id_col: str = "review_id", test_fold: int = 1) -> DataFrame:
    """``id, label, split``: ``test`` for the chosen fold, ``train`` for the others."""
    return folds.select(
        id_col, "label", F.when(F.col("fold") == test_fold, "test").otherwise("train").alias("split")
    )


def ranks_outside_folds(
    samples_with_folds: DataFrame, k: int = DEFAULT_FOLDS, id_col: str = "review_id"
) -> DataFrame:
    """Add ``rank_out`` (array of k ints): the row's 1-based position in sample order among the
    rows not in fold j, for j = 1..k (null at the row's own fold).

    Position among all rows minus position among fold-j rows, both from bucket-local running
    counts plus broadcast bucket offsets.
    """
    df = _ranked_in_buckets(samples_with_folds, id_col, [])
    in_fold = {f"f{j}": F.sum((F.col("fold") == j).cast("long")) for j in range(1, k + 1)}
    offsets = _bucket_offsets(df, [], {"rows": F.count(F.lit(1)), **in_fold})
    w = Window.partitionBy("bucket").orderBy("order_key", id_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = df.select(
        "*", *[F.sum((F.col("fold") == j).cast("long")).over(w).alias(f"run{j}") for j in range(1, k + 1)]
    )
    joined = running.join(broadcast_if_small(offsets), "bucket")
    overall = F.col("rows_before") + F.col("local_rank")
    ranks = [
        F.when(F.col("fold") != j, overall - F.col(f"f{j}_before") - F.col(f"run{j}")).cast("int")
        for j in range(1, k + 1)
    ]
    drop = ["bucket", "local_rank", "rows_before"] + [f"f{j}_before" for j in range(1, k + 1)] + [
        f"run{j}" for j in range(1, k + 1)
    ]
    return joined.withColumn("rank_out", F.array(*ranks)).drop(*drop)
