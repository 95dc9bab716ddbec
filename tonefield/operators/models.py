"""Fitted classifiers as additive scorers over word-presence features.

Every supported member scores a feature set F (sparse 0/1 vector over V terms) per class c as
``bias[c] + sum(weights[c, j] for j in F)`` and predicts the class with the highest score, the
lowest label on ties:

* multinomial Naive Bayes: bias = log prior, weights = log theta;
* Bernoulli Naive Bayes: bias = log prior + sum_j log(1 - p), weights = log p - log(1 - p);
* linear models: class 0 scores 0, class 1 scores ``b + w . x``.

Scoring is a pure column expression (the weights are a literal array indexed by term), so it
needs no join and no shuffle and runs the same on batch and streaming DataFrames. The fitted
parameters are C x V numbers, bounded by the vocabulary size.
"""

from __future__ import annotations


from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _double_array_literal(values: np.ndarray) -> Column:
    """One array literal (constant-folded, referenced once by generated code)."""
    values = np.ascontiguousarray(values, dtype=np.float64)
    if not np.all(np.isfinite(values)):
        raise ValueError("model weights must be finite")
    return F.lit(values)


def _weight_sum(features: Column, weights: np.ndarray) -> Column:
    w = _double_array_literal(weights)
    return F.aggregate(features, F.lit(0.0), lambda acc, j: acc + F.get(w, j))


@dataclass
class AdditiveScorer:
    """Per-class bias and weight rows; ``labels`` ascending."""

    labels: list[int]
    bias: np.ndarray
    weights: np.ndarray
    kind: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def n_terms(self) -> int:
        return int(self.weights.shape[1])

    def class_scores(self, features: Column | str) -> list[Column]:
        feats = F.col(features) if isinstance(features, str) else features
        return [F.lit(float(self.bias[c])) + _weight_sum(feats, self.weights[c]) for c in range(len(self.labels))]

    def margin(self, features: Column | str) -> Column:
        """Binary models: score of the second label minus score of the first."""
        feats = F.col(features) if isinstance(features, str) else features
        return F.lit(float(self.bias[1] - self.bias[0])) + _weight_sum(feats, self.weights[1] - self.weights[0])

    def predict(self, features: Column | str) -> Column:
        """The label with the highest score; the lowest label wins ties."""
        if len(self.labels) == 1:
            return F.lit(self.labels[0])
        if len(self.labels) == 2:
            return F.when(self.margin(features) > 0, F.lit(self.labels[1])).otherwise(F.lit(self.labels[0])).cast("int")
        scores = self.class_scores(features)
        best = F.lit(self.labels[0])
        best_score = scores[0]
        for label, s in zip(self.labels[1:], scores[1:]):
            best = F.when(s > best_score, F.lit(label)).otherwise(best)
            best_score = F.greatest(best_score, s)
        return best.cast("int")

    def predict_numpy(self, feature_lists: list[np.ndarray]) -> np.ndarray:
        """Same rule on the driver or inside a task, for small checks and batched evaluation."""
        scores = np.array(
            [[self.bias[c] + self.weights[c, f].sum() for c in range(len(self.labels))] for f in feature_lists]
        )
        return np.asarray(self.labels)[np.argmax(scores, axis=1)]


@dataclass
class ClassTermCounts:
    """Document counts per class (``n``) and per class and term (``counts``, C x V)."""

    labels: list[int]
    n: np.ndarray
    counts: np.ndarray


def class_term_counts(train: DataFrame, n_terms: int, group_cols: list[str] | None = None) -> dict:
    """One distributed pass: rows per label and rows per (label, term), optionally per group.

    Both aggregates are combined map-side, so the driver receives at most groups x C x V
    numbers, whatever the number of training rows (a hot label costs nothing extra).
    Returns ``{group_tuple: ClassTermCounts}``.
    """
    group_cols = group_cols or []
    per_term = (
        train.select(*group_cols, "label", F.explode("features").alias("idx"))
        .groupBy(*group_cols, "label", "idx")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    per_label = train.groupBy(*group_cols, "label").agg(F.count(F.lit(1)).alias("n")).collect()
    result: dict = {}
    labels_by_group: dict = {}
    for r in per_label:
        g = tuple(r[c] for c in group_cols)
        labels_by_group.setdefault(g, {})[int(r["label"])] = int(r["n"])
    for g, lab in labels_by_group.items():
        labels = sorted(lab)
        result[g] = ClassTermCounts(labels, np.array([lab[l] for l in labels], dtype=float), np.zeros((len(labels), n_terms)))
    for r in per_term:
        g = tuple(r[c] for c in group_cols)
        cnt = result[g]
        cnt.counts[cnt.labels.index(int(r["label"])), int(r["idx"])] = r["n"]
    return result


def fit_multinomial_nb(c: ClassTermCounts, smoothing: float = 1.0) -> AdditiveScorer:
    """theta = (N[c,j] + a) / (sum_j N[c,j] + a V); prior n_c / n."""
    v = c.counts.shape[1]
    log_prior = np.log(c.n / c.n.sum())
    log_theta = np.log(c.counts + smoothing) - np.log(c.counts.sum(axis=1, keepdims=True) + smoothing * v)
    return AdditiveScorer(list(c.labels), log_prior, log_theta, "multinomial_nb", {"log_prior": log_prior})


def fit_bernoulli_nb(c: ClassTermCounts, smoothing: float = 1.0) -> AdditiveScorer:
    """p = (N[c,j] + a) / (n_c + 2a); absent terms add log(1 - p)."""
    log_prior = np.log(c.n / c.n.sum())
    p = (c.counts + smoothing) / (c.n[:, None] + 2 * smoothing)
    log_p, log_not_p = np.log(p), np.log1p(-p)
    bias = log_prior + log_not_p.sum(axis=1)
    return AdditiveScorer(
        list(c.labels), bias, log_p - log_not_p, "bernoulli_nb",
        {"log_prior": log_prior, "log_p": log_p, "log_not_p": log_not_p},
    )


def linear_scorer(w: np.ndarray, b: float, kind: str) -> AdditiveScorer:
    """Binary linear model: predict 1 when ``w . x + b > 0``."""
    v = len(w)
    return AdditiveScorer([0, 1], np.array([0.0, b]), np.vstack([np.zeros(v), w]), kind, {"w": w, "b": b})


def nb_table(spark: SparkSession, model: AdditiveScorer, vocabulary: DataFrame) -> DataFrame:
    """Long-form parameters of a Naive Bayes model joined to the vocabulary terms."""
    rows = []
    for ci, label in enumerate(model.labels):
        frame = {"label": label, "idx": np.arange(model.n_terms, dtype="int32"), "log_prior": model.extra["log_prior"][ci]}
        if model.kind == "multinomial_nb":
            frame["log_theta"] = model.weights[ci]
        else:
            frame["log_p"] = model.extra["log_p"][ci]
            frame["log_not_p"] = model.extra["log_not_p"][ci]
        rows.append(pd.DataFrame(frame))
    pdf = pd.concat(rows, ignore_index=True)
    pdf["label"] = pdf["label"].astype("int32")
    params = spark.createDataFrame(pdf)
    cols = [F.col("label").cast("int"), F.col("idx").cast("int"), "term", "log_prior"] + (
        ["log_theta"] if model.kind == "multinomial_nb" else ["log_p", "log_not_p"]
    )
    return params.join(F.broadcast(vocabulary.select("idx", "term")), "idx").select(*cols)


def linear_table(spark: SparkSession, model: AdditiveScorer, vocabulary: DataFrame) -> DataFrame:
    """``idx, term, weight`` per term plus ``idx = -1`` for the intercept."""
    w, b = model.extra["w"], model.extra["b"]
    pdf = pd.DataFrame({"idx": np.arange(len(w), dtype="int32"), "weight": w})
    pdf = pd.concat([pdf, pd.DataFrame({"idx": np.array([-1], dtype="int32"), "weight": [float(b)]})])
    params = spark.createDataFrame(pdf)
    return params.join(F.broadcast(vocabulary.select("idx", "term")), "idx", "left").select(
        F.col("idx").cast("int"), "term", "weight"
    )


