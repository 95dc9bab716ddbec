"""Voting ensembles of word-presence classifiers.

A spec is a table ``spec_name, member_pos, member_name, estimator, description``. It is checked
before any job runs: at least one member, an odd number of them, distinct names and supported
estimators only. Fitting makes one counting pass for all Naive Bayes members and one batched
solve for all linear members, over the same persisted training table. The fitted ensemble is
saved with its vocabulary and training parameters. Built-in members score by column expressions only.

Any MLlib classifier can vote beside them: give its ``Member`` the unfitted ``classifier``. It is fitted on
sparse 0/1 vectors of the same features and saved with the ensemble as a ``PipelineModel``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.operators import linear
from tonefield.operators.linear_sums import vector_stages
from tonefield.operators.models import (
    AdditiveScorer,
    class_term_counts,
    fit_bernoulli_nb,
    fit_multinomial_nb,
    linear_scorer,
)

NAIVE_BAYES = {"multinomial_nb": fit_multinomial_nb, "bernoulli_nb": fit_bernoulli_nb}
LINEAR = {"logistic_regression": "logistic", "sgd_hinge": "hinge", "linear_svc": "squared_hinge"}
SUPPORTED = tuple(NAIVE_BAYES) + tuple(LINEAR)


def spec_check(members: DataFrame) -> DataFrame:
    """``spec_name, n_members, valid, reason`` for every spec, in one aggregation."""
    named = F.col("member_name").isNotNull()
    unsupported = named & ~F.coalesce(F.col("estimator").isin(*SUPPORTED), F.lit(False))
    agg = members.groupBy("spec_name").agg(
        F.count("member_name").cast("int").alias("n_members"),
        F.count_distinct("member_name").alias("n_names"),
        F.max(unsupported.cast("int")).alias("bad"),
    )
    reason = (
        F.when(F.col("n_members") == 0, "no_members")
        .when(F.col("bad") == 1, "unsupported_estimator")
        .when(F.col("n_names") < F.col("n_members"), "duplicate_member")
        .when(F.col("n_members") % 2 == 0, "even_members")
    )
    return agg.select("spec_name", "n_members", reason.isNull().alias("valid"), reason.alias("reason"))


@dataclass
class Member:
    pos: int
    name: str
    estimator: str
    description: str | None
    scorer: AdditiveScorer | None = None
    classifier: Estimator | None = None  # an MLlib classifier in place of a built-in estimator
    pipeline: PipelineModel | None = None  # its fit


def load_spec(members: DataFrame, spec_name: str) -> list[Member]:
    """The members of one spec in position order; ``ValueError`` if the spec is invalid."""
    check = spec_check(members.where(F.col("spec_name") == spec_name)).collect()
    if not check:
        raise ValueError(f"ensemble spec {spec_name!r} has no members")
    if not check[0]["valid"]:
        raise ValueError(f"ensemble spec {spec_name!r} is invalid: {check[0]['reason']}")
    rows = (
        members.where((F.col("spec_name") == spec_name) & F.col("member_name").isNotNull())
        .orderBy("member_pos")
        .collect()
    )
    return [Member(int(r["member_pos"]), r["member_name"], r["estimator"], r["description"]) for r in rows]


def validate_members(members: list[Member]) -> None:
    names = [m.name for m in members]
    if not members:
        raise ValueError("an ensemble needs at least one member")
    if any(m.classifier is None and m.estimator not in SUPPORTED for m in members):
        raise ValueError("unsupported estimator in ensemble")
    if len(set(names)) != len(names):
        raise ValueError("duplicate member name in ensemble")
    if len(members) % 2 == 0:
        raise ValueError("an ensemble needs an odd number of members for a majority vote")


def fit_classifier(member: Member, train: DataFrame, n_terms: int) -> PipelineModel:
    """The member's MLlib classifier, fitted with the stages that encode its features.

    It writes its label to the column ``_vote_<position>``.
    """
    vector = f"_vector_{member.pos}"
    classifier = member.classifier.copy({
        member.classifier.getParam("featuresCol"): vector,
        member.classifier.getParam("labelCol"): "label",
        member.classifier.getParam("predictionCol"): f"_vote_{member.pos}",
    })
    return Pipeline(stages=[*vector_stages(n_terms, vector), classifier]).fit(train.select("label", "features"))


def fit_members(
    members: list[Member], train: DataFrame, n_terms: int, solver_options: dict | None = None
) -> list[Member]:
    """Fit every member on the same training rows (``label, features``); earlier fits are replaced."""
    validate_members(members)
    fitted = [Member(m.pos, m.name, m.estimator, m.description) for m in members if m.classifier is None]
    chosen = [
        Member(m.pos, m.name, type(m.classifier).__name__, m.description, None, m.classifier, fit_classifier(m, train, n_terms))
        for m in members if m.classifier is not None
    ]
    if any(m.estimator in NAIVE_BAYES for m in fitted):
        counts = class_term_counts(train, n_terms)[()]
        for m in fitted:
            if m.estimator in NAIVE_BAYES:
                m.scorer = NAIVE_BAYES[m.estimator](counts)
    lin = [m for m in fitted if m.estimator in LINEAR]
    if lin:
        losses = sorted({LINEAR[m.estimator] for m in lin})
        problems = [linear.Problem(loss) for loss in losses]
        solved = linear.fit_batched(train, n_terms, problems, **(solver_options or {}))
        by_loss = {loss: solved[i] for i, loss in enumerate(losses)}
        for m in lin:
            w, b = by_loss[LINEAR[m.estimator]]
            m.scorer = linear_scorer(w, b, m.estimator)
    return sorted(fitted + chosen, key=lambda m: m.pos)


@dataclass
class Ensemble:
    """Fitted members plus the vocabulary they were trained on and the training parameters."""

    members: list[Member]
    vocabulary: DataFrame
    params: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [m.name for m in self.members]

    def member(self, name: str) -> Member:
        for m in self.members:
            if m.name == name:
                return m
        raise KeyError(f"no ensemble member named {name!r}")

    def with_votes(self, df: DataFrame) -> DataFrame:
        """Adds ``votes`` (map member -> label), ``votes_for_1``, ``n_members`` and ``prediction``."""
        columns = df.columns
        votes = []
        for m in self.members:
            if m.pipeline:
                df = m.pipeline.transform(df).select(*df.columns, f"_vote_{m.pos}")
            vote = F.col(f"_vote_{m.pos}").cast("int") if m.pipeline else m.scorer.predict("features")
            votes += [F.lit(m.name), vote]
        scored = df.select(*columns, F.create_map(*votes).alias("votes"))
        return scored.withColumns(
            {
                "votes_for_1": F.aggregate(
                    F.map_values("votes"), F.lit(0), lambda a, v: a + F.when(v == 1, 1).otherwise(0)
                ),
                "n_members": F.lit(len(self.members)),
                "prediction": majority(F.map_values(F.col("votes"))),
            }
        )

    def save(self, path: str) -> str:
        """Write members, vocabulary and parameters under ``path`` (overwriting that location)."""
        spark = self.vocabulary.sparkSession
        rows = pd.DataFrame(
            {
                "member_pos": [m.pos for m in self.members],
                "member_name": [m.name for m in self.members],
                "estimator": [m.estimator for m in self.members],
                "description": [m.description for m in self.members],
                "labels": [list(map(int, m.scorer.labels)) if m.scorer else None for m in self.members],
                "bias": [list(map(float, m.scorer.bias)) if m.scorer else None for m in self.members],
                "weights": [[list(map(float, r)) for r in m.scorer.weights] if m.scorer else None for m in self.members],
            }
        )
        schema = (
            "member_pos int, member_name string, estimator string, description string, "
            "labels array<int>, bias array<double>, weights array<array<double>>"
        )
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/members")
        for m in self.members:
            if m.pipeline:
                m.pipeline.write().overwrite().save(f"{path}/classifiers/{m.pos}")
        self.vocabulary.select("idx", "term", "frequency").write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark.createDataFrame([(json.dumps(self.params, sort_keys=True),)], "params string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/params")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Ensemble":
        rows = spark.read.parquet(f"{path}/members").orderBy("member_pos").collect()
        members = []
        for r in rows:
            if r["weights"] is None:
                pipeline = PipelineModel.load(f"{path}/classifiers/{r['member_pos']}")
                members.append(Member(r["member_pos"], r["member_name"], r["estimator"], r["description"], pipeline=pipeline))
                continue
            w = np.array(r["weights"], dtype=float)
            kind = r["estimator"]
            scorer = AdditiveScorer(list(r["labels"]), np.array(r["bias"], dtype=float), w, kind)
            if kind in LINEAR:
                scorer.extra = {"w": w[1], "b": float(scorer.bias[1])}
            members.append(Member(int(r["member_pos"]), r["member_name"], kind, r["description"], scorer))
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        params = json.loads(spark.read.parquet(f"{path}/params").first()["params"])
        return Ensemble(members, vocabulary, params)


def majority(votes: Column) -> Column:
    """Most common label of an array of votes; the lowest label wins ties."""
    labels = F.array_sort(F.array_distinct(votes))
    counts = F.transform(labels, lambda l: F.size(F.filter(votes, lambda v: v == l)))
    return F.element_at(labels, F.array_position(counts, F.array_max(counts)).cast("int"))
