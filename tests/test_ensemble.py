"""Ensemble specs, majority votes and the saved-model round trip."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from tonefield.operators import ensemble as ens
from tonefield.operators.models import AdditiveScorer, fit_multinomial_nb, ClassTermCounts

SPEC_SCHEMA = "spec_name string, member_pos int, member_name string, estimator string, description string"


def test_spec_check_rules(spark):
    rows = [
        ("ok", 1, "a", "multinomial_nb", None), ("ok", 2, "b", "logistic_regression", None),
        ("ok", 3, "c", "linear_svc", None),
        ("even", 1, "a", "multinomial_nb", None), ("even", 2, "b", "bernoulli_nb", None),
        ("dup", 1, "a", "multinomial_nb", None), ("dup", 2, "a", "bernoulli_nb", None),
        ("dup", 3, "c", "sgd_hinge", None),
        ("bad", 1, "a", "nu_svc", None),
        ("empty", 1, None, None, None),
        ("copies", 1, "a", "multinomial_nb", None), ("copies", 1, "a", "multinomial_nb", None),
    ]
    got = {r["spec_name"]: (r["n_members"], r["valid"], r["reason"]) for r in ens.spec_check(spark.createDataFrame(rows, SPEC_SCHEMA)).collect()}
    assert got["ok"] == (3, True, None)
    assert got["even"] == (2, False, "even_members")
    assert got["dup"] == (3, False, "duplicate_member")
    assert got["bad"] == (1, False, "unsupported_estimator")
    assert got["empty"] == (0, False, "no_members")
    assert got["copies"][1] is False


def test_load_spec_rejects_invalid(spark):
    df = spark.createDataFrame([("even", 1, "a", "multinomial_nb", None), ("even", 2, "b", "bernoulli_nb", None)], SPEC_SCHEMA)
    with pytest.raises(ValueError):
        ens.load_spec(df, "even")
    with pytest.raises(ValueError):
        ens.load_spec(df, "missing")


def test_majority_matches_python(spark):
    votes = [[1, 0, 1], [0, 0, 1], [1, 1, 1, 0, 0], [0, 1], [2, 1, 2, 1, 0], [5]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(votes)], "i int, v array<int>")
    got = dict(df.select("i", ens.majority(df["v"]).alias("m")).collect())
    for i, v in enumerate(votes):
        best = max(v.count(x) for x in set(v))
        assert got[i] == min(x for x in set(v) if v.count(x) == best)


def _model(spark, tmp_path):
    counts = ClassTermCounts([0, 1], np.array([3.0, 2.0]), np.array([[3, 0, 1, 2], [0, 2, 1, 0]], dtype=float))
    mnb = fit_multinomial_nb(counts)
    lin = AdditiveScorer([0, 1], np.array([0.0, -0.2]), np.array([[0, 0, 0, 0], [-1.0, 1.5, 0.1, -0.3]]), "linear_svc")
    lin.extra = {"w": lin.weights[1], "b": -0.2}
    members = [ens.Member(1, "mnb", "multinomial_nb", None, mnb), ens.Member(2, "svc", "linear_svc", None, lin),
               ens.Member(3, "mnb2", "multinomial_nb", None, mnb)]
    vocab = spark.createDataFrame([(i, t, 1) for i, t in enumerate("abcd")], "idx int, term string, frequency long")
    return ens.Ensemble(members, vocab, {"seed": 42, "folds": 5})


def test_saved_model_scores_like_the_fitted_one(spark, tmp_path):
    model = _model(spark, tmp_path)
    path = str(tmp_path / "model")
    model.save(path)
    model.save(path)
    loaded = ens.Ensemble.load(spark, path)
    assert loaded.names == model.names and loaded.params == model.params
    rows = spark.createDataFrame([(i, f) for i, f in enumerate([[], [0], [1], [1, 2], [0, 1, 2, 3], [3]])], "i int, features array<int>")
    a = {r["i"]: (r["prediction"], r["votes_for_1"]) for r in model.with_votes(rows).collect()}
    b = {r["i"]: (r["prediction"], r["votes_for_1"]) for r in loaded.with_votes(rows).collect()}
    assert a == b
    for i, feats in enumerate([[], [0], [1], [1, 2], [0, 1, 2, 3], [3]]):
        votes = [int(m.scorer.predict_numpy([np.array(feats, dtype=int)])[0]) for m in model.members]
        assert a[i] == (int(sum(votes) * 2 > len(votes)), sum(votes))


def test_mllib_classifiers_vote_beside_built_in_members(spark, tmp_path):
    # Label 1 exactly where one term occurs alone, which a tree can learn and Naive Bayes cannot.
    rows = spark.createDataFrame([(i, int(len(f) == 1), f) for i, f in enumerate([[], [0], [0], [1], [0, 1]] * 6)], "i int, label int, features array<int>")
    members = [
        ens.Member(1, "mnb", "multinomial_nb", None),
        ens.Member(2, "tree", "", "a tree", classifier=DecisionTreeClassifier(maxDepth=3)),
        ens.Member(3, "lr", "", None, classifier=LogisticRegression(regParam=0.1)),
    ]
    with pytest.raises(ValueError):
        ens.fit_members(members[:2], rows, 2)
    vocabulary = spark.createDataFrame([(0, "a", 1), (1, "b", 1)], "idx int, term string, frequency long")
    model = ens.Ensemble(ens.fit_members(members, rows, 2), vocabulary)
    path = str(tmp_path / "mixed")
    model.save(path)
    model.save(path)
    loaded = ens.Ensemble.load(spark, path)
    assert [(m.name, m.estimator) for m in loaded.members] == [
        ("mnb", "multinomial_nb"), ("tree", "DecisionTreeClassifier"), ("lr", "LogisticRegression")]
    found = loaded.with_votes(rows).collect()
    assert found == model.with_votes(rows).collect() and set(found[0].asDict()) == {
        "i", "label", "features", "votes", "votes_for_1", "n_members", "prediction"}
    assert all(r["votes"]["tree"] == r["label"] and r["prediction"] == (sum(r["votes"].values()) > 1) for r in found)
