"""The batched linear solver against NumPy statements of the three objectives.

Rows are built here: a few terms, a row with no terms, repeated rows and an unbalanced label.
"""

from __future__ import annotations

import numpy as np
import pytest

from tonefield.operators import linear, linear_sums

V = 6


def _rows(seed: int = 3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(60):
        feats = sorted(set(rng.choice(V, size=rng.integers(0, 4), replace=False).tolist()))
        score = sum(1.0 if j < 3 else -1.0 for j in feats) + rng.normal(0, 0.7)
        rows.append((int(score > 0), feats))
    rows += [(1, []), (0, []), rows[0], rows[0], (1, [0, 1, 2, 3, 4, 5])]
    return rows


def _design(rows):
    X = np.zeros((len(rows), V))
    for i, row in enumerate(rows):
        X[i, row[1]] = 1.0
    y = np.array([2.0 * row[0] - 1.0 for row in rows])
    return X, y


def _hinge_objective(X, y, w, b):
    return np.mean(np.maximum(0.0, 1.0 - y * (X @ w + b))) + 0.5 * linear.HINGE_L2 * (w @ w)


def _hinge_reference(X, y, steps=60000):
    """Averaged subgradient descent: slow but simple, for a small problem only."""
    w, b = np.zeros(X.shape[1]), 0.0
    best = (_hinge_objective(X, y, w, b), w.copy(), b)
    for t in range(1, steps + 1):
        active = y * (X @ w + b) < 1
        gw = -(y[active, None] * X[active]).sum(axis=0) / len(y) + linear.HINGE_L2 * w
        gb = -y[active].sum() / len(y)
        eta = 0.5 / np.sqrt(t)
        w, b = w - eta * gw, b - eta * gb
        if t % 50 == 0:
            f = _hinge_objective(X, y, w, b)
            if f < best[0]:
                best = (f, w.copy(), b)
    return best[0]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "label int, features array<int>")
    problems = [linear.Problem("logistic"), linear.Problem("squared_hinge"), linear.Problem("hinge")]
    return rows, linear.fit_batched(df, V, problems)


def test_logistic_gradient_vanishes(fitted):
    rows, solved = fitted
    X, y = _design(rows)
    w, b = solved[0]
    m = X @ w + b
    p = 1.0 / (1.0 + np.exp(y * m))
    grad_w = w - (y * p) @ X
    grad_b = -(y * p).sum()
    assert np.abs(np.append(grad_w, grad_b)).max() < 1e-4


def test_squared_hinge_gradient_vanishes(fitted):
    rows, solved = fitted
    X, y = _design(rows)
    w, b = solved[1]
    t = np.maximum(0.0, 1.0 - y * (X @ w + b))
    grad_w = w - 2.0 * (y * t) @ X
    grad_b = b - 2.0 * (y * t).sum()
    assert np.abs(np.append(grad_w, grad_b)).max() < 1e-4


def test_hinge_objective_within_one_percent(fitted):
    rows, solved = fitted
    X, y = _design(rows)
    w, b = solved[2]
    assert _hinge_objective(X, y, w, b) <= 1.01 * _hinge_reference(X, y)


def test_fold_problems_equal_separate_fits(spark):
    rows = _rows(7)
    with_folds = [(lab, f, 1 + i % 3, [0] * 5) for i, (lab, f) in enumerate(rows)]
    df = spark.createDataFrame(with_folds, "label int, features array<int>, fold int, rank_out array<int>")
    batched = linear.fit_batched(df, V, [linear.Problem("squared_hinge", exclude_fold=2)])[0]
    kept = spark.createDataFrame([(lab, f) for lab, f, fold, _ in with_folds if fold != 2], "label int, features array<int>")
    alone = linear.fit_batched(kept, V, [linear.Problem("squared_hinge")])[0]
    assert np.allclose(batched[0], alone[0], atol=1e-5) and abs(batched[1] - alone[1]) < 1e-5


def test_fewer_rows_than_terms_gives_the_same_minimiser():
    rng = np.random.default_rng(5)
    X = (rng.random((12, 30)) < 0.3).astype(np.uint8)
    X[3] = X[2]
    labels = np.array([0, 1] * 6)
    (w, b), = linear.fit_rows(X, labels, ["logistic"])
    y = 2.0 * labels - 1.0
    p = 1.0 / (1.0 + np.exp(y * (X @ w + b)))
    assert np.abs(w - (y * p) @ X).max() < 1e-5 and abs((y * p).sum()) < 1e-5


def test_rows_of_one_label_and_no_rows():
    X = np.array([[1, 0, 1], [0, 0, 1]], dtype=np.uint8)
    for w, b in linear.fit_rows(X, np.array([1, 1]), ["logistic", "hinge"]):
        assert not w.any() and b > 0
    assert linear.fit_rows(X[:0], np.array([]), ["squared_hinge"])[0][1] == 0.0


def test_growing_fits_start_from_each_other_and_reach_the_same_minimisers():
    rng = np.random.default_rng(2)
    X = (rng.random((1300, 40)) < 0.3).astype(np.uint8)  # made-up rows
    labels = (X[:, :20].sum(1) + rng.normal(0, 1.5, len(X)) > X[:, 20:].sum(1)).astype(int)
    sizes = [1100, 1200, 1300]
    for loss in linear.LOSSES:
        fits = linear.fit_prefixes(X, labels, sizes, loss, linear.HINGE_L2, linear.GAP_TOLERANCE)
        for size, (w, b) in zip(sizes, fits):
            (w2, b2), = linear.fit_rows(X[:size], labels[:size], [loss])
            if loss == "hinge":
                y = 2.0 * labels[:size] - 1.0
                assert _hinge_objective(X[:size], y, w, b) <= 1.001 * _hinge_objective(X[:size], y, w2, b2)
            else:
                assert np.allclose(np.append(w, b), np.append(w2, b2), atol=1e-4)


def test_large_subsets_are_fitted_as_growing_ones(many, monkeypatch):
    _, df = many
    problems = [linear.Problem("squared_hinge", exclude_fold=2, max_rank=size) for size in (900, 1800, 2600)]
    grown = linear.fit_batched(df, V, problems)
    monkeypatch.setattr(linear, "PATH_ROWS", 10_000)
    for (w, b), (w2, b2) in zip(grown, linear.fit_batched(df, V, problems)):
        assert np.allclose(np.append(w, b), np.append(w2, b2), atol=1e-4)


@pytest.fixture(scope="module")
def many(spark):
    """More rows than one task fits, made up for the test, with folds and ranks."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3000):
        feats = sorted(set(rng.integers(0, V, 3).tolist()))
        score = sum(1.0 if j < 3 else -1.0 for j in feats) + rng.normal(0, 1.5)
        rows.append((int(score > 0), feats, 1 + i % 3, [i] * 5))
    rows.append((1, [], 1, [0] * 5))
    return rows, spark.createDataFrame(rows, "label int, features array<int>, fold int, rank_out array<int>").coalesce(2)


def test_large_tables_are_fitted_in_tasks_to_the_same_minimisers(many, monkeypatch):
    rows, df = many
    cases = [("logistic", 2000), ("squared_hinge", 900), ("squared_hinge", 2000), ("hinge", 2000)]
    problems = [linear.Problem(loss, exclude_fold=2, max_rank=size) for loss, size in cases]
    small = linear.fit_batched(df, V, problems)
    monkeypatch.setattr(linear, "_packed_rows", None)  # no row may be collected
    large = linear.fit_batched(df, V, problems, max_rows=1000)
    for problem, (w, b), (w2, b2) in zip(problems, small, large):
        if problem.loss == "hinge":
            X, y = _design([r for r in rows if r[2] != 2 and r[3][0] <= problem.max_rank])
            assert _hinge_objective(X, y, w2, b2) <= 1.01 * _hinge_objective(X, y, w, b)
        else:
            assert np.allclose(np.append(w, b), np.append(w2, b2), atol=1e-4)


def test_large_tables_of_one_label(spark):
    df = spark.createDataFrame([(0, [1])] * 30, "label int, features array<int>")
    logistic, squared, hinge = linear.fit_batched(df, V, [linear.Problem(x) for x in ("logistic", "squared_hinge", "hinge")], max_rows=10)
    assert logistic[1] == hinge[1] == -1.0 and squared[0][1] < 0


def test_fits_of_large_tables_take_few_passes(many):
    _, df = many
    context = df.sparkSession.sparkContext
    for loss in ("squared_hinge", "hinge"):
        context.setJobGroup(f"passes-{loss}", loss)
        linear.fit_batched(df, V, [linear.Problem(loss)], max_rows=1000)
        passes = len(context.statusTracker().getJobIdsForGroup(f"passes-{loss}"))
        context.setLocalProperty("spark.jobGroup.id", None)
        assert passes <= 80, (loss, passes)


def test_steps_add_up_only_rows_that_changed_pieces(many, monkeypatch):
    rows, df = many
    X, _ = _design(rows)
    X = np.column_stack([X, np.ones(len(X))])
    packed = linear_sums._packed(df, V)

    def work(part):
        size = np.bincount(part.row, minlength=len(part.signs))
        return np.ones(1), (size == 2).astype(np.int8) - (size == 1)

    size = X[:, :-1].sum(1)
    wanted = X[size == 2].T @ X[size == 2] - X[size == 1].T @ X[size == 1]
    for few in (0, 100_000):  # sent as products, and as rows
        monkeypatch.setattr(linear_sums, "FEW_ROWS", few)
        assert np.array_equal(linear_sums._sums(packed, work, V + 1)[1], wanted)


def test_large_hinge_fits_of_folds_start_from_each_other(many):
    rows, df = many
    context, passes = df.sparkSession.sparkContext, []
    for folds in ([1], [1, 2, 3]):
        context.setJobGroup(f"folds-{len(folds)}", "hinge")
        fits = linear.fit_batched(df, V, [linear.Problem("hinge", exclude_fold=k) for k in folds], max_rows=1000)
        passes.append(len(context.statusTracker().getJobIdsForGroup(f"folds-{len(folds)}")))
        context.setLocalProperty("spark.jobGroup.id", None)
    assert passes[1] < 2.5 * passes[0], passes
    for fold, (w, b) in zip(folds, fits):
        X, y = _design([r for r in rows if r[2] != fold])
        (w2, b2), = linear.fit_rows(X, (y > 0).astype(int), ["hinge"])
        assert _hinge_objective(X, y, w, b) <= 1.01 * _hinge_objective(X, y, w2, b2)
