"""L2-regularised linear classifiers on word-presence features, always fitted on all labelled rows.

A job often needs many fits of the same rows: several losses (members of an ensemble), several
cross-validation folds, several training sizes. Up to ``max_rows`` rows are packed to one bit per term,
broadcast once (7.5 MB at most with the defaults), and the fits are spread over the tasks, one a task. Larger
tables are never collected, and ``tonefield.operators.linear_sums`` fits one problem after another on them.

Objectives (y = +-1, m = w . x + b):

* ``logistic``: 0.5 |w|^2 + sum log(1 + exp(-y m)), intercept free (C = 1);
* ``squared_hinge``: 0.5 (|w|^2 + b^2) + sum max(0, 1 - y m)^2 (C = 1, intercept penalised);
* ``hinge``: (1/n) sum max(0, 1 - y m) + 0.5 * 1e-4 |w|^2, intercept free.

Few rows are fitted from scratch: the two smooth losses by Newton's method, the hinge loss by an interior-point
method that stops on its duality gap. From ``PATH_ROWS`` rows on, ``tonefield.operators.linear_paths`` fits them. A fit that does not reach its tolerance raises ``ArithmeticError``.
With a free intercept and rows of one label only there is no minimum; the fit then predicts that label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.operators.linear_paths import fit_prefixes
from tonefield.operators.linear_sums import fit_all_rows

LOSSES = ("logistic", "squared_hinge", "hinge")
HINGE_L2 = 1e-4
MAX_ROWS = 20_000
MAX_STEPS = 200
GRADIENT_TOLERANCE = 1e-7
GAP_TOLERANCE = 1e-4
BLOCK_ROWS = 2048
#: From this many rows on, fits of growing sizes start from each other, up to ``PATH_SIZES`` of them in a task.
PATH_ROWS, PATH_SIZES = 1000, 13


@dataclass(frozen=True)
class Problem:
    """One fit: a loss, the fold left out (0: none) and the last rank kept outside that fold."""

    loss: str
    exclude_fold: int = 0
    max_rank: int | None = None


class _Design:
    """Rows of a fit with a constant column, multiplied in blocks so that no copy is large."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.width = rows.shape[1] + 1

    def _blocks(self):
        for start in range(0, len(self.rows), BLOCK_ROWS):
            part = self.rows[start : start + BLOCK_ROWS]
            yield slice(start, start + len(part)), np.column_stack([part, np.ones(len(part))])

    def margins(self, v: np.ndarray) -> np.ndarray:
        return np.concatenate([block @ v for _, block in self._blocks()])

    def combine(self, u: np.ndarray) -> np.ndarray:
        return sum(u[at] @ block for at, block in self._blocks())

    def gram(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros((self.width, self.width))
        for at, block in self._blocks():
            block *= np.sqrt(weights[at])[:, None]
            total += block.T @ block
        return total


def _smooth_loss(loss: str, ym: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed loss with its first and second derivatives by the signed margin."""
    if loss == "logistic":
        p = 0.5 * (1.0 - np.tanh(0.5 * ym))
        return np.logaddexp(0.0, -ym).sum(), -p, p * (1.0 - p)
    short = np.maximum(0.0, 1.0 - ym)
    return (short**2).sum(), -2.0 * short, 2.0 * (short > 0)


def _newton(design: _Design, y: np.ndarray, loss: str) -> np.ndarray:
    penalty = np.ones(design.width)
    penalty[-1] = float(loss == "squared_hinge")

    def evaluate(v):
        total, slope, curvature = _smooth_loss(loss, y * design.margins(v))
        return total + 0.5 * (penalty * v) @ v, penalty * v + design.combine(y * slope), curvature

    v = np.zeros(design.width)
    value, gradient, curvature = evaluate(v)
    for _ in range(MAX_STEPS):
        if np.linalg.norm(gradient) <= GRADIENT_TOLERANCE:
            return v
        step = -np.linalg.solve(np.diag(penalty) + design.gram(curvature), gradient)
        length, slope = 1.0, gradient @ step
        while length > 1e-12:
            trial = evaluate(v + length * step)
            if trial[0] <= value + 1e-4 * length * slope + 1e-13 * abs(value):
                break
            length *= 0.5
        v = v + length * step
        value, gradient, curvature = trial
    raise ArithmeticError(f"{loss} fit did not converge in {MAX_STEPS} steps")


def _interior_point(design: _Design, y: np.ndarray) -> np.ndarray:
    """Minimise 0.5 |w|^2 + c sum(slack) with y m + slack - surplus = 1, slack and surplus >= 0."""
    n = len(y)
    c = 1.0 / (HINGE_L2 * n)
    penalty = np.ones(design.width)
    penalty[-1] = 0.0
    v = np.zeros(design.width)
    slack, surplus = np.full(n, 2.0), np.ones(n)
    dual, rest = np.full(n, 0.5 * c), np.full(n, 0.5 * c)  # multipliers; they add up to c
    centring = 0.3
    for _ in range(MAX_STEPS):
        ym, pull = y * design.margins(v), design.combine(y * dual)
        primal_value = 0.5 * v[:-1] @ v[:-1] + c * np.maximum(0.0, 1.0 - ym).sum()
        dual_value = dual.sum() - 0.5 * pull[:-1] @ pull[:-1]
        if primal_value - dual_value <= GAP_TOLERANCE * primal_value and abs(pull[-1]) <= 1e-6 * c:
            return v
        target = centring * (dual @ surplus + rest @ slack) / (2 * n)
        weight = 1.0 / (slack / rest + surplus / dual)
        wanted = 1.0 - ym - target / rest + target / dual
        residual = penalty * v - pull
        matrix = np.diag(penalty) + design.gram(weight)
        dv = np.linalg.solve(matrix, design.combine(y * weight * wanted) - residual)
        d_dual = weight * (wanted - y * design.margins(dv))
        d_surplus = (target - surplus * d_dual) / dual - surplus
        d_slack = (target + slack * d_dual) / rest - slack
        length = 1.0
        for now, change in ((dual, d_dual), (rest, -d_dual), (surplus, d_surplus), (slack, d_slack)):
            falling = change < 0
            if falling.any():
                length = min(length, 0.99 * np.min(-now[falling] / change[falling]))
        v = v + length * dv
        dual, rest = dual + length * d_dual, rest - length * d_dual
        surplus, slack = surplus + length * d_surplus, slack + length * d_slack
        centring = 0.1 if length > 0.8 else 0.5
    raise ArithmeticError(f"hinge fit did not converge in {MAX_STEPS} steps")


def fit_rows(presence: np.ndarray, labels: np.ndarray, losses: list[str]) -> list[tuple[np.ndarray, float]]:
    """``(w, b)`` per loss for a 0/1 matrix of rows and their 0/1 labels.

    With fewer rows than terms, the weights lie in the span of the rows, so the fit runs in an
    orthonormal basis of that span: the same minimiser from smaller systems.
    """
    n, n_terms = presence.shape
    y = 2.0 * labels - 1.0
    basis = None
    if 0 < n < n_terms:
        basis, corner = np.linalg.qr(presence.T.astype(float))
        presence = corner.T
    design = _Design(presence)
    fits = []
    for loss in losses:
        if n == 0:
            fits.append((np.zeros(n_terms), 0.0))
            continue
        if loss != "squared_hinge" and abs(y.sum()) == n:
            fits.append((np.zeros(n_terms), float(y[0])))
            continue
        v = _interior_point(design, y) if loss == "hinge" else _newton(design, y, loss)
        fits.append((v[:-1] if basis is None else basis @ v[:-1], float(v[-1])))
    return fits


def _packed_rows(train: DataFrame, n_terms: int) -> pd.DataFrame:
    """The rows as ``label, fold, rank_out, bits``."""
    fold = F.col("fold").cast("int") if "fold" in train.columns else F.lit(0)
    ranks = F.col("rank_out") if "rank_out" in train.columns else F.array().cast("array<int>")
    rows = train.select(F.col("label").cast("int").alias("label"), "features", fold.alias("fold"), ranks.alias("rank_out"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = []
            for features in batch["features"]:
                present = np.zeros(n_terms, dtype=np.uint8)
                present[np.asarray(features, dtype=np.int64)] = 1
                bits.append(np.packbits(present).tobytes())
            yield batch[["label", "fold", "rank_out"]].assign(bits=bits)

    return rows.mapInPandas(pack, "label int, fold int, rank_out array<int>, bits binary").toPandas()


def _fit_in_turn(train: DataFrame, n_terms: int, problems: list[Problem]) -> list[tuple[np.ndarray, float]]:
    """Fit one set of rows after another; each fit may start from the one before with the same loss."""
    found: dict[Problem, tuple[np.ndarray, float]] = {}
    latest: dict[str, tuple[np.ndarray, float]] = {}
    for fold, size in sorted({(p.exclude_fold, p.max_rank) for p in problems}, key=lambda x: (x[0], x[1] or 0)):
        rows = train
        if fold:
            rows = rows.where(F.col("fold") != fold)
        if size is not None:
            rows = rows.where(F.element_at("rank_out", fold) <= size)
        losses = sorted({p.loss for p in problems if (p.exclude_fold, p.max_rank) == (fold, size)})
        latest |= fit_all_rows(rows, n_terms, losses, HINGE_L2, latest)
        found |= {Problem(loss, fold, size): latest[loss] for loss in losses}
    return [found[p] for p in problems]


def fit_batched(
    train: DataFrame, n_terms: int, problems: list[Problem], max_rows: int = MAX_ROWS
) -> list[tuple[np.ndarray, float]]:
    """Fit every problem; returns ``(w, b)`` per problem in order.

    ``train`` needs ``label`` (0/1) and ``features`` (term indices), plus ``fold`` and
    ``rank_out`` (the row's rank outside each fold) when problems leave folds out or limit ranks.
    Tables of more than ``max_rows`` rows are not collected.
    """
    unknown = {p.loss for p in problems} - set(LOSSES)
    if unknown:
        raise ValueError(f"unknown losses: {sorted(unknown)}")
    spark = train.sparkSession
    if train.limit(max_rows + 1).count() > max_rows:
        return _fit_in_turn(train, n_terms, problems)
    rows = _packed_rows(train, n_terms)
    bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint8).reshape(len(rows), -(-n_terms // 8))
    ranks = [np.asarray(r, dtype=np.int64) for r in rows["rank_out"]]
    ranks = np.stack(ranks) if ranks else np.zeros((0, 0), dtype=np.int64)
    folds = rows["fold"].to_numpy()
    shared = spark.sparkContext.broadcast((bits, rows["label"].to_numpy(), folds, ranks))
    subsets: dict[tuple, list[int]] = {}
    paths: dict[tuple, list[tuple[int, int]]] = {}
    for i, p in enumerate(problems):
        kept = folds != p.exclude_fold if p.exclude_fold else np.ones(len(folds), dtype=bool)
        if p.max_rank is not None:
            kept &= ranks[:, p.exclude_fold - 1] <= p.max_rank
        if kept.sum() >= PATH_ROWS:
            paths.setdefault((p.loss, p.exclude_fold, p.max_rank is not None), []).append((int(kept.sum()), i))
        else:
            subsets.setdefault((p.exclude_fold, p.max_rank), []).append(i)
    work = [(fold, rank, ids, [problems[i].loss for i in ids]) for (fold, rank), ids in subsets.items()]
    if len(work) == 1:  # a single subset: one task per loss
        fold, rank, ids, losses = work[0]
        work = [(fold, rank, [i], [loss]) for i, loss in zip(ids, losses)]
    growing = []
    for (loss, fold, ranked), sizes in paths.items():
        sizes.sort()
        growing += [(fold, ranked, sizes[at : at + PATH_SIZES], loss) for at in range(0, len(sizes), PATH_SIZES)]
    growing.sort(key=lambda path: -path[2][-1][0])  # the longest first
    n_tasks = min(len(growing) + len(work), 16 * spark.sparkContext.defaultParallelism)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, labels, folds, ranks = shared.value
        for batch in batches:
            for task in batch["id"]:
                for fold, ranked, sizes, loss in growing[task::n_tasks]:
                    keep = np.flatnonzero(folds != fold) if fold else np.arange(len(labels))
                    if ranked:
                        keep = keep[np.argsort(ranks[keep, fold - 1])]
                    keep = keep[: sizes[-1][0]]
                    presence = np.unpackbits(bits[keep], axis=1, count=n_terms)
                    fits = fit_prefixes(presence, labels[keep], [n for n, _ in sizes], loss, HINGE_L2, GAP_TOLERANCE)
                    yield pd.DataFrame({"i": [i for _, i in sizes], "w": [w for w, _ in fits], "b": [b for _, b in fits]})
                for fold, rank, ids, losses in work[task::n_tasks]:
                    keep = folds != fold if fold else np.ones(len(labels), dtype=bool)
                    if rank is not None:
                        keep = keep & (ranks[:, fold - 1] <= rank)
                    presence = np.unpackbits(bits[keep], axis=1, count=n_terms)
                    fits = fit_rows(presence, labels[keep], losses)
                    yield pd.DataFrame({"i": ids, "w": [w for w, _ in fits], "b": [b for _, b in fits]})

    try:
        found = spark.range(0, n_tasks, 1, n_tasks).mapInPandas(solve, "i int, w array<double>, b double").toPandas()
    finally:
        shared.destroy()
    by_problem = {i: (np.asarray(w), b) for i, w, b in zip(found["i"], found["w"], found["b"])}
    return [by_problem[i] for i in range(len(problems))]
