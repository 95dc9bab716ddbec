"""Linear classifiers fitted on all rows of a table, however many there are.

The table is never collected. Logistic regression is MLlib's. MLlib has no squared hinge loss and its hinge fit gives no
bound on the distance from the minimum, so these two are fitted here by Newton's method. Both losses are made of pieces:
a row counts towards the second derivatives only while its margin lies on the curved piece. So the sum of products of
all pairs of terms over those rows is kept, and each step adds the rows that came onto the piece and takes off those
that left it. Tasks send these few rows, or their products once they are many. The corner of the hinge loss is rounded
off, ever less, until the duality gap shows that the result is close enough to the minimum.

The objectives are those of ``tonefield.operators.linear``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRADIENT_TOLERANCE = 1e-5
GAP_TOLERANCE = 5e-3
MAX_STEPS = 500
STEP_LENGTHS = np.append(np.linspace(2.0, 0.05, 40), 0.5 ** np.arange(5, 40))
#: Rows that are multiplied at a time, and rows of the matrix of products that are added up together.
BLOCK_ROWS, STRIP = 2048, 256
#: Up to this many changed rows, over all tasks, are sent as they are.
FEW_ROWS = 8192
#: Width of the rounded corner of the hinge loss at the start of a fit, and of one that starts near its end.
WIDE, NARROW = 2.0, 0.5


def vector_stages(n_terms: int, output: str = "vector", features: str = "features") -> list:
    """MLlib stages that turn term numbers into the sparse 0/1 vector that its classifiers take."""
    names = f"{output}_names"
    return [
        SQLTransformer(statement=f"SELECT *, CAST({features} AS ARRAY<STRING>) AS {names} FROM __THIS__"),
        CountVectorizerModel.from_vocabulary([str(i) for i in range(n_terms)], inputCol=names, outputCol=output, binary=True),
    ]


def _products(terms: np.ndarray, sizes: np.ndarray, signs: np.ndarray, size: int) -> np.ndarray:
    """Sum of the products of all pairs of terms over 0/1 rows with a constant last term, each row times its sign."""
    block = np.zeros((len(sizes), size), np.float32)
    block[np.repeat(np.arange(len(sizes)), sizes), terms] = 1.0
    block[:, -1] = 1.0
    return (block * signs[:, None].astype(np.float32)).T @ block if (signs < 0).any() else block.T @ block


class _Part:
    """Some rows of a task: the terms of all rows on end, and each row's sign."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, signs: np.ndarray, n_terms: int) -> None:
        self.terms, self.sizes, self.signs, self.n_terms = terms.astype(np.min_scalar_type(n_terms)), sizes, signs, n_terms

    @cached_property
    def row(self) -> np.ndarray:
        """Row number of each term; left out of the cached rows, which it would double or treble."""
        return np.repeat(np.arange(len(self.signs)), self.sizes)

    def margins(self, v: np.ndarray) -> np.ndarray:
        """Signed margin of each row under weights ``v``, whose last is the intercept."""
        return self.signs * (np.bincount(self.row, v[self.terms], len(self.signs)) + v[-1])

    def combined(self, u: np.ndarray) -> np.ndarray:
        """Sum of the rows, each times its sign and its number in ``u``."""
        u = self.signs * u
        return np.append(np.bincount(self.terms, u[self.row], self.n_terms), u.sum())

    def changed(self, changes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Terms, sizes and signs of the rows whose sign in ``changes`` is not 0, a block at a time."""
        rows = np.flatnonzero(changes)
        terms = self.terms[changes[self.row] != 0]
        sizes = self.sizes[rows]
        ends = np.append(0, np.cumsum(sizes))
        for start in range(0, len(rows), BLOCK_ROWS):
            at = slice(start, start + BLOCK_ROWS)
            yield terms[ends[start] : ends[min(start + BLOCK_ROWS, len(rows))]], sizes[at], changes[rows[at]]


class _Loss(NamedTuple):
    """Loss of a margin short of 1: a parabola up to ``reach``, then a straight line."""

    height: float
    reach: float

    def values(self, short: np.ndarray) -> np.ndarray:
        near = np.clip(short, 0.0, self.reach)
        return self.height * near * (short - 0.5 * near)

    def slopes(self, short: np.ndarray) -> np.ndarray:
        return self.height * np.clip(short, 0.0, self.reach)

    def curved(self, short: np.ndarray) -> np.ndarray:
        return (short > 0) & (short < self.reach)


def _packed(train: DataFrame, n_terms: int) -> RDD:
    """The rows as parts, dealt evenly to all cores."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["features"].flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            sizes = batch["features"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int32)
            signs = 2.0 * batch["label"].to_numpy(zero_copy_only=False) - 1.0
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (terms, sizes, signs)], names=["a", "b", "c"])

    dealt = train.select("label", "features").repartition(train.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(packed, "a binary, b binary, c binary").rdd.map(lambda row: _Part(
        np.frombuffer(row[0], np.int32), np.frombuffer(row[1], np.int32), np.frombuffer(row[2], np.float64), n_terms))


def _sums(rows: RDD, work: Callable, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows: of the numbers that ``work`` gives for a part, and of the products of its rows.

    ``work`` also gives 1 for each row whose products are to be added, -1 where they are taken off, and 0.
    """
    few = FEW_ROWS // rows.getNumPartitions()

    def summed(parts: Iterator[_Part]) -> Iterator[tuple[int, object]]:
        numbers, found, n_found, products = 0.0, [], 0, None
        for part in parts:
            more, changes = work(part)
            numbers = numbers + more
            for block in part.changed(changes):
                found.append(block)
                n_found += len(block[-1])
                if n_found > few:
                    products = np.zeros((size, size), np.float32) if products is None else products
                    for rows_of in found:
                        products += _products(*rows_of, size)
                    found = []
        if np.ndim(numbers):
            yield -1, numbers
        if found:
            yield -2, found
        if products is not None:
            for start in range(0, size, STRIP):
                yield start, products[start : start + STRIP, start:]

    found = dict(rows.mapPartitions(summed).reduceByKey(operator.add).collect())
    products = np.zeros((size, size))
    for start in range(0, size, STRIP):
        if start in found:
            products[start : start + STRIP, start:] = found[start]
            products[start:, start : start + STRIP] = found[start].T
    if -2 in found:
        products += _products(*(np.concatenate(x) for x in zip(*found[-2])), size)
    return found[-1], products


def _minimum(rows: RDD, v: np.ndarray, loss: _Loss, penalty: np.ndarray, hinge: bool) -> np.ndarray:
    """Minimise 0.5 penalty v^2 + the sum of ``loss`` from ``v`` on.

    With ``hinge``, the loss stands for the straight one with the same slope, and its reach shrinks until the
    minimum of that one is near enough.
    """
    size, scale = len(v), loss.height * loss.reach
    products, before, bound = np.zeros((size, size)), None, 0.0
    for _ in range(MAX_STEPS):
        def around(part: _Part, v=v, loss=loss, before=before) -> tuple[np.ndarray, np.ndarray]:
            short = 1.0 - part.margins(v)
            slopes, changes = loss.slopes(short), loss.curved(short).astype(np.int8)
            if before:
                changes -= before[1].curved(1.0 - part.margins(before[0]))
            return np.append(part.combined(slopes), [
                loss.values(short).sum(), np.maximum(0.0, short).sum(), slopes.sum(), slopes @ short]), changes

        sums, changes = _sums(rows, around, size)
        products += changes
        before = v, loss
        pull, (total, missing, multipliers, covered) = sums[:size], sums[size:]
        value, gradient = 0.5 * (penalty * v) @ v + total, penalty * v - pull
        if hinge:
            # The slopes are multipliers of the dual problem, so they bound the minimum from below.
            primal = 0.5 * (penalty * v) @ v + scale * missing
            dual = multipliers - 0.5 * (penalty * pull) @ pull - (1.0 + abs(v[-1])) * abs(pull[-1])
            rounding = scale * missing - covered
            bound = max(bound, dual)
            if primal - bound <= GAP_TOLERANCE * primal:
                return v
            wanted = GAP_TOLERANCE * primal / rounding if rounding > 0 else np.inf
            if wanted < 1.25 and primal - dual <= 4 * rounding:
                narrower = max(0.4, np.sqrt(0.4 * wanted))  # the rounding's part of the gap falls with the square
                loss = _Loss(loss.height / narrower, loss.reach * narrower)
                continue
        elif np.linalg.norm(gradient) <= GRADIENT_TOLERANCE:
            return v
        step = -np.linalg.solve(np.diag(np.maximum(penalty, 1e-6)) + loss.height * products, gradient)
        if not hinge and -gradient @ step <= 1e-13 * value:
            return v  # what is left to gain is lost in rounding

        def along(part: _Part, v=v, step=step, loss=loss) -> np.ndarray:
            now, change = 1.0 - part.margins(v), part.margins(step)
            return np.array([loss.values(now - t * change).sum() for t in STEP_LENGTHS])

        ends = v + STEP_LENGTHS[:, None] * step
        values = rows.map(along).treeReduce(operator.add) + 0.5 * (ends**2) @ penalty
        if values.min() > value * (1 + 1e-13):
            raise ArithmeticError("no step lowers the loss")
        v = ends[values.argmin()]
    raise ArithmeticError(f"the fit did not converge in {MAX_STEPS} steps")


def fit_all_rows(
    train: DataFrame, n_terms: int, losses: list[str], hinge_l2: float, starts: dict[str, tuple[np.ndarray, float]]
) -> dict[str, tuple[np.ndarray, float]]:
    """``(w, b)`` by loss for ``train`` (label, features); hinge fits go on from those in ``starts``."""
    n_by_label = dict(train.groupBy(F.col("label").cast("int")).count().collect())
    if not n_by_label:
        return {loss: (np.zeros(n_terms), 0.0) for loss in losses}
    n, fits = sum(n_by_label.values()), {}
    if len(n_by_label) == 1:
        fits = {loss: (np.zeros(n_terms), 2.0 * next(iter(n_by_label)) - 1.0) for loss in losses if loss != "squared_hinge"}
    if "logistic" in losses and "logistic" not in fits:
        rows = PipelineModel(vector_stages(n_terms)).transform(train).select("label", "vector").persist(StorageLevel.MEMORY_AND_DISK)
        model = LogisticRegression(
            featuresCol="vector", regParam=1.0 / n, standardization=False, tol=1e-10, maxIter=500).fit(rows)
        rows.unpersist()
        fits["logistic"] = model.coefficients.toArray(), model.intercept
    left = sorted(set(losses) - set(fits), reverse=True)  # the squared hinge fit is a good start for the other
    if left:
        rows = _packed(train, n_terms).persist(StorageLevel.MEMORY_AND_DISK)
        for name in left:
            start = starts.get(name) or fits.get("squared_hinge")
            v = np.append(*start) if start else np.zeros(n_terms + 1)
            penalty, loss = np.ones(n_terms + 1), _Loss(2.0, np.inf)
            if name == "hinge":
                penalty[-1] = 0.0
                reach = NARROW if start else WIDE
                loss = _Loss(1.0 / (hinge_l2 * n * reach), reach)
            v = _minimum(rows, v, loss, penalty, name == "hinge")
            fits[name] = v[:-1], float(v[-1])
        rows.unpersist()
    return fits
