"""Embeddings as whole numbers, so that clustering gives the same result however tasks divide the rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Scaled components are held within this size, which keeps all sums of products within 64 bits.
LARGEST = 1 << 27


def complete(vector: Column) -> Column:
    """True for vectors that hold only finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole(vector: Column) -> Column:
    """Each component x as floor(SCALE * x)."""
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def group_sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """One row for each group: how many of ``values`` it has, then their sum."""
    order = np.argsort(group, kind="stable")
    count = np.bincount(group, minlength=groups)
    out = np.zeros((groups, 1 + values.shape[1]), dtype=np.int64)
    out[:, 0] = count
    full = count > 0
    out[full, 1:] = np.add.reduceat(values[order], (np.cumsum(count) - count)[full])
    return out


def sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """What a task passes on of its ``group_sums``: the groups that have rows."""
    full = np.flatnonzero(sums[:, 0])
    return pa.RecordBatch.from_arrays([pa.array(full), pa.array(list(sums[full]), pa.list_(pa.int64()))], names=["group_no", "sums"])


SUMS_SCHEMA = "group_no long, sums array<long>"


def floored_means(partial: DataFrame, old: np.ndarray) -> np.ndarray:
    """``old`` with each row at the floored mean of its group, from the tasks' ``partial`` sums.

    As many numbers as ``old`` holds are collected. A group without rows keeps its old place.
    """
    totals = partial.select("group_no", F.posexplode("sums")).groupBy("group_no", "pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
    count = {row["group_no"]: int(row["total"]) for row in totals if not row["pos"]}
    new = old.copy()
    for group, pos, total in totals:
        if pos:
            new[group, pos - 1] = int(total) // count[group]
    return new
