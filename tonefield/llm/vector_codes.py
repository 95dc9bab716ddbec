"""Vectors compressed to a few bytes: one codebook entry for each part, found through memoised grid cells.

A vector is cut into parts, and each part position has a codebook. To find a part's nearest entry, the part is
placed in a grid cell. An entry can be nearest to some point of the cell only if its smallest distance to the
cell's box is no more than the smallest of all entries' largest distances. Those entries are computed once for
each cell and kept under the cell's hash, and only they are compared with the part itself, exactly.

Narrow cells leave few entries to compare but are seldom met again; any width gives the same codes. Tasks send
one sum for each entry, so a round shuffles as many rows a task as there are entries. Defined results: vectors
that are null, empty, of another size than most, or hold null or non-finite components are left out; a size that
does not divide evenly is padded with zeros; rows with one id count as separate vectors, and rows
without an id come last; with fewer vectors than entries each vector starts one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.integer_vectors import SUMS_SCHEMA, complete, floored_means, group_sums, matrix, sums_batch, whole
from tonefield.session import written
from tonefield.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Width of a grid cell in scaled units, and how many cells a task remembers for each part position.
CELL, REMEMBERED = 32, 100_000
BLOCK = 2048


class Cells:
    """Nearest entries of one ``codebook``, remembering for each grid cell which entries can be nearest in it."""

    def __init__(self, codebook: np.ndarray, width: int = CELL, remembered: int = REMEMBERED) -> None:
        self.codebook, self.width, self.remembered = codebook, width, remembered
        self.known: dict[bytes, np.ndarray] = {}

    def possible(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that no other entry beats everywhere in the cell's box."""
        near = np.zeros((len(cells), len(self.codebook)), dtype=np.int64)
        far = np.zeros_like(near)
        for axis, entries in enumerate(self.codebook.T):
            places, of = np.unique(cells[:, axis], return_inverse=True)
            below = places[:, None] * self.width - entries  # from the entry up to the box
            above = -below - (self.width - 1)  # from the box up to the entry
            near += (np.maximum(0, np.maximum(below, above)) ** 2)[of]
            far += (np.maximum(np.abs(below), np.abs(above)) ** 2)[of]
        cell, entry = np.nonzero(near <= far.min(1)[:, None])
        return np.split(entry, np.searchsorted(cell, np.arange(1, len(cells))))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lower one on ties, and its squared distance."""
        cells = parts // self.width
        keys = [cell.tobytes() for cell in cells]
        if len(self.known) > self.remembered:
            self.known.clear()
        fresh = {key: i for i, key in enumerate(keys) if key not in self.known}
        if fresh:
            self.known.update(zip(fresh, self.possible(cells[list(fresh.values())])))
        entries = [self.known[key] for key in keys]
        count = np.array([len(x) for x in entries])
        at = np.cumsum(count) - count
        entry, row = np.concatenate(entries), np.repeat(np.arange(len(parts)), count)
        distance = ((parts[row] - self.codebook[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, at)
        first = np.flatnonzero(distance == least[row])
        return entry[first[np.searchsorted(row[first], np.arange(len(parts)))]], least


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their vectors' parts, codes and squared distances; axis 1 is the part."""
    places = [Cells(codebook) for codebook in codebooks]
    for whole_batch in batches:
        for at in range(0, len(whole_batch), BLOCK):
            batch = whole_batch.slice(at, BLOCK)
            parts = matrix(batch["vector"]).reshape(len(batch), len(codebooks), -1)
            found = [cells.nearest(parts[:, p]) for p, cells in enumerate(places)]
            yield batch, parts, np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def retrained(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the floored mean of the parts nearest to it; one that has none stays."""
    positions, entries, size = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions * entries, 1 + size), np.int64)
        for _, parts, codes, _ in _coded(batches, codebooks):
            group = codes + np.arange(positions) * entries
            sums += group_sums(parts.reshape(-1, size), group.ravel(), len(sums))
        yield sums_batch(sums)

    partial = vectors.select("vector").mapInArrow(summed, SUMS_SCHEMA)
    return floored_means(partial, codebooks.reshape(-1, size)).reshape(codebooks.shape)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding, more) with ``code`` and ``error`` in place of the embedding, and the codebooks.

    ``code`` holds one byte for each part, so ``entries`` is 256 at most; ``error`` is the squared distance
    between the scaled vector and what its code stands for. ``codebooks[part, code]`` is an entry.
    """
    usable = vectors.filter(complete(F.col("embedding")) & (F.size("embedding") > 0))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = common[0]["n"] if common else parts
    padding = F.array_repeat(F.lit(0).cast("long"), -size % parts)
    rows = written(
        usable.filter(F.size("embedding") == size)
        .withColumn("vector", F.concat(whole(F.col("embedding")), padding)).drop("embedding"), "vectors")
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    others = [c for c in rows.columns if c != "vector"]
    if not first:
        return rows.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = retrained(rows, codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _coded(batches, codebooks):
            code = pa.array([x.tobytes() for x in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), code, pa.array(distances.sum(1))], names=[*others, "code", "error"])

    schema = rows.select(*others).schema.add("code", "binary").add("error", "long")
    return rows.mapInArrow(encoded, schema), codebooks


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a hash of the codebooks."""
    found, codebooks = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = written(found, "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
