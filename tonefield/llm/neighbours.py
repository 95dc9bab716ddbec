"""Approximate nearest neighbours from one-bit codes.

A vector's direction from the centre of the data is rotated at random and kept as the signs of its
coordinates, with two correction scalars: its length and how well the signs follow the direction. From
those a query estimates its distance to every vector with an error bound. Only vectors whose lowest
possible distance is below the query's tenth best so far are compared in full.

Queries are taken in blocks, each compared with all vectors where these lie, and each task passes on only
its best candidates. Defined results: vectors that are null, zero, of another length than most, or hold
null or non-finite numbers take no part; equal distances are ordered by id; a repeated id counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.session import written
from tonefield.sources.tables import read_table

NEIGHBOURS = 10
#: Signs kept of each vector. Shorter vectors are padded with zeros, which makes estimates more exact.
BITS = 256
#: Width of the error bound in standard deviations.
WIDTH = 3.0
QUERY_BLOCK, VECTOR_BLOCK = 4096, 1024
INDEX_SCHEMA = "vec_id long, vector array<double>, length double, fit double, code binary"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can take part, one for each id."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.expr("""vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.filter(F.size("vector") == (size[0]["n"] if size else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def rotation(size: int, seed: int = 42) -> np.ndarray:
    """A random rotation, as columns for the first ``size`` of ``BITS`` coordinates at least."""
    bits = max(BITS, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0][:, :size]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def code_index(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """One-bit codes and correction scalars of ``vectors`` (vec_id, vector) around ``centre``."""
    turn = rotation(len(centre))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _matrix(batch["vector"]) - centre
            length = np.sqrt((away**2).sum(1))
            turned = (away / np.maximum(length, 1e-300)[:, None]) @ turn.T
            fit = np.abs(turned).sum(1) / np.sqrt(len(turn))  # inner product of the direction and its signs
            codes = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(length), pa.array(fit), pa.array([c.tobytes() for c in codes])],
                names=["vec_id", "vector", "length", "fit", "code"])

    return vectors.mapInArrow(coded, INDEX_SCHEMA)


class Nearest:
    """The best candidates of a block of queries so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        away = queries - centre
        self.turn = rotation(len(centre))
        self.length = np.sqrt((away**2).sum(1))
        self.turned = (away @ self.turn.T).astype(np.float32)
        self.best = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def lowest(self, length: np.ndarray, fit: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Lower bound of the squared distance of each query to each coded vector."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        fit = np.maximum(fit, 1e-9)
        inner = (self.turned @ signs.T) / (np.sqrt(signs.shape[1]) * fit)
        error = WIDTH * np.sqrt(np.maximum(0, 1 - fit**2) / (signs.shape[1] - 1)) / fit
        most = inner + self.length[:, None] * error
        return self.length[:, None] ** 2 + length**2 - 2 * length * np.minimum(most, self.length[:, None])

    def add(self, ids: np.ndarray, vectors: np.ndarray, lowest: np.ndarray) -> None:
        limit = self.best[:, -1:] ** 2
        q, v = np.nonzero(lowest <= limit * (1 + 1e-6) + 1e-9)
        other = self.ids[q] != ids[v]
        q, v = q[other], v[other]
        far = np.concatenate([
            np.sqrt(((self.queries[q[i : i + 65536]] - vectors[v[i : i + 65536]]) ** 2).sum(1))
            for i in range(0, max(1, len(q)), 65536)])
        near = far <= self.best[q, -1]
        q, v, far = q[near], v[near], far[near]
        if not len(q):
            return
        rows = np.unique(q)
        of = np.concatenate([np.repeat(rows, self.k), q])
        far = np.concatenate([self.best[rows].ravel(), far])
        found = np.concatenate([self.found[rows].ravel(), ids[v]])
        order = np.lexsort((found, far, of))
        of, far, found = of[order], far[order], found[order]
        first = np.searchsorted(of, rows)
        take = first[:, None] + np.arange(self.k)
        self.best[rows], self.found[rows] = far[take], found[take]


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest other vectors of each query.

    ``vectors`` has vec_id and embedding, ``is_query`` is a condition on ``vec_id``; ``score`` is the
    Euclidean distance.
    """
    spark = vectors.sparkSession
    rows = written(usable(vectors), "vectors")
    size = rows.select(F.size("vector")).limit(1).collect()
    means = [F.avg(F.col("vector")[i]) for i in range(size[0][0])] if size else [F.lit(0.0)]
    centre = np.array(rows.agg(*means).collect()[0], dtype=float)
    index = written(code_index(rows, centre), "codes") if size else rows.selectExpr("vec_id", "vector", "0D length", "0D fit", "binary('') code")
    asked = rows.filter(is_query)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        # A block holds about QUERY_BLOCK queries, however many there are in all.
        own = asked.filter(F.col("block") == block).select("vec_id", "vector").toArrow().combine_chunks()
        ids = own["vec_id"].to_numpy()
        shared = spark.sparkContext.broadcast((ids, own["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), len(centre))))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            near = Nearest(*shared.value, centre, k)
            for whole in batches:
                for at in range(0, len(whole), VECTOR_BLOCK):
                    batch = whole.slice(at, VECTOR_BLOCK)
                    codes = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
                    near.add(batch["vec_id"].to_numpy(), _matrix(batch["vector"]),
                             near.lowest(batch["length"].to_numpy(), batch["fit"].to_numpy(), codes))
            q, r = np.nonzero(np.isfinite(near.best))
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.ids[q]), pa.array(near.found[q, r]), pa.array(near.best[q, r])], names=["query_id", "vec_id", "score"])

        part = index.mapInArrow(searched, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def neighbours_of_hundredths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of each embedding whose id is divisible by 100."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
