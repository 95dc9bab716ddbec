"""Clusters around centroids, each vector assigned by a tournament of centroid pairs.

Which of two centroids is nearer is the side of a plane that a vector lies on. The plane's normal and
threshold are whole numbers, computed once for each pair and round. So a vector meets the centroids in
order, the loser of each sign test is out, and k - 1 tests leave the nearest; a test that gives zero favours
the smaller number. Only the distance to the winner is computed, exactly.

Tasks send one sum for each centroid, so a round shuffles k rows a task. Defined results: vectors
that are null, of another size, or hold null or non-finite components are left out; with fewer vectors than
clusters each is a centroid; a row without an id is assigned but never a first centroid; rows with one id
count as separate vectors; an empty table gives no rows.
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

CLUSTERS, ROUNDS, COMPONENTS, SEED = 8, 10, 64, 3


class Tournament:
    """Finds the nearest of ``centres`` by one sign test less than there are centres."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        self.normals = 2 * (centres[None] - centres[:, None])
        length = (centres**2).sum(1)
        self.thresholds = length[None] - length[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), dtype=np.int64)
        for other in range(1, len(self.centres)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best


def first_centres(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id hashes are smallest, in hash order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id is not null").select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(clusters)
    return np.array([row["vector"] for row in rows.collect()], dtype=np.int64)


def moved(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centre at the floored mean of the vectors nearest to it; one that has none stays."""
    field = Tournament(centres)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), 1 + centres.shape[1]), np.int64)
        for batch in batches:
            if len(batch):
                rows = matrix(batch["vector"])
                sums += group_sums(rows, field.winners(rows), len(centres))
        yield sums_batch(sums)

    return floored_means(vectors.select("vector").mapInArrow(summed, SUMS_SCHEMA), centres)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable row of ``vectors`` (vec_id, embedding), and the centroids.

    ``distance`` is the squared Euclidean distance of the scaled vector from its centroid.
    """
    rows = written(
        vectors.filter(complete(F.col("embedding")) & (F.size("embedding") == components))
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole(F.col("embedding")).alias("vector")), "vectors")
    centres = first_centres(rows, clusters, seed)
    if not len(centres):
        return rows.limit(0).selectExpr("vec_id", "0 cluster", "0L distance"), centres
    for _ in range(rounds):
        centres = moved(rows, centres)
    field = Tournament(centres)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = matrix(batch["vector"])
                best = field.winners(found)
                distance = ((found - centres[best]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centres


def clusters_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding, with a hash of its cluster's centroid."""
    found, centres = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = written(found, "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    most = (1 << 63) - 1
    total = min(most, int(sum(sums.values())))
    reports = spark.createDataFrame(
        [(i, min(most, int(inertia)), total, hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest())
         for i, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(reports), "cluster").select("vec_id", "cluster", "distance", *reports.columns[1:])
