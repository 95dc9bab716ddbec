"""Clusters and codes of vectors against plain versions that compare everything, over rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tonefield.llm import clusters, vector_codes
from tonefield.llm.clusters import Tournament
from tonefield.llm.vector_codes import Cells

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def text_hash(numbers):
    return hashlib.sha256(",".join(map(str, np.ravel(numbers))).encode()).hexdigest()


def means(rows, nearest, centres):
    return np.array([rows[nearest == i].sum(0) // (nearest == i).sum() if (nearest == i).any() else c for i, c in enumerate(centres)])


def squared(rows, centres):
    return np.array([((centres - row) ** 2).sum(1) for row in rows])


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 64))
    found = [(int(i), (middles[i % 5] + rng.normal(size=64) / 4).tolist(), int(i) % 3 or None, "clash") for i in rng.permutation(400)]
    repeated = [(i + 1000, v, label, x) for i, v, label, x in found[:20]]
    odd = [(2000, None), (2001, [1.0] * 63 + [None]), (2002, [1.0] * 63 + [float("nan")]), (2003, [float("inf")] * 64), (2004, []), (2005, [1.0] * 63)]
    return found + repeated + [(i, v, 1, None) for i, v in odd]


def usable(rows):
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 64 and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[0])
    return kept, np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(int)


def test_clusters_equal_those_of_all_distances(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept, x = usable(rows)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest())
    centres = x[order[:8]]
    for _ in range(10):
        centres = means(x, squared(x, centres).argmin(1), centres)
    distance = squared(x, centres)
    cluster, distance = distance.argmin(1), distance.min(1)
    want = {(kept[i][0], c, distance[i], distance[cluster == c].sum(), distance.sum(), text_hash(centres[c])) for i, c in enumerate(cluster)}
    assert {tuple(r) for r in clusters.clusters_of_embeddings(spark, str(tmp_path)).collect()} == want


def test_codes_equal_those_of_all_distances(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept, x = usable(rows)
    parts = x.reshape(len(x), 4, 16).transpose(1, 0, 2)
    books, codes, error = [], [], 0
    for part in parts:
        book = part[:256]
        for _ in range(4):
            book = means(part, squared(part, book).argmin(1), book)
        distance = squared(part, book)
        books.append(book)
        codes.append(distance.argmin(1))
        error = error + distance.min(1)
    labels = Counter()
    for row, e in zip(kept, error):
        labels[row[2]] += e
    want = {(r[0], "".join(f"{c[i]:02x}" for c in codes), error[i], labels[r[2]], text_hash(books)) for i, r in enumerate(kept)}
    assert {tuple(r) for r in vector_codes.codes_of_embeddings(spark, str(tmp_path)).collect()} == want


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0] * 64, 0, ""), (None, [2.0] * 64, 0, ""), (5, [1e30] * 64, 0, "")], SCHEMA)
    found, centres = clusters.cluster_vectors(two)
    assert len(centres) == 2 and found.count() == 3
    assert vector_codes.compress(two.select("vec_id", "embedding"))[0].filter("error = 0").count() == 3
    assert clusters.cluster_vectors(two.limit(0))[0].count() == 0
    assert vector_codes.compress(two.limit(0).select("vec_id", "embedding"))[0].count() == 0
    odd_size = spark.createDataFrame([(i, [float(i), 0.0, 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert vector_codes.compress(odd_size)[0].filter("error = 0 and length(code) = 4").count() == 9


def test_sign_tests_favour_the_smaller_number_on_ties():
    centres = np.array([[4, 0], [0, 0], [4, 0], [0, 4]])
    points = np.array([[2, 0], [4, 0], [2, 2], [0, 2], [-3, 9], [0, -1]])
    assert Tournament(centres).winners(points).tolist() == squared(points, centres).argmin(1).tolist()


@pytest.mark.parametrize("width", [1, 7, 64, 5000])
def test_cells_of_any_width_leave_the_nearest_entry(width):
    rng = np.random.default_rng(width)
    codebook, parts = rng.integers(-40, 40, (50, 4)), rng.integers(-60, 60, (700, 4))
    cells = Cells(codebook, width, remembered=100)
    for _ in range(2):  # the second time from memory
        entry, distance = cells.nearest(parts)
        assert np.array_equal(entry, squared(parts, codebook).argmin(1)) and np.array_equal(distance, squared(parts, codebook).min(1))
