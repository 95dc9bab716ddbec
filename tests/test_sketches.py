"""Bounded-memory word statistics against exact counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tonefield.operators import sketches
from tonefield.plans import posts


def _words(spark, counts: dict[str, int], partitions: int = 8):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "word string").repartition(partitions)


def test_frequent_words_with_one_hot_word(spark):
    # One word holds a third of all rows; many rare words fill the rest.
    counts = {"hot": 6000, **{f"w{i:04d}": 1 + i % 7 for i in range(3000)}}
    counts.update({f"mid{i}": 150 - i for i in range(100)})
    n = sum(counts.values())
    got = sketches.frequent_words(_words(spark, counts), k=80, tracked=400).collect()
    assert got[0]["word"] == "hot" and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        true = counts[r["word"]]
        assert abs(r["est_frequency"] - true) <= 3.5 * n / 400


def test_approx_top_words_bounds(spark, small_dir):
    exact = {r["word"]: r["frequency"] for r in posts.post_word_count(spark, small_dir).collect()}
    n = sum(exact.values())
    f80 = sorted(exact.values(), reverse=True)[79]
    got = {r["word"]: r["est_frequency"] for r in posts.approx_top_words(spark, small_dir).collect()}
    assert len(got) <= 80
    assert all(abs(est - exact[w]) <= 0.001 * n for w, est in got.items())
    assert all(w in got for w, c in exact.items() if c > f80 + 0.002 * n)
    assert not any(exact[w] < f80 - 0.002 * n for w in got)


def test_approx_distinct_close_to_exact(spark, small_dir):
    exact = len({r["word"] for r in posts.post_word_count(spark, small_dir).collect()})
    est = posts.approx_distinct_words(spark, small_dir).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_on_empty_input(spark):
    empty = spark.createDataFrame([], "word string")
    assert sketches.frequent_words(empty).count() == 0
    assert Counter() == Counter(r["word"] for r in empty.select(F.col("word")).collect())
