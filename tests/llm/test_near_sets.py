"""Near-duplicate documents by set sketches against the similarity of all pairs, over texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tonefield.llm import set_sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows):
    """Expected row of each document, by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = [min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]) for i in range(len(rows))]
    return {(rows[i][0], len(sets[i]), first[i], first[i] == rows[i][0]) for i in range(len(rows))}


def copies(rng, words, n, changes):
    """``n`` copies of one text, each with ``changes`` words replaced."""
    base = rng.choice(words, 120)
    for _ in range(n):
        text = base.copy()
        text[rng.integers(0, len(text), changes)] = rng.choice(words, changes)
        yield " ".join(text)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(4000)])
    texts = [None, "", " \t ", "One two", "one TWO", "one two three four", "one two three four five", "é É x", " ".join(rng.choice(words, 20_000))]
    for changes in (1, 3, 5):  # similarities well above, near and around the threshold
        texts += copies(rng, words, 60, changes)
    texts += [" ".join(rng.choice(words, 50)) for _ in range(60)]
    texts += texts[5:40]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]


@pytest.mark.parametrize("block", [8, set_sketches.BLOCK])
def test_components_equal_those_of_all_pairs(spark, tmp_path, monkeypatch, rows, block):
    monkeypatch.setattr(set_sketches, "BLOCK", block)
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as node", "1 as n").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = set_sketches.document_components(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in found.collect()} == brute(rows)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (None, None), (4, text), (4, text), (2, "x y")], "doc_id long, text string")
    found = sorted((tuple(r) for r in set_sketches.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 4, 4, None), (None, 0, None, None), (4, 4, 4, True), (4, 4, 4, True), (2, 1, 2, True)], key=str)
    assert set_sketches.near_duplicates(docs.limit(0)).count() == 0


def test_registers_merge_and_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    every = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = np.sort(every[:2000]), np.sort(every[500:])
    both = set_sketches.sketches(np.concatenate([a, b, np.sort(every)]), np.array([0, 2000, 4500, 7500]))
    assert np.array_equal(np.maximum(both[0], both[1]), both[2])
    assert abs((both[0] == both[1]).mean() - 0.5) < 0.2


def test_likelihood_turns_down_only_clearly_different_sets():
    rng = np.random.default_rng(2)
    sets = []
    for overlap in (0.8, 0.85, 0.2):  # sets of 1000 with this similarity to the first set
        for _ in range(40):
            shared = round(2000 * overlap / (1 + overlap))
            sets.append(np.sort(np.append(np.arange(shared), rng.integers(1 << 20, 1 << 62, 1000 - shared)).astype(np.uint64)))
    sets = [np.arange(1000).astype(np.uint64)] + sets
    scramble = [np.sort(set_sketches._mixed(s + np.uint64(7))) for s in sets]
    found = set_sketches.sketches(np.concatenate(scramble), np.arange(len(sets) + 1) * 1000)
    fits = set_sketches.possible(found[0], 1000, found[1:], np.full(120, 1000))
    assert fits[:80].all() and not fits[80:].any()


def test_sets_of_shingles_are_sorted_and_different():
    hashes, ends = set_sketches.shingle_sets(pa.array(["a b a b a b a b", None, "A b", "a b", "a b c"]))
    assert np.diff(ends).tolist() == [2, 0, 1, 1, 1]
    assert hashes[2] == hashes[3] != hashes[4] and hashes[0] < hashes[1]
