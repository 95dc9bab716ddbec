"""Quality classifier with learned subword embeddings.

A text's features are its words, pairs of neighbouring words, and the 3- to 5-byte strings inside words,
edges included, each hashed to a row of an embedding table. The mean of these rows goes through a softmax layer. Embeddings and
layer are learned together by stochastic gradient descent in numpy, from a bounded sample of labelled
texts. As the mean and the layer are linear, the model is then folded into one number per table row,
and a text of any length is scored whole in one pass over its bytes.

Defined results: null and empty texts have no features and get the score that the layer's bias gives;
labels that are null are ignored; without any labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.words import mapped, portions, sums
from tonefield.sources.tables import read_table

GRAMS = (3, 4, 5)
ROWS = 1 << 17
#: Labelled texts that training uses at most.
SAMPLE_TEXTS = 3000
#: Texts that training looks at, in as many rounds over the sample as that takes.
STEPS = 20_000
DIMENSIONS, RATE = 8, 2.0
LEAST_SCORE = 0.3
BLANKS = bytes(0x20 if c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D) else c for c in range(256))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)).astype(np.int32)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the table rows of all texts and offsets that delimit each text's."""
    blank = mapped(texts, BLANKS)
    offsets = np.frombuffer(blank.buffers()[1], dtype=np.int64)[blank.offset : blank.offset + len(blank) + 1]
    data = np.frombuffer(blank.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    # A space on either side of each text marks the edges of its first and last word.
    at = offsets - offsets[0] + np.arange(len(offsets))
    spaced = np.full(len(data) + len(offsets), 0x20, dtype=np.uint32)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = data
    space = spaced == 0x20
    found = []
    hashes, inner = spaced, np.ones(len(spaced), dtype=bool)
    for size in range(2, max(GRAMS) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) ^ spaced[size - 1 :]
        inner = inner[:-1]
        if size > 2:  # white space may only be at an edge
            inner = inner & ~space[size - 2 : -1]
        if size in GRAMS:
            keep = np.flatnonzero(inner)
            found.append((_mixed(hashes[keep] + np.uint32(size)), np.searchsorted(keep, at)))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if len(starts):
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        sizes = ends - starts
        which = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        powers = np.cumprod(np.full(int(sizes.max()), 0x85EBCA6B, dtype=np.uint32), dtype=np.uint32)
        letters = spaced[which] * powers[which - np.repeat(starts, sizes)]
        words = sums(letters, np.append(0, np.cumsum(sizes)))
        found.append((_mixed(words), np.searchsorted(starts, at)))
        # A pair of neighbours is hashed by its difference, so that all repeated words share a row.
        of = np.searchsorted(at, starts, side="right")
        keep = np.flatnonzero(of[1:] == of[:-1]) + 1
        found.append((_mixed(words[keep] - words[keep - 1] + np.uint32(1)), np.searchsorted(starts[keep], at)))
    return found


def counted(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's different table rows, and the share of its features that each has."""
    kinds = features(texts)
    every = (np.concatenate([rows[ends[k] : ends[k + 1]] for rows, ends in kinds]) for k in range(len(texts)))
    return [(row, (n / max(1, n.sum())).astype(np.float32)) for row, n in (np.unique(r, return_counts=True) for r in every)]


def train(known: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 42) -> tuple[np.ndarray, float]:
    """Fit to texts given as ``counted`` returns them.

    Returns a number for each table row, and a bias. Their mean over a text, plus the bias, is the log-odds of label 1.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2, dtype=np.float32)
    order: list[int] = []
    while known and len(order) < STEPS:
        order += rng.permutation(len(known)).tolist()
    for step, k in enumerate(order):
        row, share = known[k]
        mean = share @ table[row]
        odds = np.exp(layer @ mean + bias - np.max(layer @ mean + bias))
        wrong = odds / odds.sum() - np.eye(2, dtype=np.float32)[labels[k]]
        rate = np.float32(RATE * (1 - step / len(order)))
        back = wrong @ layer
        layer -= rate * np.outer(wrong, mean)
        bias -= np.float32(0.1) * rate * wrong
        table[row] -= rate * share[:, None] * back * np.float32(len(row)) ** np.float32(0.5)
    return (table @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> tuple[np.ndarray, float]:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, label), in one task.

    ``sample`` labels at most are used, those with the lowest hashes of ``doc_id``.
    """
    known = labels.filter("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, labels = [], [], []
        for whole in batches:
            for batch in portions(whole, "text", 2 << 20):
                ids += batch["doc_id"].to_pylist()
                known += counted(batch["text"])
                labels += batch["label"].to_pylist()
        order = sorted(range(len(ids)), key=lambda k: (ids[k], labels[k]))  # the same model on each run
        weights, bias = train([known[k] for k in order], np.array([labels[k] for k in order], dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([bias])], names=["weights", "bias"])

    model = rows.select(F.col("doc_id").cast("long"), "text", "label").repartition(1).mapInArrow(trained, "weights binary, bias double").collect()
    if not model:
        return np.zeros(ROWS, dtype=np.float32), 0.0  # nothing to learn from: every text gets 0.5
    return np.frombuffer(model[0][0], dtype=np.float32), model[0][1]


def probabilities(texts: pa.Array, model: tuple[np.ndarray, float]) -> np.ndarray:
    """Probability of label 1 of each text."""
    weights, bias = model
    kinds = features(texts)
    total = sum(sums(weights[rows].astype(np.float64), ends) for rows, ends in kinds)
    odds = total / np.maximum(1, sum(np.diff(ends) for _, ends in kinds)) + bias
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every document: the probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of ROWS rows

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text", 2 << 20):
                score = probabilities(batch["text"], shared.value)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def held_out() -> Column:
    """Documents whose labels are kept for measuring, a fifth of all."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A model fitted to the ``quality`` of ``labels`` that are not held out."""
    return fit(docs, labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    found = scores(docs, quality_model(docs, read_table(spark, data_dir, "labels")))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, each judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(quality_model(docs, labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text", 2 << 20):
                yield batch.filter(pa.array(probabilities(batch["text"], shared.value) >= LEAST_SCORE))

    return docs.mapInArrow(good, docs.schema)
