"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit for each position that over half of a text's shingle hashes set. Two texts are
linked if their fingerprints differ in at most ``max_bits`` bits, and linked texts form groups.

Fingerprints within ``max_bits`` of each other agree on at least one of ``max_bits + 1`` bit segments,
so each is sent to one group per segment. A group is sorted by Gray rank, which puts similar patterns
side by side, and indexed: a node keeps the bits that all its fingerprints share, upper nodes the bits
that their children share. Two nodes whose shared bits differ too often are skipped with all below them.
Only different fingerprints enter the index, and nodes already known to be one component are skipped
too, so copies and dense groups cost no pairs.

Defined results: null, empty and white-space texts have fingerprint zero and are linked like any
other; documents with equal ids count as one document of the group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.components import components
from tonefield.llm.words import portions, split_words, sums
from tonefield.session import written
from tonefield.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
FAN = 16
#: Node pairs compared at a time, which bounds the memory of a task.
PAIRS = 1 << 18


def fingerprints(text: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its ``width``-word shingles, repeats included, as unsigned 64-bit."""
    words, ends = split_words(text)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")[0]
    data = joined.as_buffer().to_pybytes() if len(words) else b""
    at = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))  # where each word starts
    sizes = np.diff(ends)
    shingles = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    first = np.repeat(ends[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
    last = np.minimum(first + width, np.repeat(ends[1:], shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist())),
        dtype=np.uint64, count=len(first))
    of = np.append(0, np.cumsum(shingles))
    out = np.zeros(len(text), dtype=np.uint64)
    pair, one = np.uint64(0x0000000100000001), np.uint64(1)
    for bit in range(32):  # bits ``bit`` and ``bit + 32`` are counted in the two halves of one sum
        both = sums((hashes >> np.uint64(bit)) & pair, of)
        for half in (0, 32):
            count = ((both >> np.uint64(half)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            out |= np.where(2 * count > shingles, one << np.uint64(bit + half), np.uint64(0))
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of the components of a[i] and b[i]; ``root`` maps every item to its component's smallest."""
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked(codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of ``codes`` (different, in Gray order) the index of its component's first code."""
    n = len(codes)
    root = np.arange(n)
    near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits)
    _join(root, near, near + 1)
    # A level is (bits set in all codes below, bits that differ among them).
    levels = [(codes, np.zeros_like(codes))]
    while len(levels[-1][0]) > FAN:
        on, free = levels[-1]
        at = np.arange(0, len(on), FAN)
        all_on, any_on = np.bitwise_and.reduceat(on, at), np.bitwise_or.reduceat(on | free, at)
        levels.append((all_on, all_on ^ any_on))
    i, j = np.triu_indices(len(levels[-1][0]))
    work = [(len(levels) - 1, i, j)]
    while work:
        level, i, j = work.pop()
        if len(i) > PAIRS:
            work += [(level, i[PAIRS:], j[PAIRS:]), (level, i[:PAIRS], j[:PAIRS])]
            continue
        on, free = levels[level]
        keep = np.bitwise_count((on[i] ^ on[j]) & ~(free[i] | free[j])) <= max_bits
        i, j = i[keep], j[keep]
        if not level:
            _join(root, i, j)
            continue
        at = np.arange(0, n, FAN**level)
        low, high = np.minimum.reduceat(root, at), np.maximum.reduceat(root, at)
        done = (low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j])
        i, j = i[~done], j[~done]
        below = len(levels[level - 1][0])
        for at in range(0, len(i), PAIRS // FAN**2):
            step = np.arange(FAN)
            a = (i[at : at + PAIRS // FAN**2, None, None] * FAN + step[:, None]) + 0 * step
            b = (j[at : at + PAIRS // FAN**2, None, None] * FAN + step) + 0 * step[:, None]
            a, b = a.ravel(), b.ravel()
            inside = (a <= b) & (b < below)
            work.append((level - 1, a[inside], b[inside]))
    return root


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of ``codes`` (code, different) within ``max_bits`` bits."""
    segments = max_bits + 1
    cuts = [64 * k // segments for k in range(segments + 1)]
    keys = [
        F.shiftrightunsigned("code", a).bitwiseAND((1 << (b - a)) - 1) * segments + k
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a group that goes on in the next batch waits for it."""
        rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest_keys = np.append(rest_keys, batch["key"].to_numpy())
                rest = np.append(rest, batch["code"].to_numpy().view(np.uint64))
            if not len(rest):
                continue
            at = np.append(0, np.flatnonzero(np.diff(rest_keys)) + 1)
            ends = np.append(at[1:], len(rest))
            whole = len(at) - (batch is not None)
            a, b = [], []
            for low, high in zip(at[:whole].tolist(), ends[:whole].tolist()):
                if high - low > 1:
                    part = rest[low:high]
                    part = part[np.argsort(gray_rank(part))]
                    root = linked(part, max_bits)
                    other = np.flatnonzero(root != np.arange(len(part)))
                    a.append(part[other])
                    b.append(part[root[other]])
            kept = ends[whole - 1] if whole else 0
            rest_keys, rest = rest_keys[kept:], rest[kept:]
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    routed = codes.select("code", F.explode(F.array(*keys)).alias("key")).repartition("key").sortWithinPartitions("key")
    return routed.mapInArrow(groups, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` of the document's group.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text", 4 << 20):
                codes = fingerprints(batch["text"], width).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes)], names=["doc_id", "code"])

    marked = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, code long"), "simhash")
    first = marked.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = written(components(fingerprint_links(first.select("code"), max_bits)), "simhash")
    grouped = first.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", F.coalesce("root", "code").alias("root"), "first")
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(names, "root").select(F.col("code").alias("of"), "component_id")
    return marked.join(groups, F.col("code") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, that with the smallest ``doc_id``.

    A row without an id stays only if its whole group has none. Rows are told apart by a key of their own,
    written with them so that it stays the same.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "simhash")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
