"""Near-duplicate documents by the registers of set sketches over word shingles.

Every shingle draws a number from an exponential distribution for each register, and a register keeps the
smallest draw of the whole set, rounded to a power of ``BASE`` and cut off at both ends. So the sketch of a union
is the larger of both values in each register, and two sets agree on a register about as often as they overlap.
Documents that agree on all registers of a band are candidates. From the registers in which two sketches are equal,
larger and smaller, together with the sizes of the sets, a likelihood tells whether the similarity asked for is
possible; if it is, the whole sets are compared.

Candidates are compared in two steps. First each document meets others in two of its bands, which joins most
groups. Then, in bands that still hold several groups, every document outside the largest meets all others there,
in blocks that are spread over the tasks. So copies and dense groups cost no pairs, and no candidate is left out.

At the threshold two documents share no band with a probability of 3 in a million, and the likelihood turns
down about as many. Shingles and sets are told apart by 64-bit hashes. Defined results: a text with fewer words than a
shingle is one shingle; null, empty and white-space texts have no shingles and are linked with nothing;
documents with equal ids count as one document of a group; a row without an id keeps none of its group's
places; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.components import components
from tonefield.llm.words import portions, split_words, sums
from tonefield.session import written
from tonefield.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 4, 80
#: Registers hold 1 - log_BASE(x) of the smallest draw x at rate RATE, from 0 to TOP.
BASE, RATE, TOP = 1.001, 20.0, 65535
BANDS, BAND_ROWS = 24, 4
REGISTERS = BANDS * BAND_ROWS
#: Log-likelihood by which the best similarity may beat the one asked for before a pair is turned down.
MARGIN = 10.0
#: Documents of a band that are compared with as many others at a time.
BLOCK = 512

_draw = np.random.default_rng(42)
_TURNS = _draw.integers(0, 1 << 64, REGISTERS, dtype=np.uint64)
_FACTORS = _draw.integers(0, 1 << 64, REGISTERS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_sets(text: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, sorted, and offsets that delimit the texts."""
    words, ends = split_words(text)
    coded = words.cast(pa.large_binary()).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    size, at = np.diff(ends), np.arange(len(word))
    hashes = np.zeros_like(word)
    for k in range(min(width, len(word))):
        hashes[: len(word) - k] = _mixed(hashes[: len(word) - k] + word[k:])
    starts = np.repeat(ends[1:], size) - at >= width
    for few in range(1, width):
        first = ends[:-1][size == few]
        whole = np.full(len(first), few, np.uint64)
        for k in range(few):
            whole = _mixed(whole + word[first + k])
        hashes[first], starts[first] = whole, True
    of = np.append(0, np.cumsum(sums(starts.astype(np.int64), ends)))
    hashes = hashes[starts]
    for a, b in zip(of[:-1].tolist(), of[1:].tolist()):
        hashes[a:b].sort()
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    new[of[:-1][np.diff(of) > 0]] = True
    return hashes[new], np.append(0, np.cumsum(sums(new.astype(np.int64), of)))


def sketches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The registers of each set, one row a set; an empty set has zeros."""
    least = np.full((len(ends) - 1, REGISTERS), np.iinfo(np.uint64).max)
    full = np.flatnonzero(np.diff(ends))
    at = 0
    while at < len(full):  # a portion of the sets at a time, small enough for the processor's cache
        to = max(at + 1, int(np.searchsorted(ends[full], ends[full[at]] + 32768)))
        some, part = full[at:to], hashes[ends[full[at]] : ends[full[to - 1] + 1]]
        for i in range(REGISTERS):
            least[some, i] = np.minimum.reduceat((part ^ _TURNS[i]) * _FACTORS[i], ends[some] - ends[some[0]])
        at = to
    draws = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    registers = np.clip(np.floor(1 - np.log(draws) / np.log(BASE)), 0, TOP).astype(np.uint16)
    registers[np.diff(ends) == 0] = 0
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One number for each band of each sketch."""
    return _mixed(registers.view(np.uint64).reshape(len(registers), BANDS) + np.arange(BANDS, dtype=np.uint64))


def possible(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether the set with sketch ``one`` can be ``percent`` similar to each of ``others``.

    The likelihood of a similarity depends jointly on how many registers are larger, smaller and equal.
    """
    larger, equal = (one > others).sum(1), (one == others).sum(1)
    smaller = REGISTERS - larger - equal
    u, v = size / (size + sizes), sizes / (size + sizes)
    slope = equal * (u * u + v * v) + larger * v * v + smaller * u * u
    best = (slope - np.sqrt(np.maximum(0, slope**2 - 4 * REGISTERS * equal * (u * v) ** 2))) / (2 * REGISTERS * u * v)
    asked = percent / 100

    def likelihood(similarity: np.ndarray | float) -> np.ndarray:
        shares = (u - v * similarity, v - u * similarity, similarity)
        return sum(n * np.log(np.maximum(share, 1e-9)) for n, share in zip((larger, smaller, equal), shares))

    fits = 100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)
    return fits & ((best >= asked) | (likelihood(best) - likelihood(asked) <= MARGIN))


def similar(one: np.ndarray, others: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Whether the Jaccard similarity of the sorted set ``one`` and each of ``others`` is ``percent`` at least."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def joining_links(
    group: np.ndarray, registers: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT
) -> tuple[list[int], list[int]]:
    """Links between rows that join all ``group`` values which similar sets connect.

    Groups are completed one after another, small ones first, and a row only meets rows of groups still open.
    """
    sizes = np.array([len(x) for x in sets])
    group = np.unique(group, return_inverse=True)[1]
    rows = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    open_ = np.ones(len(sets), dtype=bool)
    a, b = [], []
    for members in sorted(rows, key=len):
        if not open_[members[0]]:
            continue
        open_[members] = False
        waiting = members.tolist()
        while waiting:
            row = waiting.pop()
            other = np.flatnonzero(open_)
            if not len(other):
                return a, b
            other = other[possible(registers[row], sizes[row], registers[other], sizes[other], percent)]
            if len(other):
                other = other[similar(sets[row], [sets[i] for i in other], percent)]
            for i in other.tolist():
                if open_[i]:
                    a.append(row)
                    b.append(i)
                    open_[rows[group[i]]] = False
                    waiting += rows[group[i]].tolist()
    return a, b


def _by_unit(work: Callable[[pa.Table], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on the rows of each ``unit`` in turn; rows come sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            at = [0]
            if batch is not None:
                if not len(batch):
                    continue
                unit = batch["unit"].to_numpy()
                at = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist()]
                if rest and rest[-1]["unit"][0].as_py() == unit[0]:
                    at = at[1:]
                    rest.append(batch.slice(0, at[0] if at else len(batch)))
                    if not at:
                        continue
            if rest and (out := work(pa.Table.from_batches(rest))) is not None:
                yield out
            if batch is None:
                return
            for low, high in zip(at, at[1:]):
                if (out := work(pa.Table.from_batches([batch.slice(low, high - low)]))) is not None:
                    yield out
            rest = [batch.slice(at[-1])]

    return run


def _registers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def sketched(docs: DataFrame, width: int, sets: bool) -> DataFrame:
    """(doc_id, n, node, bands) of each row of ``docs``; with ``sets`` (node, n, registers, shingles) of those that have any.

    ``node`` is a hash of the whole set and null for an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text", 4 << 20):
                hashes, ends = shingle_sets(batch["text"], width)
                registers, n = sketches(hashes, ends), np.diff(ends)
                data = hashes.tobytes()
                shingles = [data[8 * a : 8 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                node = pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(n)).view(np.int64), mask=n == 0)
                if sets:
                    packed = pa.array([x.tobytes() for x in registers])
                    yield pa.RecordBatch.from_arrays(
                        [node, pa.array(n), packed, pa.array(shingles, pa.binary())],
                        names=["node", "n", "registers", "shingles"]).filter(pa.array(n > 0))
                else:
                    keys = pa.array(band_keys(registers).view(np.int64).ravel())
                    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * BANDS, pa.int32()), keys)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), node, bands], names=["doc_id", "n", "node", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "node long, n long, registers binary, shingles binary" if sets else "doc_id long, n long, node long, bands array<long>")


def shared_bands(marked: DataFrame) -> DataFrame:
    """(key, node, unit) for each band that several sets of ``marked`` (node, bands) share.

    A ``unit`` is a stretch of ``BLOCK`` of them at most. Rows are dealt by ranges, so a band that very
    many sets share is divided among tasks; a few rows at the edges of tasks may stand alone.
    """

    def crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        place, unit, shared = 0, 0, True  # of the last row, which waits for the next batch
        for batch in chain(batches, [None]):
            if batch is not None and not len(batch):
                continue
            if batch is not None:
                before = len(keys)
                keys, nodes = np.append(keys, batch["key"].to_numpy()), np.append(nodes, batch["node"].to_numpy())
            elif len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(nodes), pa.array([unit])], names=["key", "node", "unit"])
                return
            else:
                return
            rows = np.arange(len(keys))
            same = np.append(before > 0 and shared, keys[1:] == keys[:-1])  # as the row before
            new = ~np.append(before > 0, same[1:])
            start = np.maximum.accumulate(np.where(new, rows, 0))
            places = rows - start + np.where(start == 0, place if before else 0, 0)
            cut = new | (places % BLOCK == 0)
            names = _mixed(keys.view(np.uint64) ^ _mixed(nodes.view(np.uint64))).view(np.int64)
            if before:
                names[0], cut[0] = unit, True
            units = names[np.maximum.accumulate(np.where(cut, rows, 0))]
            if not before:
                same[0] = True  # the band may have begun in another task
            keep = same[:-1] | (keys[1:] == keys[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[:-1][keep]) for x in (keys, nodes, units)], names=["key", "node", "unit"])
            place, unit, shared = int(places[-1]), int(units[-1]), bool(same[-1])
            keys, nodes = keys[-1:], nodes[-1:]

    different = marked.filter("n > 0").select("node", "bands").distinct()
    rows = different.select(F.explode("bands").alias("key"), "node").repartitionByRange("key", "node")
    return rows.sortWithinPartitions("key", "node").mapInArrow(crowded, "key long, node long, unit long")


def _links(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join similar sets of each unit of ``units`` (unit, node, group_no)."""

    def work(rows: pa.Table) -> pa.RecordBatch | None:
        if len(rows) < 2:
            return None
        node = rows["node"].to_numpy()
        found = joining_links(
            rows["group_no"].to_numpy(), _registers(rows["registers"]),
            [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"].to_pylist()], percent)
        return pa.RecordBatch.from_arrays([pa.array(node[x]) for x in found], names=["a", "b"]) if found[0] else None

    dealt = units.join(sets, "node").select("unit", "node", "group_no", "registers", "shingles").repartition("unit")
    return dealt.sortWithinPartitions("unit").mapInArrow(_by_unit(work), "a long, b long")


def _open_units(bands: DataFrame, roots: DataFrame) -> DataFrame:
    """(unit, key, node, group_no, asks, answers): where sets of different groups still share a band.

    In each such band, blocks of sets outside its largest group meet blocks of all its sets.
    """
    rows = bands.select("key", "node").join(roots, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("group_no"))
    each = rows.groupBy("key", "group_no").agg(F.count("*").alias("n"))
    mixed = each.groupBy("key").agg(
        F.sum("n").alias("rows"), F.max(F.struct("n", "group_no")).alias("most"), F.count("*").alias("groups")).filter("groups > 1")
    mixed = mixed.select(
        "key", F.col("most.group_no").alias("largest"), F.ceil(F.col("rows") / BLOCK).alias("blocks"),
        F.ceil((F.col("rows") - F.col("most.n")) / BLOCK).alias("asking"))
    rows = rows.join(mixed, "key").selectExpr(
        "*", "group_no != largest as outside", "pmod(xxhash64(node), asking) as own", "pmod(xxhash64(node, 1), blocks) as block")
    return rows.withColumn("pair", F.explode(F.expr("""array_distinct(concat(
        transform(sequence(0, asking - 1), i -> i * blocks + block),
        if(outside, transform(sequence(0, blocks - 1), j -> own * blocks + j), array())))"""))).selectExpr(
        "xxhash64(key, pair) as unit", "key", "node", "group_no",
        "outside and pair div blocks = own as asks", "pair % blocks = block as answers")


def _promising(units: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``units`` that can be similar to one of another group there, as far as sketches tell.

    A pair counts only in the first band that it shares.
    """

    def work(rows: pa.Table) -> pa.RecordBatch | None:
        registers, n, group = _registers(rows["registers"]), rows["n"].to_numpy(), rows["group_no"].to_numpy()
        keys, key = band_keys(registers).view(np.int64), rows["key"][0].as_py()
        answers = rows["answers"].to_numpy()
        keep = np.zeros(len(rows), dtype=bool)
        for i in np.flatnonzero(rows["asks"].to_numpy()).tolist():
            other = np.flatnonzero(answers & (group != group[i]))
            other = other[possible(registers[i], n[i], registers[other], n[other], percent)]
            if len(other):
                first = (keys[other] == keys[i]).argmax(1)
                other = other[keys[i][first] == key]
                keep[other] = True
                keep[i] |= len(other) > 0
        found = rows.select(["unit", "node", "group_no"]).filter(pa.array(keep)).combine_chunks()
        return found.to_batches()[0] if len(found) else None

    dealt = units.join(sets.select("node", "n", "registers"), "node").repartition("unit").sortWithinPartitions("unit")
    return dealt.mapInArrow(_by_unit(work), "unit long, node long, group_no long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document of ``docs`` (doc_id, text).

    Sets of ``width``-word shingles are linked if their Jaccard similarity is ``percent`` at least.
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks that document.
    """
    marked = written(sketched(docs, width, sets=False), "sketches")
    bands = written(shared_bands(marked), "sketches")
    first = marked.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    wanted = first.join(bands.select("node").distinct(), "node", "left_semi").select(F.col("first").alias("wanted"))
    some = docs.join(wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("wanted")), "left_semi")
    sets = written(sketched(some, width, sets=True), "sketches")

    ends = bands.groupBy("node").agg(*(f(F.struct("key", "unit"))["unit"].alias(f.__name__) for f in (F.min, F.max)))
    units = ends.select(F.explode(F.array_distinct(F.array("min", "max"))).alias("unit"), "node", F.col("node").alias("group_no"))
    links = written(_links(units, sets, percent), "sketches")
    roots = written(components(links), "sketches")
    rest = _promising(_open_units(bands, roots), sets, percent)
    more = written(_links(rest, sets, percent), "sketches")
    if more.limit(1).count():
        roots = components(links.union(more))

    grouped = first.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first")
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = grouped.join(names, "root").select("node", "component_id")
    found = marked.filter("n > 0").join(groups, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = marked.filter("n = 0").selectExpr("doc_id", "n as n_shingles", "doc_id as component_id")
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one row a document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
