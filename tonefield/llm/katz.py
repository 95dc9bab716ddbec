"""Katz backoff language model of word pairs, and log-probabilities of documents.

A pair seen in training has its Good-Turing discounted share of its first word's count; the mass that
discounting frees goes to unseen pairs in proportion to their second word's own probability, with a
weight that makes each word's successors add up to one exactly. A word never seen in training is one
further word type.

Counts grow with the corpus, so no task or driver holds them all. Documents are cut into portions. A
portion sends the words and pairs that it needs to the tables' parts, once each, and each part counts
what all portions sent and answers them. Words are dealt out by hash. The pairs of one first word go to one
part, or to several once the word is frequent, so none grows without bound.

Defined results: a null or empty text is just its end; rows with equal ids are scored separately;
without training texts every word is the unseen type and has probability one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.words import portions, split_words, sums
from tonefield.session import written
from tonefield.sources.tables import read_table

#: Text of a portion, and of what one part of the tables answers for.
PORTION_BYTES, PART_BYTES = 12 << 20, 12 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: A word's pairs are split over one more part for each so many occurrences.
PAIRS_TOGETHER = 200_000
TOKEN_SCHEMA = "portion long, doc_ids array<long>, ends array<long>, training array<boolean>, words binary, tokens binary"
MESSAGE_SCHEMA = "part int, portion long, kind int, a binary, b binary, c binary, d binary"
COUNTS, WEIGHTS, PAIRS, SUCCESSORS, TOTALS = range(5)  # kinds of messages
END = np.uint64(xxhash.xxh64_intdigest(b""))
CODEC = pa.Codec("zstd", compression_level=6)
ODD = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of their first, second, ... bytes, after type and length."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    head = f"{values.dtype.str}{len(values)}".encode().ljust(16)
    return head + CODEC.compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    kind, n = np.dtype(data[:3].decode()), int(data[3:16])
    planes = CODEC.decompress(data[16:], decompressed_size=n * kind.itemsize, asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(kind.itemsize, n).T.copy().view(kind).ravel()


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def part_ends(ordered: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins and ends in hashes that are in ascending order."""
    part = ((ordered >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _messages(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 4
    names = ["part", "portion", "kind", "a", "b", "c", "d"]
    rows = [(*r, *[None] * (7 - len(r))) for r in rows]
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)


def tokenised(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, training) in portions: different words once, and places in them."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in portions(whole, "text", PORTION_BYTES):
                words, ends = split_words(batch["text"])
                words = words.dictionary_encode()
                hashes = [xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.large_binary()).to_pylist()]
                hashes, place = np.unique(np.array([*hashes, END], dtype=np.uint64), return_inverse=True)
                tokens = np.insert(place[words.indices.to_numpy()], ends[1:], place[-1]).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([portion]), *(pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), c) for c in (
                        batch["doc_id"], pa.array(ends[1:] + np.arange(1, len(ends))), batch["training"])),
                     pa.array([pack(hashes)]), pa.array([pack(tokens)])],
                    names=["portion", "doc_ids", "ends", "training", "words", "tokens"])
                portion += 1

    return docs.mapInArrow(coded, TOKEN_SCHEMA)


class Portion:
    """Words, tokens and pairs of a portion. A text's first word follows an end."""

    def __init__(self, row: dict) -> None:
        self.ids = row["doc_ids"]
        self.words, self.tokens = unpack(row["words"]), unpack(row["tokens"]).astype(np.int64)
        self.ends = np.append(0, np.array(row["ends"], dtype=np.int64))
        self.training = np.repeat(np.array(row["training"], dtype=bool), np.diff(self.ends))

    def counts(self) -> np.ndarray:
        return np.bincount(self.tokens[self.training], minlength=len(self.words)).astype(np.uint32)

    def pairs(self, count: np.ndarray, parts: int) -> tuple:
        """Different pairs in the order in which parts get them.

        Returns first and second word, training count, the hash that decides the part, and for each token
        the place of the pair that it ends.
        """
        before = np.append(0, self.tokens[:-1])
        before[self.ends[:-1]] = np.searchsorted(self.words, END)
        pair, place = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        seen = np.bincount(place[self.training], minlength=len(pair)).astype(np.uint32)
        first, second = pair // len(self.words), pair % len(self.words)
        splits = (count[first] // PAIRS_TOGETHER + 1).astype(np.uint64)
        group = _mixed(self.words[first] + ODD * ((self.words[second] >> np.uint64(20)) % splits))
        order = np.argsort(group, kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return first[order], second[order], seen[order], group[order], back[place]


def _each(rows: pa.Table, kind: int) -> list[dict]:
    return sorted((r for r in rows.to_pylist() if r["kind"] == kind), key=lambda r: (r["portion"] or 0, r["part"]))


def _gathered(rows: pa.Table, kind: int, column: str) -> np.ndarray:
    return np.concatenate([unpack(r[column]) for r in _each(rows, kind)])


def word_messages(tokens: DataFrame, parts: int) -> DataFrame:
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = Portion(row)
                counts, at = own.counts(), part_ends(own.words, parts)
                yield from _messages([
                    (p, row["portion"], COUNTS, pack(own.words[a:b]), pack(counts[a:b]))
                    for p, (a, b) in enumerate(zip(at, at[1:]))]).to_batches()

    return tokens.mapInArrow(sent, MESSAGE_SCHEMA)


def _totals(different: np.ndarray) -> bytes:
    """Tokens, types, and types with each count up to one above the discounted."""
    small = np.bincount(np.minimum(different, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
    return pack(np.array([different.sum(), np.count_nonzero(different), *small[1 : DISCOUNTED + 2]], dtype=np.int64))


def _count_words(rows: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    asked = _each(rows, COUNTS)
    words = [unpack(r["a"]) for r in asked]
    different, place = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([unpack(r["b"]) for r in asked]), minlength=len(different))
    return asked, different, counts, np.split(place, np.cumsum([len(w) for w in words])[:-1])


def count_words(rows: pa.Table) -> pa.Table:
    """Training counts of all words that portions ask a part about."""
    asked, _, counts, places = _count_words(rows)
    answers = [(r["part"], r["portion"], COUNTS, pack(counts[p].astype(np.uint32))) for r, p in zip(asked, places)]
    return _messages([*answers, (asked[0]["part"], None, TOTALS, _totals(counts))])


def discounts(totals: np.ndarray) -> np.ndarray:
    """Good-Turing factor of each count from 0 to ``DISCOUNTED + 1``; the last is 1 and holds for all above.

    Where the counts of counts are too few to give factors between 0 and 1, half an occurrence is taken off.
    """
    n = totals[1:].astype(float)  # n[r] is the number of types with count r
    out = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (good - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


class WordModel:
    """Probabilities of single words, with one type for all unseen words."""

    def __init__(self, totals: np.ndarray) -> None:
        self.tokens, self.types = int(totals[0]), int(totals[1])
        self.factors = discounts(totals)
        small = np.arange(1, DISCOUNTED + 1)
        free = float(((1 - self.factors[small]) * small * totals[2 : 2 + DISCOUNTED]).sum())
        self.all = self.tokens + (0 if free else 1)  # without rare words, one occurrence is set aside
        self.unseen = (free or 1.0) / self.all

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.factors) / self.all, self.unseen)


def pair_messages(portion: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """What a portion asks about pairs: groups of a first word, and in each group short hashes of second words."""
    row = portion.to_pylist()[0]
    own, count = Portion(row), _gathered(answers, COUNTS, "a")
    first, second, seen, group, _ = own.pairs(count, parts)
    at, out = part_ends(group, parts), []
    for p, (a, b) in enumerate(zip(at, at[1:])):
        if a == b:
            continue
        starts = np.append(0, np.flatnonzero(np.diff(group[a:b])) + 1)
        sizes = np.diff(np.append(starts, b - a)).astype(np.uint32)
        # Five bytes tell the second words of a group apart, as it has PAIRS_TOGETHER of them or so.
        short = own.words[second[a:b]] & np.uint64(0xFFFFFFFFFF)
        both = np.stack([seen[a:b], count[second[a:b]]]).ravel()
        out.append((p, row["portion"], PAIRS, pack(own.words[first[a:b][starts]]), pack(sizes), pack(short), pack(both)))
    return _messages(out)


def count_pairs(rows: pa.Table, parts: int, model: WordModel) -> pa.Table:
    """Training counts of the pairs that portions ask a part about, and sums for the first words."""
    asked = _each(rows, PAIRS)
    first = np.concatenate([np.repeat(unpack(r["a"]), unpack(r["b"])) for r in asked])
    short = np.concatenate([unpack(r["c"]) for r in asked])
    both = [unpack(r["d"]).reshape(2, -1) for r in asked]
    sizes = [b.shape[1] for b in both]
    seen, count = np.concatenate(both, axis=1)
    order = np.lexsort((short, first))
    new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(short[order]) != 0))
    at = np.flatnonzero(new)
    total = np.add.reduceat(seen[order].astype(np.int64), at)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    out = [(r["part"], r["portion"], PAIRS, pack(total[p].astype(np.uint32)))
           for r, p in zip(asked, np.split(place, np.cumsum(sizes)[:-1]))]
    out.append((asked[0]["part"], None, TOTALS, _totals(total)))
    # For each first word: its successors with each small count, and their probability as single words.
    trained = total > 0
    word, chance, total = first[order][at][trained], model(count[order][at][trained]), total[trained]
    if len(word):
        begin = np.append(0, np.flatnonzero(np.diff(word)) + 1)
        small = np.stack([np.add.reduceat((total == r).astype(np.int64), begin) for r in range(1, DISCOUNTED + 1)])
        chance, word = np.add.reduceat(chance, begin), word[begin]
        ends = part_ends(word, parts)
        out += [(p, None, SUCCESSORS, pack(word[a:b]), pack(small[:, a:b].ravel()), pack(chance[a:b]))
                for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    return _messages(out)


def backoff_weights(rows: pa.Table, sums_: pa.Table, factors: np.ndarray) -> pa.Table:
    """Backoff weight and factor for seen pairs of each word that portions ask a part about."""
    asked, different, counts, places = _count_words(rows)
    small, chance = np.zeros((DISCOUNTED, len(different))), np.zeros(len(different))
    for r in _each(sums_, SUCCESSORS):  # one word's sums may come from several parts
        at = np.searchsorted(different, unpack(r["a"]))
        small[:, at] += unpack(r["b"]).reshape(DISCOUNTED, -1)
        chance[at] += unpack(r["c"])
    sizes = np.arange(1, DISCOUNTED + 1)
    free = ((1 - factors[sizes]) * sizes) @ small
    whole = np.maximum(1, counts + (free == 0))  # without rare successors, one occurrence is set aside
    weight = np.where(counts > 0, np.where(free > 0, free, 1) / whole / np.maximum(1 - chance, 1e-12), 1.0)
    return _messages([
        (r["part"], r["portion"], WEIGHTS, pack(weight[p].astype(np.float32)), pack((1 / whole[p]).astype(np.float64)))
        for r, p in zip(asked, places)])


SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def document_scores(portion: pa.Table, answers: pa.Table, parts: int, model: WordModel, factors: np.ndarray) -> pa.Table:
    own, count = Portion(portion.to_pylist()[0]), _gathered(answers, COUNTS, "a")
    first, second, _, _, place = own.pairs(count, parts)
    seen = _gathered(answers, PAIRS, "a")
    weight, share = _gathered(answers, WEIGHTS, "a"), _gathered(answers, WEIGHTS, "b")
    chance = np.where(seen > 0, _discounted(seen, factors) * share[first], weight[first] * model(count[second]))
    single = np.log10((count + 1.0) / (model.tokens + model.types + 1))
    return pa.table({
        "doc_id": pa.array(own.ids, pa.int64()), "n_tokens": np.diff(own.ends),
        "n_known": sums((count > 0).astype(np.int64)[own.tokens], own.ends),
        "base_score": sums(single[own.tokens], own.ends), "score": sums(np.log10(chance)[place], own.ends)})


def _sum_totals(messages: DataFrame) -> np.ndarray:
    """Sum of what each part counted in all; a few numbers for each part."""
    rows = messages.filter(F.col("kind") == TOTALS).select("a").collect()
    return np.sum([unpack(r[0]) for r in rows] or [np.zeros(DISCOUNTED + 3, np.int64)], axis=0)


def score_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Scores of ``docs`` (doc_id, text, training) by a model of those in training, and its token count.

    ``base_score`` is the same sum for single words with add-one smoothing.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    parts = int(size // PART_BYTES) + 1
    tokens = written(tokenised(docs.select(F.col("doc_id").cast("long"), "text", "training")), "tokens")
    asked = word_messages(tokens, parts)
    words = written(asked.groupBy("part").applyInArrow(count_words, MESSAGE_SCHEMA), "word-counts")
    model = WordModel(_sum_totals(words))
    by_portion = tokens.groupBy("portion")
    pairs = by_portion.cogroup(words.filter("portion is not null").groupBy("portion")).applyInArrow(
        lambda a, b: pair_messages(a, b, parts), MESSAGE_SCHEMA)
    pairs = written(pairs.groupBy("part").applyInArrow(lambda t: count_pairs(t, parts, model), MESSAGE_SCHEMA), "pair-counts")
    factors = discounts(_sum_totals(pairs))
    weights = asked.groupBy("part").cogroup(pairs.filter(F.col("kind") == SUCCESSORS).groupBy("part")).applyInArrow(
        lambda a, b: backoff_weights(a, b, factors), MESSAGE_SCHEMA)
    answers = words.union(pairs).filter("portion is not null").union(weights)
    scores = by_portion.cogroup(answers.groupBy("portion")).applyInArrow(
        lambda a, b: document_scores(a, b, parts, model, factors), SCORE_SCHEMA)
    return scores, model.tokens


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("training", ~F.coalesce(held_out, F.lit(False)))
    scores, tokens = score_texts(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
