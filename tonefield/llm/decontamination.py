"""Benchmark passages in training documents, found through a positional inverted index.

Documents are indexed in portions. For each term that test items use, a portion's index holds the sorted
positions of the term in all its documents. A passage is looked up from its rarest term: the positions of
each further term, less its place in the passage, must meet those that are left. They must be equal for an
exact match, and within ``slack`` of the first term's for a match in proximity.

Test items are looked up in blocks of ``BLOCK_BYTES``, so what executors hold of them is bounded. Defined
results: null texts have no words and match nothing; a test item without an id marks words but is not
listed; rows of equal documents are listed separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.llm.words import LOWER_ALNUM, portions, split_words
from tonefield.session import written
from tonefield.sources.tables import read_table

WINDOW, SLACK = 10, 2
BLOCK_BYTES = 32 << 20
INDEX_SCHEMA = (
    "doc_ids array<long>, row_keys array<long>, n_words array<long>, terms array<int>, "
    "term_ends array<long>, positions array<int>"
)
MATCH_SCHEMA = (
    "doc_id long, row_key long, n_words long, "
    "matches array<struct<start: long, end: long, item_id: string, exact: boolean>>"
)


def windows(words: np.ndarray, size: int = WINDOW) -> Iterator[list[int]]:
    """All runs of ``size`` words (given as numbers), or the whole of a shorter text."""
    for i in range(max(1, len(words) - size + 1) if len(words) else 0):
        yield words[i : i + size].tolist()


def posting_index(docs: DataFrame, terms: pa.Array, slack: int = SLACK) -> DataFrame:
    """Index of ``docs`` (doc_id, text, row_key) for ``terms``, one row for each portion of documents.

    Positions go on from document to document, with a gap that no match can span.
    """
    gap = 2 * slack + 1

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text"):
                words, ends = split_words(batch["text"], LOWER_ALNUM)
                term = pc.index_in(words, terms).fill_null(-1).to_numpy(zero_copy_only=False)
                at = np.arange(len(words)) + np.repeat(np.arange(len(batch)) * gap, np.diff(ends))
                term, at = term[term >= 0], at[term >= 0]
                order = np.argsort(term.astype(np.uint16) if len(terms) < 1 << 16 else term, kind="stable")
                found, first = np.unique(term[order], return_index=True)
                columns = [batch["doc_id"], batch["row_key"], np.diff(ends), found.astype(np.int32),
                           np.append(first[1:], len(order))[: len(found)], at[order].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                    names=["doc_ids", "row_keys", "n_words", "terms", "term_ends", "positions"])

    return docs.mapInArrow(indexed, INDEX_SCHEMA)


def occurrences(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a passage starts, whether exactly, and the place of its rarest term.

    ``lists`` has its terms' positions in passage order. A start may lie before a document whose first words
    match nearly; the rarest term lies in the document itself.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    start = lists[order[0]] - order[0]
    exact = np.ones(len(start), dtype=bool)
    for k in order[1:]:
        other = lists[k] - k
        at = np.minimum(np.searchsorted(other, start - slack), len(other) - 1)
        near = np.abs(other[at] - start) <= slack
        start, exact = start[near], exact[near]
        if not len(start):
            break
        exact &= other[np.minimum(np.searchsorted(other, start), len(other) - 1)] == start
    return start, exact, start + order[0]


def phrase_matches(
    index: DataFrame, items: list[tuple[str | None, np.ndarray]], size: int = WINDOW, slack: int = SLACK
) -> DataFrame:
    """Matches of the windows of ``items`` (id, term numbers) for each document of ``index``.

    Executors hold four bytes a word of the items; windows are cut one at a time.
    """
    shared = index.sparkSession.sparkContext.broadcast(items)
    gap = 2 * slack + 1

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch[name][row].values.to_numpy(zero_copy_only=False) for name in batch.schema.names}
                ends = part["term_ends"]
                lists = {t: part["positions"][a:b] for t, a, b in zip(part["terms"].tolist(), np.append(0, ends), ends)}
                begins = np.cumsum(part["n_words"] + gap) - part["n_words"] - gap
                found: list[list[dict]] = [[] for _ in begins]
                for item, numbers in shared.value:
                    spans: dict[tuple[int, bool], list[int]] = {}  # the item's last span in each document
                    for run in windows(numbers, size):
                        if any(t not in lists for t in run):
                            continue
                        for start, exact, term_at in zip(*occurrences([lists[t] for t in run], slack)):
                            doc = int(np.searchsorted(begins, term_at, side="right")) - 1
                            low = max(0, int(start - begins[doc]))
                            high = min(int(start - begins[doc]) + len(run), int(part["n_words"][doc]))
                            last = spans.get((doc, bool(exact)))
                            if last and last["start"] <= low <= last["end"]:
                                last["end"] = max(last["end"], high)
                            else:
                                last = {"start": low, "end": high, "item_id": item, "exact": bool(exact)}
                                spans[doc, bool(exact)] = last
                                found[doc].append(last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["doc_ids"]), pa.array(part["row_keys"]), pa.array(part["n_words"]),
                     pa.array(found, pa.list_(pa.struct(
                         [("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string()), ("exact", pa.bool_())])))],
                    names=["doc_id", "row_key", "n_words", "matches"])

    return index.mapInArrow(matched, MATCH_SCHEMA)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its ``matches`` in ``benchmark`` (item_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row_key"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    blocks = size // BLOCK_BYTES + 1
    if blocks > 1:  # every block must find the same keys
        docs = written(docs, "documents")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        words, ends = split_words(rows["text"].combine_chunks(), LOWER_ALNUM)
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy()
        wanted = [(i, numbers[a:b]) for i, a, b in zip(rows["item_id"].to_pylist(), ends, ends[1:])]
        index = written(posting_index(docs, coded.dictionary, slack), "postings")
        found.append(phrase_matches(index, wanted, window, slack))
    if blocks == 1:
        return found[0].drop("row_key")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("row_key").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")).drop("row_key")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words and benchmark items of exact matches, per document; ``n_near`` counts items in proximity."""
    spans = F.expr("""aggregate(array_sort(filter(matches, m -> m.exact)), struct(0L as upto, 0L as n),
        (a, m) -> struct(greatest(a.upto, m.end) as upto, a.n + greatest(0L, m.end - greatest(a.upto, m.start)) as n),
        a -> a.n)""")
    items = F.expr("array_sort(array_distinct(transform(filter(matches, m -> m.exact and m.item_id is not null), m -> m.item_id)))")
    near = F.expr("array_distinct(transform(filter(matches, m -> not m.exact and m.item_id is not null), m -> m.item_id))")
    found = benchmark_matches(docs, benchmark).withColumns({"n_hit": spans, "items": items, "near": near})
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.array_except("near", "items")).cast("long").alias("n_near"))


def documents_against_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``.

    Only a row's text decides, so rows are looked up by its hash; ids may be missing or repeated.
    """
    key = F.xxhash64("text")
    found = contamination(docs.select(key.alias("doc_id"), "text"), benchmark)
    bad = found.filter("contaminated").select(F.col("doc_id").alias("__bad")).distinct()
    return docs.join(bad, key == F.col("__bad"), "left_anti")
