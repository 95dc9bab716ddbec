"""Token ids of documents in ORC files, ordered by document id.

Each file holds a range of document ids in ascending order. Integer run-length encoding packs the
ids, row indexes and Bloom filters on ``doc_id`` let a reader skip stripes, and ``part`` (the file's
place) with ``part_start`` (ids before the document in its file) give positions in the whole stream
without reading any ids.

Defined results: a null or empty text has only the end id; a null ``doc_id`` comes first; rows with
equal ids keep one row each; strings of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.llm.words import portions
from tonefield.session import fresh_location
from tonefield.sources.tables import read_table

END_ID = 2
#: Encoded pieces that a Python worker keeps, about 200 bytes each, before it starts anew.
KNOWN_PIECES = 800_000
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "10000"}
LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
MARKS = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: White space outside ASCII ends with these two or three bytes; no piece may begin after them.
WIDE_SPACE_LEADS = ((0xC2,), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple:
    """The tokenizer of a file, and ids of the pieces that this Python worker has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Places that byte-level BPE never merges across.

    They are where white space follows another character, and where a punctuation mark other than the
    apostrophe follows a letter.
    """
    space = SPACES[data]
    start = np.zeros(len(data), dtype=bool)
    start[1:] = space[1:] & ~space[:-1] & ~((data[:-1] >= 0x1C) & (data[:-1] <= 0x1F))
    at = np.flatnonzero(start)
    at = at[(data[at - 1] >= 0x80) & (at >= 3)]
    two, three = data[at - 2], data[at - 3]
    for lead in WIDE_SPACE_LEADS:
        start[at[two == lead[0] if len(lead) == 1 else (three == lead[0]) & (two == lead[1])]] = False
    start[:3] = False
    start[1:] |= LETTERS[data[:-1]] & MARKS[data[1:]]
    return start


def encode(texts: pa.Array, tokenizer, known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and offsets that delimit each text's ids.

    Texts are cut into pieces; only a piece that ``known`` lacks goes through the tokenizer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = offsets[0], offsets[-1]
    if low == high:
        return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
    start = piece_starts(np.frombuffer(data, dtype=np.uint8)[low:high])
    begins = offsets[:-1][np.diff(offsets) > 0] - low
    start[begins] = True
    at = np.append(np.flatnonzero(start), high - low)
    pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), data.slice(low))
    pieces = pieces.dictionary_encode()
    different = pieces.dictionary.to_pylist()
    if len(known) > KNOWN_PIECES:
        known.clear()
    new = [p for p in different if p not in known]
    for piece, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[piece] = array("i", encoding.ids).tobytes()
    packed = [known[p] for p in different]
    sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
    flat = np.frombuffer(b"".join(packed), dtype=np.int32)
    which = pieces.indices.to_numpy()
    counts = sizes[which]
    ends = np.append(0, np.cumsum(counts))
    shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
    ids = flat[np.arange(ends[-1]) + np.repeat(shift, counts)]
    return ids, ends[np.searchsorted(at, offsets - low)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending order of ``doc_id``."""
    tokenizer = tokenizer or default_tokenizer()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sent = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in portions(whole, "text", 8 << 20):
                ids, ends = encode(batch["text"], *_tokenizer(tokenizer))
                ids = np.insert(ids, ends[1:], end_id).astype(np.int32)
                ends = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.full(len(batch), part, np.int32)), pa.array(sent + ends[:-1]),
                     pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                sent += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(encoded, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        ids = lists.flatten().to_numpy().astype("<u4")
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["part_start"], pa.array(np.diff(ends)), pa.array(crc, pa.int64())],
            names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: start in the whole stream, ids, and their checksum."""
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    rows = files.select("doc_id", "part", "part_start", "ids").mapInArrow(
        _checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    totals = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("part").alias("of"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, F.col("part") == F.col("of")).select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as the files hold it."""
    return tokens_of(read_table(spark, data_dir, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    path = fresh_location(docs.sparkSession, "token-files")
    write_token_files(docs, path)
    return token_file_index(docs.sparkSession, path)
