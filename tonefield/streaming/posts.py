"""Streaming post jobs: subscribe, filter by keyword rules, publish, classify, count.

The source is a broker topic (``format="kafka"`` with its options) or, offline, a folder of
Parquet message logs with the declared schema; nothing is inferred. Every query writes through a
checkpoint in the shared storage folder, so a restart resumes after the last committed batch
and neither loses nor repeats a message: folders and keyed tables commit one attempt per batch. A
``StopRequest`` ends a running query between two batches.

Redelivered copies (same topic, partition and offset) are dropped however late they or the message
arrive. The state for this holds one message key per message, never a payload; on a cluster, keep it
on disk with the RocksDB state store, which ``tonefield.session.build_session`` selects.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonefield.functions.posts import parsed_text, reject_reason, text_is_string, text_value
from tonefield.functions.text import ascii_words, corpus_tokens, scoring_tokens
from tonefield.operators import ensemble as ens
from tonefield.store import _fs, commit

POST_FEED_SCHEMA = "msg_offset bigint, partition_no int, topic string, received_at timestamp, payload string"
MESSAGE_KEY = ["topic", "partition_no", "msg_offset"]
TRIGGER_INTERVAL = "10 seconds"
# Every this many batches, a keyed table gets a full copy, so readers never go further back.
FULL_COPY_EVERY = 50


@dataclass
class StreamSource:
    """Where posts come from: ``format`` plus options (Kafka), or a folder of Parquet logs."""

    path: str | None = None
    format: str = "parquet"
    options: dict | None = None
    file_glob: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format).options(**(self.options or {}))
        if self.format == "kafka":
            raw = reader.load()
            return raw.select(
                F.col("offset").alias("msg_offset"),
                F.col("partition").alias("partition_no"),
                "topic",
                F.col("timestamp").alias("received_at"),
                F.col("value").cast("string").alias("payload"),
            )
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return reader.schema(POST_FEED_SCHEMA).load(self.path)


def distinct_stream(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(MESSAGE_KEY)


def stream_texts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    parsed = messages.withColumn("_text", parsed_text("payload"))
    cols = [*MESSAGE_KEY, text_value(F.col("_text")).alias("text"), *keep]
    return parsed.where(text_is_string(F.col("_text"))).select(*cols)


def stream_rejects(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn("_text", parsed_text("payload"))
    return parsed.where(~text_is_string(F.col("_text"))).select(
        *MESSAGE_KEY, reject_reason("payload", F.col("_text")).alias("reason"), "payload"
    )


# ---------------------------------------------------------------- keyword rules

def phrase_table(rules: DataFrame, label: list[str]) -> DataFrame:
    """``*label, phrases, phrase_no, anchor``: one row per phrase of each label (a rule or a topic).

    Tracks are lower-cased and split at commas into phrases and at white space into words. The
    anchor is a phrase's longest word: a post without it cannot match, so posts join on it.
    """
    split = F.transform(
        F.split(F.lower("track"), ","), lambda p: F.filter(F.split(p, r"[\s\p{Z}]+"), lambda w: w != "")
    )
    phrases = rules.select(*label, F.explode(split).alias("phrase")).where(F.size("phrase") > 0)
    grouped = phrases.groupBy(*label).agg(F.collect_set("phrase").alias("phrases"))
    longest = F.array_max(F.transform("phrase", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return grouped.select("*", F.posexplode("phrases").alias("phrase_no", "phrase")).select(
        *label, "phrases", "phrase_no", longest["word"].alias("anchor")
    )


def matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each post once per label of ``phrases`` with a phrase whose words all occur in its text."""
    tokens = texts.withColumn("_tokens", F.array_distinct(corpus_tokens("text")))
    met = tokens.withColumn("anchor", F.explode("_tokens")).join(phrases, "anchor")
    # A label can be met through several phrases; only its first matching phrase counts.
    holds = F.transform("phrases", lambda p: F.size(F.array_except(p, F.col("_tokens"))) == 0)
    return met.where(F.array_position(holds, True) == F.col("phrase_no") + 1)


def track_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """``topic, partition_no, msg_offset, rule_id, rule_topic`` for every post and matching rule."""
    named = rules.select("rule_id", F.col("topic").alias("rule_topic"), "track")
    return matches(texts, phrase_table(named, ["rule_id", "rule_topic"])).select(*MESSAGE_KEY, "rule_id", "rule_topic")


def tracked_payloads(texts_with_payload: DataFrame, rules: DataFrame) -> DataFrame:
    """``out_topic, topic, partition_no, msg_offset, payload``: each message once per matched topic."""
    named = rules.select(F.col("topic").alias("out_topic"), "track")
    return matches(texts_with_payload, phrase_table(named, ["out_topic"])).select("out_topic", *MESSAGE_KEY, "payload")


# ---------------------------------------------------------------- stateless scoring

def stream_scorer(model: ens.Ensemble, spark: SparkSession):
    """Encode texts with a ``CountVectorizerModel`` (hash lookups in the JVM, no shuffle, no
    state) and score them with the ensemble's column expressions."""
    vocab_rows = model.vocabulary.select("idx", "term").orderBy("idx").collect()
    terms = [r["term"] for r in vocab_rows]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_vec", binary=True)

    def score(texts: DataFrame) -> DataFrame:
        tok = texts.withColumn("_tokens", scoring_tokens("text"))
        vec = cv.transform(tok)
        feats = vec.withColumn("features", F.unwrap_udt("_vec")["indices"]).drop("_tokens", "_vec")
        return model.with_votes(feats)

    return score


# ---------------------------------------------------------------- running the queries

class StopRequest:
    """Asks running queries to stop. A query honours it between batches, however steady its backlog.

    ``guarded`` wraps what a query does with each batch. The batch in work is finished and committed; the
    next one ends the query before anything of it is written, so a restart begins with it.
    """

    def __init__(self) -> None:
        self._asked = threading.Event()

    def guarded(self, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def guard(batch: DataFrame, batch_id: int) -> None:
            if self._asked.is_set():
                raise InterruptedError("a stop was requested before this batch")
            write(batch, batch_id)

        return guard

    def stop(self, query: StreamingQuery, poll_seconds: float = 0.1) -> None:
        """Ask for the stop and wait until the query has ended; an idle query is ended at once."""
        self._asked.set()
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(poll_seconds)
        query.stop()
        failure = query.exception()
        if failure and "a stop was requested" not in str(failure):
            raise failure


def append_batches(sink: str, fmt: str = "parquet", options: dict | None = None):
    """``foreachBatch`` writer that appends each batch to a folder once, or sends it to a Kafka topic.

    Every attempt has its own folder and counts once it is committed; ``appended`` reads those.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if fmt == "kafka":
            batch.write.format(fmt).options(**(options or {})).save()
            return
        spark, folder = batch.sparkSession, f"{sink}/batch_id={batch_id}"
        fs, pattern, _ = _fs(spark, f"{folder}/attempt=*/_COMMITTED")
        if fs.globStatus(pattern):
            return
        attempt = f"{folder}/attempt={uuid.uuid4().hex}"
        batch.write.format(fmt).options(**(options or {})).save(attempt)
        commit(spark, attempt)

    return write


def appended(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that ``append_batches`` has committed to the folder ``sink``."""
    paths = _committed_batches(spark, sink, all_batches=True).values()
    return spark.read.option("basePath", sink).parquet(*paths).drop("batch_id", "attempt")


def _run_batches(df: DataFrame, write, checkpoint: str, available_now: bool, mode: str, stop: StopRequest | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(stop.guarded(write) if stop else write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.start()


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool, fmt: str = "parquet",
                 options: dict | None = None, stop: StopRequest | None = None) -> StreamingQuery:
    return _run_batches(df, append_batches(sink, fmt, options), checkpoint, available_now, "append", stop)


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def _committed_batches(spark: SparkSession, sink: str, all_batches: bool = False) -> dict[int, str]:
    """Folder of each batch's committed attempt, from the last full copy on unless all are wanted."""
    fs, pattern, _ = _fs(spark, f"{sink}/batch_id=*/attempt=*/_COMMITTED")
    folders = [status.getPath().getParent() for status in fs.globStatus(pattern) or []]
    found = {int(f.getParent().getName().split("=")[1]): f.toString() for f in folders}
    if all_batches:
        return found
    full = max((b for b in found if (b + 1) % FULL_COPY_EVERY == 0), default=0)
    return {b: path for b, path in found.items() if b >= full}


def keyed_table(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The latest value of every key over the upserted batches."""
    paths = list(_committed_batches(spark, sink).values())
    rows = spark.read.option("basePath", sink).parquet(*paths).drop("attempt")
    return _latest(rows, key)


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*key, "batch_id")]
    return rows.groupBy(*key).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def upsert_batches(sink: str, key: list[str]):
    """``foreachBatch`` writer: the changed keyed rows of each batch, committed once per batch id.

    Every attempt has its own folder, so a retry after a half-written attempt just writes again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _committed_batches(spark, sink)
        if batch_id in earlier:
            return
        if (batch_id + 1) % FULL_COPY_EVERY == 0 and earlier:
            old = keyed_table(spark, sink, key).withColumn("batch_id", F.lit(0))
            batch = _latest(old.unionByName(batch.withColumn("batch_id", F.lit(1))), key)
        attempt = f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.parquet(attempt)
        commit(spark, attempt)

    return write


def start_upsert(df: DataFrame, sink: str, key: list[str], checkpoint: str, available_now: bool,
                 stop: StopRequest | None = None) -> StreamingQuery:
    return _run_batches(df, upsert_batches(sink, key), checkpoint, available_now, "update", stop)


def word_stream(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Words of two or more letters that are not in ``stop_words`` (a column ``word``)."""
    words = texts.select(F.explode(ascii_words("text")).alias("word")).where(F.length("word") > 1)
    return words.join(stop_words, "word", "left_anti")
