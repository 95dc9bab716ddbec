"""Streaming jobs over a data folder's ``post_feed`` log.

By default a job runs to the end of the available input under a new checkpoint folder in the shared
store, runs a second time from the same checkpoint to show that a restart adds nothing, and returns
the written output read back. With ``continuous``, a ``StopRequest``, it starts the same queries on the
10-second trigger and returns them running; the request's ``stop`` ends one between two batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tonefield.operators.wordstats import english_stop_words
from tonefield.plans.ensembles import fitted_ensemble
from tonefield.session import fresh_location
from tonefield.sources.tables import read_table
from tonefield.store import _fs
from tonefield.streaming import posts as sp

Output = DataFrame | list[StreamingQuery]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post log as a stream, whether it is a folder of files or a single file."""
    base, table = data_dir.rstrip("/"), "post_feed.parquet"
    fs, path, _ = _fs(spark, f"{base}/{table}")
    if fs.getFileStatus(path).isDirectory():
        return sp.StreamSource(path=f"{base}/{table}").read(spark)
    return sp.StreamSource(path=base, file_glob=table).read(spark)


def _run(
    start: Callable[[bool], list[StreamingQuery]], output: Callable[[], DataFrame], continuous: sp.StopRequest | None
) -> Output:
    if continuous:
        return start(False)
    for _ in range(2):
        sp.run_to_end(start(True))
    return output()


def _to_folder(spark: SparkSession, rows: Callable[[], DataFrame], continuous: sp.StopRequest | None) -> Output:
    """Append the stream that ``rows`` builds to a new folder."""
    out = fresh_location(spark, "streams")
    return _run(
        lambda now: [sp.start_append(rows(), f"{out}/sink", f"{out}/checkpoint", now, stop=continuous)],
        lambda: sp.appended(spark, f"{out}/sink"),
        continuous,
    )


def stream_source(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Subscribe with the declared schema and store every message unchanged."""
    return _to_folder(spark, lambda: _messages(spark, data_dir), continuous)


def stream_publish(
    spark: SparkSession, data_dir: str, kafka_options: dict | None = None, continuous: sp.StopRequest | None = None
) -> Output:
    """Forward each distinct message's raw payload, unchanged and without a key, to one output.

    The output is a folder, or the Kafka topic that ``kafka_options`` names (``topic`` and
    ``kafka.bootstrap.servers``).
    """
    def distinct():
        return sp.distinct_stream(_messages(spark, data_dir)).select(*sp.MESSAGE_KEY, "payload")

    if not kafka_options:
        return _to_folder(spark, distinct, continuous)
    out = fresh_location(spark, "streams")
    servers = {k: v for k, v in kafka_options.items() if k != "topic"}

    def start(now):
        values = distinct().select(F.encode("payload", "UTF-8").alias("value"))
        return [sp.start_append(values, "", f"{out}/checkpoint", now, "kafka", kafka_options, continuous)]

    return _run(
        start,
        lambda: spark.read.format("kafka").options(**servers, subscribe=kafka_options["topic"]).load(),
        continuous,
    )


def stream_track_filter(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Posts matching a keyword rule, one row per post and rule."""
    rules = read_table(spark, data_dir, "track_rules")
    return _to_folder(
        spark,
        lambda: sp.track_matches(sp.stream_texts(sp.distinct_stream(_messages(spark, data_dir))), rules),
        continuous,
    )


def publish_tracked_posts(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Raw payloads of matching posts, published once per matched rule topic."""
    rules = read_table(spark, data_dir, "track_rules")

    def tracked():
        texts = sp.stream_texts(sp.distinct_stream(_messages(spark, data_dir)), keep=("payload",))
        return sp.tracked_payloads(texts, rules)

    return _to_folder(spark, tracked, continuous)


def _classify(spark: SparkSession, data_dir: str, spec: str, continuous: sp.StopRequest | None) -> Output:
    """Classified posts in one folder, unusable messages with their reason in another beside it."""
    out = fresh_location(spark, "streams")
    score = sp.stream_scorer(fitted_ensemble(spark, data_dir, spec), spark)

    def start(now):
        messages = sp.distinct_stream(_messages(spark, data_dir))
        scored = score(sp.stream_texts(messages)).select(*sp.MESSAGE_KEY, "text", F.col("prediction").cast("int"))
        return [
            sp.start_append(scored, f"{out}/sink", f"{out}/checkpoint", now, stop=continuous),
            sp.start_append(sp.stream_rejects(messages), f"{out}/rejects", f"{out}/rejects_checkpoint", now, stop=continuous),
        ]

    return _run(start, lambda: sp.appended(spark, f"{out}/sink"), continuous)


def stream_classify(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Stateless scoring of every streamed post with the closed-form ensemble."""
    return _classify(spark, data_dir, "nb_trio", continuous)


def stream_sink(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Classified posts appended to a folder across restarts; rejects go to their own folder."""
    return _classify(spark, data_dir, "nb_trio", continuous)


def stream_rejects_output(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """The rejects folder on its own: unusable messages with their reason."""
    return _to_folder(spark, lambda: sp.stream_rejects(sp.distinct_stream(_messages(spark, data_dir))), continuous)


def stream_post_sentiment(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Posts scored with the saved five-member ensemble, with a rejects output."""
    return _classify(spark, data_dir, "default", continuous)


def stream_word_count(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Running word counts of post texts, upserted per micro-batch into a table keyed by word."""
    out = fresh_location(spark, "streams")
    stops = english_stop_words(read_table(spark, data_dir, "stop_words"))

    def start(now):
        texts = sp.stream_texts(sp.distinct_stream(_messages(spark, data_dir)))
        counts = sp.word_stream(texts, stops).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
        return [sp.start_upsert(counts, f"{out}/table", ["word"], f"{out}/checkpoint", now, continuous)]

    return _run(start, lambda: sp.keyed_table(spark, f"{out}/table", ["word"]), continuous)


def stream_sentiment_share(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Running counts per topic and predicted class, upserted per micro-batch; shares at the end."""
    out = fresh_location(spark, "streams")
    key = ["topic", "prediction"]
    score = sp.stream_scorer(fitted_ensemble(spark, data_dir, "nb_trio"), spark)

    def start(now):
        scored = score(sp.stream_texts(sp.distinct_stream(_messages(spark, data_dir))))
        counts = scored.groupBy(*key).agg(F.count(F.lit(1)).alias("n_posts"))
        return [sp.start_upsert(counts, f"{out}/table", key, f"{out}/checkpoint", now, continuous)]

    def shares():
        total = F.sum("n_posts").over(Window.partitionBy("topic"))
        return sp.keyed_table(spark, f"{out}/table", key).select(
            "topic", F.col("prediction").cast("int"), "n_posts", (F.col("n_posts") / total).alias("share")
        )

    return _run(start, shares, continuous)


def stream_sentiment_window(spark: SparkSession, data_dir: str, continuous: sp.StopRequest | None = None) -> Output:
    """Posts per topic, predicted class and 10-second window of arrival; late posts correct old windows."""
    out = fresh_location(spark, "streams")
    key = ["topic", "window_start", "prediction"]
    score = sp.stream_scorer(fitted_ensemble(spark, data_dir, "nb_trio"), spark)
    arrived = F.unix_micros("received_at")
    window_start = F.timestamp_micros(arrived - F.pmod(arrived, F.lit(10_000_000)))

    def start(now):
        scored = score(sp.stream_texts(sp.distinct_stream(_messages(spark, data_dir)), keep=("received_at",)))
        labelled = scored.select("topic", window_start.alias("window_start"), F.col("prediction").cast("int"))
        counts = labelled.groupBy(*key).agg(F.count(F.lit(1)).alias("n_posts"))
        return [sp.start_upsert(counts, f"{out}/table", key, f"{out}/checkpoint", now, continuous)]

    return _run(start, lambda: sp.keyed_table(spark, f"{out}/table", key), continuous)
