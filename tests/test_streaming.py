"""Streaming jobs against their batch counterparts on the same tables."""

from __future__ import annotations

import datetime
import json
import time

from pyspark.sql import functions as F

from tonefield.plans import posts
from tonefield.streaming import jobs
from tonefield.streaming import posts as sp


def _rows(df):
    return sorted(tuple(r) for r in df.withColumn("payload", F.hex("payload")).collect())


def test_stream_rejects_equal_batch_rejects(spark, odd_dir):
    streamed = jobs.stream_rejects_output(spark, odd_dir)
    batch = posts.post_rejects(spark, odd_dir)
    assert streamed.columns == batch.columns
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_stream_word_count_equals_batch(spark, tiny_dir):
    streamed = {r["word"]: r["frequency"] for r in jobs.stream_word_count(spark, tiny_dir).collect()}
    batch = {r["word"]: r["frequency"] for r in posts.post_word_count(spark, tiny_dir).collect()}
    assert streamed == batch


def _post(offset, day, text):
    """A message made up for the test."""
    received = datetime.datetime(2026, 3, 1) + datetime.timedelta(days=day)
    return ("news", 0, offset, received, json.dumps({"text": text}))


def _add_file(spark, folder, messages):
    rows = spark.createDataFrame(
        messages, "topic string, partition_no int, msg_offset bigint, received_at timestamp, payload string"
    )
    rows.select("msg_offset", "partition_no", "topic", "received_at", "payload").coalesce(1).write.mode("append").parquet(folder)


def test_late_messages_and_late_copies_count_once_over_restarts(spark, tmp_path):
    feed, out = str(tmp_path / "post_feed.parquet"), str(tmp_path / "out")
    stops = spark.createDataFrame([("the",)], "word string")
    _add_file(spark, feed, [_post(1, 20, "the red fox"), _post(1, 20, "the red fox")])

    def run():
        source = sp.StreamSource(path=feed).read(spark)
        distinct = sp.distinct_stream(source)
        counts = sp.word_stream(sp.stream_texts(distinct), stops).groupBy("word").count()
        sp.run_to_end([
            sp.start_append(distinct.select("msg_offset"), f"{out}/sink", f"{out}/c1", True),
            sp.start_upsert(counts, f"{out}/table", ["word"], f"{out}/c2", True),
        ])

    run()
    # Ten days late, then a copy of a message from an earlier run.
    _add_file(spark, feed, [_post(2, 10, "red hen")])
    _add_file(spark, feed, [_post(1, 20, "the red fox"), _post(3, 21, "hen")])
    run()
    assert sorted(r[0] for r in sp.appended(spark, f"{out}/sink").collect()) == [1, 2, 3]
    table = {r["word"]: r["count"] for r in sp.keyed_table(spark, f"{out}/table", ["word"]).collect()}
    assert table == {"red": 2, "fox": 1, "hen": 2}


def test_keyed_table_survives_a_half_written_batch_and_keeps_full_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sp, "FULL_COPY_EVERY", 2)
    sink = str(tmp_path / "table")
    write = sp.upsert_batches(sink, ["k"])

    def batch(*rows):
        return spark.createDataFrame(rows, "k string, n int")

    write(batch(("a", 1), ("b", 1)), 0)
    batch(("a", 9)).write.parquet(f"{sink}/batch_id=1/attempt=died")
    write(batch(("a", 2)), 1)
    write(batch(("a", 7)), 1)  # a repeated batch id changes nothing
    write(batch(("c", 5)), 2)
    assert sorted(map(tuple, sp.keyed_table(spark, sink, ["k"]).collect())) == [("a", 2), ("b", 1), ("c", 5)]
    assert set(sp._committed_batches(spark, sink)) == {1, 2}


def test_track_rules_match_whole_phrases_once(spark):
    texts = spark.createDataFrame(
        [("t", 0, 1, "Big RED fox, red fox"), ("t", 0, 2, "red"), ("t", 0, 3, None)],
        "topic string, partition_no int, msg_offset bigint, text string",
    )
    rules = spark.createDataFrame(
        [(1, "a", " fox  red , big"), (2, "a", "RED"), (3, "b", ""), (4, "b", "hen, ,fox hen")],
        "rule_id bigint, topic string, track string",
    )
    found = sp.track_matches(texts, rules).select("msg_offset", "rule_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (1, 2), (2, 2)]
    payloads = sp.tracked_payloads(texts.withColumn("payload", texts.text), rules)
    assert sorted((r["msg_offset"], r["out_topic"]) for r in payloads.collect()) == [(1, "a"), (2, "a")]


def test_running_stream_stops_when_idle(spark, tiny_dir):
    request = sp.StopRequest()
    query, = jobs.stream_source(spark, tiny_dir, continuous=request)
    while not query.recentProgress:
        time.sleep(0.2)
    request.stop(query)
    assert not query.isActive and query.exception() is None


def test_stream_with_a_backlog_stops_after_its_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sp, "TRIGGER_INTERVAL", "0 seconds")
    feed, sink, checkpoint = (str(tmp_path / name) for name in ("post_feed.parquet", "sink", "checkpoint"))
    for offset in range(6):
        _add_file(spark, feed, [_post(offset, offset, "red fox")])
    source = sp.StreamSource(path=feed, options={"maxFilesPerTrigger": "1"})
    request, written = sp.StopRequest(), sp.append_batches(sink)
    begun = []

    def slow(batch, batch_id):  # the stop is asked for while the second batch is being written
        begun.append(batch_id)
        if batch_id == 1:
            request._asked.set()
            time.sleep(1)
        written(batch, batch_id)

    monkeypatch.setattr(sp, "append_batches", lambda *_: slow)
    query = sp.start_append(source.read(spark).select("msg_offset"), sink, checkpoint, False, stop=request)
    while len(begun) < 2:
        time.sleep(0.05)
    request.stop(query)
    assert not query.isActive and begun == [0, 1] and sp.appended(spark, sink).count() == 2
    monkeypatch.setattr(sp, "append_batches", lambda *_: written)
    sp.run_to_end([sp.start_append(source.read(spark).select("msg_offset"), sink, checkpoint, True)])
    assert sorted(r[0] for r in sp.appended(spark, sink).collect()) == list(range(6))
