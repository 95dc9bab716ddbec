"""Reports over scored posts, pages and files, against plain Python over the jobs they build on."""

from __future__ import annotations

from collections import Counter

import pytest

from tonefield.plans import posts, scoring, training
from tonefield.streaming import jobs


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_windows_and_topic_words_add_up_to_topic_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shares = {(r["topic"], r["prediction"]): r["n_posts"] for r in scoring.topic_sentiment_share(spark, data_dir).collect()}
    windows = Counter()
    for r in jobs.stream_sentiment_window(spark, data_dir).collect():
        windows[r["topic"], r["prediction"]] += r["n_posts"]
        assert r["window_start"] is None or r["window_start"].second % 10 == r["window_start"].microsecond == 0
    assert windows == shares
    exact = {r["word"] for r in posts.post_word_count(spark, data_dir).collect()}
    words = scoring.topic_sentiment_words(spark, data_dir).collect()
    assert {r["word"] for r in words} == exact
    for r in words:
        negative, positive = (shares.get((r["topic"], label), 0) for label in (0, 1))
        assert r["n_negative"] <= negative and r["n_posts"] - r["n_negative"] <= positive
        assert r["topic_negative_share"] == pytest.approx(negative / (negative + positive))


def test_page_requests_use_the_latest_readable_fetch(spark, small_dir):
    fetches = spark.read.parquet(f"{small_dir}/fetched_pages.parquet").collect()
    latest = {r["request_id"]: r for r in scoring.classify_locator_requests(spark, small_dir).collect()}
    urls = {r["fetch_id"]: r["url"] for r in fetches}
    found = scoring.classify_page_requests_latest(spark, small_dir).collect()
    assert found
    for r in found:
        other = latest[r["request_id"]]
        if other["source_kind"] == "page":
            assert (r["fetch_id"], r["status"], r["prediction"]) == (other["source_id"], other["status"], other["prediction"])
        elif other["source_kind"] == "unavailable":
            good = [(f["fetched_at"], f["fetch_id"]) for f in fetches
                    if f["url"] == urls[other["source_id"]] and f["status_code"] == 200 and f["html"] is not None]
            assert r["fetch_id"] == (max(good)[1] if good else None)
        else:
            assert (r["status"], r["fetch_id"]) == ("missing", None)


def test_every_file_is_scored(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/scan_files.parquet").count()
    rows = scoring.scan_document_sentiment(spark, small_dir).collect()
    assert len(rows) == files and all(r["prediction"] in (0, 1) and r["terms"] is not None for r in rows)


def test_vocabulary_drift_shares_add_up(spark, small_dir):
    rows = training.vocabulary_drift(spark, small_dir).collect()
    assert sum(r["post_share"] for r in rows) == pytest.approx(1) == sum(r["corpus_share"] for r in rows)
    stored = {r["term"]: r["frequency"] for r in training.vocabulary_store(spark, small_dir).collect()}
    assert {r["term"]: r["corpus_count"] for r in rows if r["in_vocabulary"]} == stored
