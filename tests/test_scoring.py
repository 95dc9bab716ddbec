"""Scoring jobs against each other and against hand-worked rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tonefield.operators.wordcloud import term_weights
from tonefield.plans import ensembles, scoring


@pytest.fixture(scope="module")
def votes(spark, small_dir):
    found = defaultdict(dict)
    for r in scoring.member_votes(spark, small_dir).collect():
        found[r["request_id"]][r["member_name"]] = r["prediction"]
    return found


def _requests(spark, data_dir, kind):
    rows = spark.read.parquet(f"{data_dir}/score_requests.parquet").where(F.col("request_kind") == kind)
    return {r["request_id"]: r for r in rows.collect()}


def test_majority_confidence_and_named_members_follow_the_votes(spark, small_dir, votes):
    requests = _requests(spark, small_dir, "text")
    assert set(votes) == set(requests) and all(len(v) == 5 for v in votes.values())
    majority = {i: Counter(v.values()).most_common(1)[0] for i, v in votes.items()}
    labels = {r["request_id"]: r["prediction"] for r in scoring.classify_documents(spark, small_dir).collect()}
    assert labels == {i: label for i, (label, _) in majority.items()}
    for r in scoring.vote_confidence(spark, small_dir).collect():
        assert (r["prediction"], r["confidence"]) == (majority[r["request_id"]][0], majority[r["request_id"]][1] / 5)
    named = {r["request_id"]: r for r in scoring.classify_with_member(spark, small_dir).collect()}
    assert set(named) == {i for i, r in requests.items() if r["classifier"] is not None}
    everything = {r["request_id"]: r for r in scoring.classify_text_requests(spark, small_dir).collect()}
    assert set(everything) == set(requests)
    for i, request in requests.items():
        member = request["classifier"]
        expected = labels[i] if member is None else votes[i].get(member)
        status = "ok" if expected is not None else "unknown_member"
        assert (everything[i]["status"], everything[i]["prediction"]) == (status, expected)
        if member is not None:
            assert (named[i]["status"], named[i]["prediction"]) == (status, expected)


def test_trained_ensemble_is_kept_by_name_and_accurate(spark, small_dir):
    fitted = ensembles.train_ensemble(spark, small_dir).collect()
    saved = ensembles.fitted_ensemble(spark, small_dir)
    assert saved.names == [r["member_name"] for r in fitted]
    scored = ensembles.train_sentiment_model(spark, small_dir).collect()
    assert sum(r["label"] == r["prediction"] for r in scored) >= 0.75 * len(scored)


def test_term_weights_by_group(spark):
    docs = spark.createDataFrame(
        [(1, "spam spam spam"), (None, "The cats saw a cat; 12 dogs"), (None, None), (2, "")], "batch int, text string"
    )
    stops = spark.createDataFrame([("the",), ("a",), ("saw",)], "word string")
    found = {(r["batch"], r["term"]): (r["frequency"], r["weight"]) for r in term_weights(docs, "text", stops, by=("batch",)).collect()}
    assert found == {(1, "spam"): (3, 1.0), (None, "cat"): (2, 1.0), (None, "dogs"): (1, 0.5)}


def test_frequent_neighbours_become_a_collocation(spark):
    docs = spark.createDataFrame([("new york",)] * 30 + [(f"word{i}x other{i}y",) for i in range(300)], "text string")
    stops = spark.createDataFrame([], "word string")
    top = term_weights(docs, "text", stops, k=1).collect()
    assert [tuple(r) for r in top] == [("new york", "bigram", 30, 1.0)]


def test_replies_are_counted_by_label(spark):
    rows = [(1, None, 1), (2, 1, 0), (3, 1, 1), (4, 1, 1), (5, 99, 0)]
    scored = spark.createDataFrame(rows, "post_id long, reply_to long, prediction int")
    assert {tuple(r) for r in scoring.reply_counts(scored).collect()} == {(1, 1, 3, 2, 1), (99, None, 1, 0, 1)}


def test_every_reply_in_the_feed_is_counted(spark, tiny_dir):
    latest = {}
    for r in spark.read.parquet(f"{tiny_dir}/post_feed.parquet").collect():
        try:
            post = json.loads(r["payload"] or "")
        except ValueError:
            continue
        if isinstance(post, dict) and isinstance(post.get("text"), str) and type(post.get("id")) is int:
            version = (r["received_at"], r["topic"], r["partition_no"], r["msg_offset"])
            this = (version, post.get("in_reply_to_status_id"))
            latest[post["id"]] = max(this, latest.get(post["id"], this), key=lambda x: x[0])
    replies = Counter(to for _, to in latest.values() if type(to) is int)
    found = scoring.reply_sentiment(spark, tiny_dir).collect()
    assert {r["post_id"]: r["n_replies"] for r in found} == replies
    assert all(r["n_positive"] + r["n_negative"] == r["n_replies"] for r in found)
    assert all((r["prediction"] is not None) == (r["post_id"] in latest) for r in found)
