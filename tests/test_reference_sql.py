"""Every job with a reference SQL statement agrees with it, row for row, on two data folders.

The statements restate each job's rules in DuckDB SQL, independently of the Spark code; the
rows are compared as multisets, floats to a relative 1e-6.
"""

from __future__ import annotations

import pytest

from tests.compare import compare
from tonefield.plans import ensembles, posts, scanner, scoring, training
from tonefield.plans.sql import reference_sql
from tonefield.streaming import jobs as streams

JOBS = {
    "scan_labeled_corpus": training.scan_labeled_corpus,
    "tokenize_scoring": training.tokenize_scoring,
    "tokenize_corpus": training.tokenize_corpus,
    "explode_words": scanner.explode_words,
    "drop_short_words": scanner.drop_short_words,
    "drop_stopwords": scanner.drop_stopwords,
    "extract_post_text": posts.extract_post_text,
    "post_rejects": posts.post_rejects,
    "word_count": scanner.word_count,
    "text_funnel": scanner.text_funnel,
    "top_words": scanner.top_words,
    "words_per_line": scanner.words_per_line,
    "scan_document_words": scanner.scan_document_words,
    "post_word_count": posts.post_word_count,
    "vocabulary_top": training.vocabulary_top,
    "vocabulary_first_seen": training.vocabulary_first_seen,
    "vocabulary_store": training.vocabulary_store,
    "encode_presence": training.encode_presence,
    "active_features": training.active_features,
    "encode_labels": training.encode_labels,
    "class_distribution": training.class_distribution,
    "build_samples": training.build_samples,
    "stratified_folds": training.stratified_folds,
    "holdout_split": training.holdout_split,
    "train_multinomial_nb": training.train_multinomial_nb,
    "train_bernoulli_nb": training.train_bernoulli_nb,
    "ensemble_spec_check": ensembles.ensemble_spec_check,
    "model_store": ensembles.model_store,
    "majority_vote": ensembles.majority_vote,
    "sentiment_share": scoring.sentiment_share,
    "topic_sentiment_share": scoring.topic_sentiment_share,
    "confusion_matrix": training.confusion_matrix,
    "confusion_normalized": training.confusion_normalized,
    "classification_report": training.classification_report,
    "document_quality_confusion": training.document_quality_confusion,
    "roc_auc": ensembles.roc_auc,
    "stream_source": streams.stream_source,
    "stream_track_filter": streams.stream_track_filter,
    "stream_publish": streams.stream_publish,
    "publish_tracked_posts": streams.publish_tracked_posts,
    "stream_classify": streams.stream_classify,
    "stream_sink": streams.stream_sink,
    "stream_word_count": streams.stream_word_count,
    "stream_sentiment_share": streams.stream_sentiment_share,
}


def test_every_statement_has_a_job():
    assert sorted(reference_sql()) == sorted(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, name):
    problems = compare(JOBS[name](spark, small_dir), small_dir, reference_sql()[name])
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    problems = compare(JOBS[name](spark, odd_dir), odd_dir, reference_sql()[name])
    assert not problems, problems
