"""Scoring jobs: label request texts, files, pages and posts with a saved ensemble.

The model is loaded once per job (``fitted_ensemble``); its members become column expressions,
so scoring is a projection over the encoded requests: no join with the model and no shuffle
beyond the one that gathers each request's vocabulary matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield.functions.text import ascii_words, scoring_tokens
from tonefield.operators import ensemble as ens
from tonefield.operators.vocabulary import presence_features
from tonefield.operators.wordcloud import term_weights as weighted_terms
from tonefield.operators.wordstats import drop_stopwords, english_stop_words
from tonefield.plans.ensembles import fitted_ensemble
from tonefield.session import written
from tonefield.sources import locators, posts
from tonefield.sources.files import whole_documents
from tonefield.sources.tables import read_table


def _text_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").where(F.col("request_kind") == "text")


def score_texts(model: ens.Ensemble, texts: DataFrame, key: str, text_col: str, keep: list[str]) -> DataFrame:
    """Encode ``text_col`` with scoring tokens and add the model's votes and majority."""
    feats = presence_features(texts, key, scoring_tokens(text_col), model.vocabulary, keep=keep)
    return model.with_votes(feats)


def _scored_requests(spark: SparkSession, data_dir: str, spec: str = "default") -> tuple[ens.Ensemble, DataFrame]:
    model = fitted_ensemble(spark, data_dir, spec)
    scored = score_texts(model, _text_requests(spark, data_dir), "request_id", "argument", ["batch_id", "classifier"])
    return model, scored


def _chosen(model: ens.Ensemble, classifier: F.Column) -> tuple[F.Column, F.Column]:
    """Status and prediction when a request names a member (null: the whole ensemble)."""
    known = classifier.isin(*model.names)
    status = F.when(classifier.isNull() | known, "ok").otherwise("unknown_member")
    prediction = F.when(classifier.isNull(), F.col("prediction")).when(known, F.col("votes")[classifier])
    return status, prediction.cast("int")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label of the saved ensemble for every text request."""
    _, scored = _scored_requests(spark, data_dir)
    return scored.select("request_id", F.col("prediction").cast("int"))


def member_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's label for every text request."""
    _, scored = _scored_requests(spark, data_dir)
    return scored.select("request_id", F.explode("votes").alias("member_name", "prediction")).select(
        "request_id", "member_name", F.col("prediction").cast("int")
    )


def vote_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label and the share of members that voted for it."""
    _, scored = _scored_requests(spark, data_dir)
    agree = F.size(F.filter(F.map_values("votes"), lambda v: v == F.col("prediction")))
    return scored.select(
        "request_id", F.col("prediction").cast("int"), (agree / F.col("n_members")).cast("double").alias("confidence")
    )


def classify_with_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming one member, scored by that member alone; unknown names are rejected."""
    model, scored = _scored_requests(spark, data_dir)
    named = scored.where(F.col("classifier").isNotNull())
    status, prediction = _chosen(model, F.col("classifier"))
    return named.select("request_id", "classifier", status.alias("status"), prediction.alias("prediction"))


def _terms(model: ens.Ensemble, scored: DataFrame, key: str) -> DataFrame:
    """Known terms of each scored row, in vocabulary index order (one small broadcast join)."""
    exploded = scored.select(key, F.explode("features").alias("idx"))
    vocab = F.broadcast(model.vocabulary.select("idx", "term"))
    return exploded.join(vocab, "idx").groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "term"))), lambda s: s["term"]).alias("terms")
    )


def write_batch_reports(spark: SparkSession, data_dir: str, scored: DataFrame, texts: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Per ``batch_id``: the share of each predicted class, and the word weights of its texts.

    Both are written in the storage folder (kinds ``request-shares`` and ``request-words``) and returned.
    """
    shares = with_cells(share_by(scored.where(F.col("prediction").isNotNull()), "batch_id", "n_requests"))
    stops = english_stop_words(read_table(spark, data_dir, "stop_words"))
    words = weighted_terms(texts, text_col, stops, by=("batch_id",))
    return written(shares, "request-shares"), written(words, "request-words")


def classify_text_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known terms and label of every text request, by the ensemble or the member it names."""
    model, scored = _scored_requests(spark, data_dir)
    scored = written(scored, "scored-requests")
    write_batch_reports(spark, data_dir, scored, _text_requests(spark, data_dir), "argument")
    status, prediction = _chosen(model, F.col("classifier"))
    terms = _terms(model, scored, "request_id")
    return scored.join(terms, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        prediction.alias("prediction"),
    )


def classify_locator_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve file and URL requests to text and label what resolved."""
    model = fitted_ensemble(spark, data_dir, "default")
    reqs = read_table(spark, data_dir, "score_requests")
    resolved = locators.resolve_sources(
        reqs, read_table(spark, data_dir, "fetched_pages"), read_table(spark, data_dir, "scan_files")
    ).join(reqs.select("request_id", "batch_id", "classifier"), "request_id")
    resolved = written(resolved, "resolved-requests")
    kept = ["batch_id", "source_kind", "source_id", "classifier"]
    scored = written(score_texts(model, resolved, "request_id", "text", kept), "scored-requests")
    ok = F.col("source_kind").isin("page", "file")
    write_batch_reports(spark, data_dir, scored.where(ok), resolved.where(ok), "text")
    status, prediction = _chosen(model, F.col("classifier"))
    return scored.select(
        "request_id",
        "source_kind",
        "source_id",
        F.when(ok, status).otherwise(F.col("source_kind")).alias("status"),
        F.when(ok, prediction).cast("int").alias("prediction"),
    )


def classify_page_requests_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label URL requests by their latest successful fetch, so a failed refetch hides no readable page."""
    model = fitted_ensemble(spark, data_dir, "default")
    reqs = read_table(spark, data_dir, "score_requests")
    found = locators.latest_readable_pages(reqs, read_table(spark, data_dir, "fetched_pages"))
    found = found.join(reqs.select("request_id", "classifier"), "request_id")
    scored = score_texts(model, found, "request_id", "text", ["fetch_id", "state", "classifier"])
    status, prediction = _chosen(model, F.col("classifier"))
    is_page = F.col("state") == "page"
    return scored.select(
        "request_id",
        "fetch_id",
        F.when(is_page, status).otherwise(F.col("state")).alias("status"),
        F.when(is_page, prediction).alias("prediction"),
    )


def scan_document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known terms and ensemble label of every scanned text file."""
    model = fitted_ensemble(spark, data_dir, "default")
    docs = whole_documents(read_table(spark, data_dir, "scan_files"))
    scored = written(score_texts(model, docs, "file_id", "text", ["path"]), "scored-files")
    return scored.join(_terms(model, scored, "file_id"), "file_id", "left").select(
        "file_id",
        "path",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.col("prediction").cast("int"),
    )


def share_by(scored: DataFrame, group: str, count_name: str) -> DataFrame:
    """Rows per (group, prediction) and their share of the group."""
    counts = scored.groupBy(group, "prediction").agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(group))
    return counts.select(
        group, F.col("prediction").cast("int"), count_name, (F.col(count_name) / total).cast("double").alias("share")
    )


def with_cells(shares: DataFrame) -> DataFrame:
    """Shares with their number of cells on a 200-cell grid."""
    return shares.withColumn("cells", F.bround(F.col("share") * 200, 0).cast("int"))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted class per request batch, scaled to a 200-cell grid."""
    model = fitted_ensemble(spark, data_dir, "nb_trio")
    scored = score_texts(model, _text_requests(spark, data_dir), "request_id", "argument", ["batch_id"])
    return with_cells(share_by(scored, "batch_id", "n_requests"))


def topic_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted class among the posts of every topic."""
    model = fitted_ensemble(spark, data_dir, "nb_trio")
    texts = posts.extract_post_text(read_table(spark, data_dir, "post_feed"))
    keyed = texts.withColumn("message", F.struct(*posts.MESSAGE_KEY))
    scored = score_texts(model, keyed, "message", "text", [])
    return share_by(scored.select(F.col("message.topic").alias("topic"), "prediction"), "topic", "n_posts")


def reply_counts(scored: DataFrame) -> DataFrame:
    """Replies by sentiment of every post that drew any, beside the post's own ``prediction``.

    ``scored`` has ``post_id, reply_to, prediction``. Replies are counted before the join, so a post with
    very many of them is no hot key; a post that is not in ``scored`` has a null prediction.
    """
    replies = scored.where(F.col("reply_to").isNotNull()).groupBy(F.col("reply_to").alias("post_id")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.count_if(F.col("prediction") == 0).alias("n_negative"),
    )
    own = scored.select("post_id", F.col("prediction").cast("int"))
    return replies.join(own, "post_id", "left").select("post_id", "prediction", "n_replies", "n_positive", "n_negative")


def reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative replies to every post that drew replies."""
    model = fitted_ensemble(spark, data_dir, "nb_trio")
    latest = written(posts.latest_posts(read_table(spark, data_dir, "post_feed")), "latest-posts")
    scored = written(score_texts(model, latest, "post_id", "text", ["reply_to"]).select("post_id", "reply_to", "prediction"), "scored-posts")
    return reply_counts(scored)


def topic_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and word, the share of negative posts among those with the word, beside the topic's own."""
    model = fitted_ensemble(spark, data_dir, "nb_trio")
    texts = posts.extract_post_text(read_table(spark, data_dir, "post_feed"))
    keyed = texts.select(F.struct(*posts.MESSAGE_KEY).alias("message"), "text")
    labels = written(score_texts(model, keyed, "message", "text", []).select(
        "message", (F.col("prediction") == 0).cast("long").alias("negative")), "scored-posts")
    # Words are joined to the labels afterwards, so that encoding does not carry them along.
    scored = keyed.join(labels, "message").select("message.topic", F.array_distinct(ascii_words("text")).alias("words"), "negative")
    words = scored.select("topic", "negative", F.explode("words").alias("word")).where(F.length("word") > 1)
    counts = words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("negative").alias("n_negative"))
    counts = drop_stopwords(counts, english_stop_words(read_table(spark, data_dir, "stop_words")))
    topics = scored.groupBy(F.col("topic").alias("of")).agg(F.avg("negative").alias("topic_negative_share"))
    return counts.join(topics, F.col("topic").eqNullSafe(F.col("of"))).select(
        "topic", "word", "n_posts", "n_negative", (F.col("n_negative") / F.col("n_posts")).alias("negative_share"),
        "topic_negative_share",
    )


def term_weights(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Word-cloud weights of the scanned text files: words and collocations, heaviest = 1."""
    docs = whole_documents(read_table(spark, data_dir, "scan_files"))
    return weighted_terms(docs, "text", english_stop_words(read_table(spark, data_dir, "stop_words")), k)
