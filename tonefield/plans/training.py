"""Training and evaluation jobs on the labelled review corpus (and the shared documents).

The corpus is read, tokenised and encoded once per job into a cached sample table
``id, label, features, order_key, fold``; every fit, fold and curve reads that table. Naive
Bayes fits are one counting pass; linear fits are batched passes over the same table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield import store
from tonefield.functions.text import corpus_tokens, scoring_tokens, vocabulary_terms
from tonefield.operators import ensemble as ens
from tonefield.operators import evaluation as ev
from tonefield.operators import samples as smp
from tonefield.operators import vocabulary as voc
from tonefield.operators.models import class_term_counts, fit_bernoulli_nb, fit_multinomial_nb, nb_table
from tonefield.operators.wordstats import english_stop_words
from tonefield.session import cut_lineage, written
from tonefield.sources import posts
from tonefield.sources.corpus import labeled_corpus
from tonefield.sources.tables import read_table


@dataclass
class TrainingSet:
    """A vocabulary and the encoded, fold-assigned samples built from it."""

    vocabulary: DataFrame
    n_terms: int
    samples: DataFrame
    id_col: str
    seed: int
    k: int
    size: int = voc.DEFAULT_SIZE

    def train(self, test_fold: int = 1) -> DataFrame:
        return self.samples.where(F.col("fold") != test_fold)

    def test(self, test_fold: int = 1) -> DataFrame:
        return self.samples.where(F.col("fold") == test_fold)


def _finish(docs: DataFrame, vocabulary: DataFrame, samples: DataFrame, keys: list[str], seed: int, k: int, size: int) -> TrainingSet:
    """Add folds to the samples and checkpoint them in the shared folder: every fit and fold reads them
    many times, a lost executor recomputes nothing upstream, and later plans stay small.

    ``keys`` are the columns, the id first, that the samples are already distributed by. Folds are joined on
    them, so that the features, by far the widest column, are not shuffled again.
    """
    id_col = keys[0]
    n_terms = vocabulary.count()
    samples = samples.persist()
    folds = smp.stratified_folds(samples, k, id_col).drop("label")
    if len(keys) > 1:
        # An id filed under several labels has a fold for each, and all of them count for each of its samples.
        folds = samples.select(*keys).join(folds, id_col)
    with_folds = cut_lineage(samples.join(folds, keys))
    samples.unpersist()
    docs.unpersist()
    return TrainingSet(vocabulary, n_terms, with_folds, id_col, seed, k, size)


def corpus(spark: SparkSession, data_dir: str, with_path: bool = False) -> DataFrame:
    return labeled_corpus(read_table(spark, data_dir, "review_files"), with_path=with_path)


def review_training_set(
    spark: SparkSession, data_dir: str, size: int = voc.DEFAULT_SIZE, seed: int = smp.DEFAULT_SEED, k: int = smp.DEFAULT_FOLDS,
    vocabulary: DataFrame | None = None, docs: DataFrame | None = None,
) -> TrainingSet:
    """Vocabulary (``vocabulary_top`` unless given), training tokens, seeded order and k stratified folds.

    ``docs`` is the persisted corpus if the caller has read it already; it is released here.
    """
    docs = docs or corpus(spark, data_dir).persist()
    vocabulary = cut_lineage(vocabulary or voc.vocabulary_top(docs, size))  # or encoding would count all terms again
    samples = smp.build_samples(docs, vocabulary, corpus_tokens("body"), "review_id", seed)
    return _finish(docs, vocabulary, samples, ["review_id", "label"], seed, k, size)


def document_training_set(
    spark: SparkSession, data_dir: str, size: int = voc.DEFAULT_SIZE, seed: int = smp.DEFAULT_SEED, k: int = smp.DEFAULT_FOLDS
) -> TrainingSet:
    """The shared documents labelled by ``quality``: labelled rows only, null text as empty."""
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull()), "doc_id")
        .select("doc_id", "text", F.col("quality").cast("int").alias("label"))
        .repartition(max(spark.sparkContext.defaultParallelism, 1), "doc_id")
        .persist()
    )
    vocabulary = cut_lineage(voc.vocabulary_top(docs, size, "text"))
    feats = voc.presence_features(docs, "doc_id", corpus_tokens("text"), vocabulary, keep=["label"])
    samples = feats.select("doc_id", "label", "features", smp.order_key("doc_id", seed).alias("order_key"))
    return _finish(docs, vocabulary, samples, ["doc_id"], seed, k, size)


# ---------------------------------------------------------------- corpus and features

def scan_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus files with the category named by their folder."""
    return corpus(spark, data_dir)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens of every corpus review."""
    return corpus(spark, data_dir).select("review_id", corpus_tokens("body").alias("tokens"))


def tokenize_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring tokens of every text request."""
    reqs = read_table(spark, data_dir, "score_requests").where(F.col("request_kind") == "text")
    return reqs.select("request_id", scoring_tokens("argument").alias("tokens"))


def vocabulary_top(spark: SparkSession, data_dir: str, size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """The most frequent corpus terms, indexed alphabetically."""
    return voc.vocabulary_top(corpus(spark, data_dir), size)


def vocabulary_first_seen(spark: SparkSession, data_dir: str, size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """The first distinct non-stop training tokens in corpus order."""
    stops = english_stop_words(read_table(spark, data_dir, "stop_words"))
    return voc.vocabulary_first_seen(corpus(spark, data_dir, with_path=True), stops, size)


def compare_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of multinomial Naive Bayes with each way to choose the vocabulary.

    The corpus is read, encoded and cut into folds once, with the terms of all vocabularies; each of them then
    keeps its own terms of the encoded reviews.
    """
    docs = corpus(spark, data_dir, with_path=True).persist()
    stops = english_stop_words(read_table(spark, data_dir, "stop_words"))
    counts = voc.term_counts(docs).persist()
    choices = {
        "top": voc.vocabulary_top(docs, counts=counts),
        "top_no_stopwords": written(voc.vocabulary_top(docs, stop_list=stops, counts=counts), "vocabularies"),
        "first_seen": voc.vocabulary_first_seen(docs, stops),
    }
    terms = None  # every term with its index in each vocabulary, null where it is missing
    for name, vocabulary in choices.items():
        indexed = vocabulary.select("term", F.col("idx").alias(name))
        terms = indexed if terms is None else terms.join(indexed, "term", "full")
    number = F.row_number().over(Window.orderBy("term")) - 1
    ts = review_training_set(spark, data_dir, vocabulary=terms.withColumn("idx", number), docs=docs)
    counts.unpersist()
    all_terms = ts.vocabulary.orderBy("idx").collect()
    report = None
    for name in choices:
        own = _own_terms(ts, [row[name] for row in all_terms])
        right = F.count_if(F.col("prediction") == F.col("label"))
        row = _mnb_test_predictions(own).agg(F.count(F.lit(1)).alias("n_test"), right.alias("n_correct")).select(
            F.lit(name).alias("vocabulary"), F.lit(own.n_terms).alias("n_terms"), "n_test", "n_correct",
            F.try_divide("n_correct", "n_test").alias("accuracy"))
        report = row if report is None else report.union(row)
    return report


def _own_terms(ts: TrainingSet, indices: list[int | None]) -> TrainingSet:
    """The training set with some of its terms: ``indices`` has the new index of every term, None to leave it out."""
    new_index = F.lit(np.array([-1 if i is None else i for i in indices], dtype="int32"))
    renumbered = F.filter(F.transform("features", lambda i: F.get(new_index, i)), lambda i: i >= 0)
    samples = ts.samples.withColumn("features", F.array_sort(renumbered))
    return replace(ts, n_terms=sum(i is not None for i in indices), samples=samples)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories to integer labels in sorted order."""
    return smp.encode_labels(corpus(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per category and label."""
    return smp.class_distribution(corpus(spark, data_dir))


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: label, presence features and seeded order key per review."""
    docs = corpus(spark, data_dir)
    vocabulary = voc.vocabulary_top(docs, voc.DEFAULT_SIZE)
    return smp.build_samples(docs, vocabulary, corpus_tokens("body"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the samples."""
    return review_training_set(spark, data_dir).samples.select("review_id", "label", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1 as the test set, the other folds as the training set."""
    return smp.holdout_split(review_training_set(spark, data_dir).samples)


def text_request_features(spark: SparkSession, data_dir: str, vocabulary: DataFrame) -> DataFrame:
    """``request_id, batch_id, classifier, features`` of every text request (scoring tokens)."""
    reqs = read_table(spark, data_dir, "score_requests").where(F.col("request_kind") == "text")
    return voc.presence_features(
        reqs, "request_id", scoring_tokens("argument"), vocabulary, keep=["batch_id", "classifier"]
    )


def encode_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary indices present in every text request."""
    vocabulary = voc.vocabulary_top(corpus(spark, data_dir))
    return text_request_features(spark, data_dir, vocabulary).select("request_id", "features")


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present vocabulary terms of every text request, one row each."""
    vocabulary = voc.vocabulary_top(corpus(spark, data_dir)).persist()
    feats = text_request_features(spark, data_dir, vocabulary)
    return voc.active_features(feats, "request_id", vocabulary)


# ---------------------------------------------------------------- Naive Bayes

def _nb_fit(ts: TrainingSet, kind: str, test_fold: int = 1):
    counts = class_term_counts(ts.train(test_fold), ts.n_terms)[()]
    return fit_multinomial_nb(counts) if kind == "multinomial_nb" else fit_bernoulli_nb(counts)


def train_multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes parameters fitted on folds 2 to 5."""
    ts = review_training_set(spark, data_dir)
    return nb_table(spark, _nb_fit(ts, "multinomial_nb"), ts.vocabulary)


def train_bernoulli_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli Naive Bayes parameters fitted on folds 2 to 5."""
    ts = review_training_set(spark, data_dir)
    return nb_table(spark, _nb_fit(ts, "bernoulli_nb"), ts.vocabulary)


def _mnb_test_predictions(ts: TrainingSet) -> DataFrame:
    model = _nb_fit(ts, "multinomial_nb")
    return ts.test().select(ts.id_col, "label", model.predict("features").alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion cells of multinomial Naive Bayes."""
    return ev.confusion_cells(_mnb_test_predictions(review_training_set(spark, data_dir)))


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells divided by their true-label totals."""
    return ev.normalised_cells(confusion_matrix(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary precision, recall, F1 and support of multinomial Naive Bayes."""
    return ev.classification_report(confusion_matrix(spark, data_dir))


def document_quality_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check on the shared documents: word-presence Naive Bayes predicting quality."""
    return ev.confusion_cells(_mnb_test_predictions(document_training_set(spark, data_dir)))


def kfold_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial Naive Bayes refitted per fold: each held-out fold's ROC point.

    Counts are taken once per (fold, label, term); a fold's training counts are the totals
    minus its own, so k fits cost one pass.
    """
    ts = review_training_set(spark, data_dir)
    predictions = _kfold_nb_predictions(ts, "multinomial_nb")
    cells = ev.confusion_cells(predictions, ["fold"])
    return ev.roc_points(cells, ["fold"]).select(F.col("fold").cast("int"), "fpr", "tpr", "auc")


def _kfold_nb_models(ts: TrainingSet, kind: str) -> dict:
    from tonefield.operators.models import ClassTermCounts

    per_fold = class_term_counts(ts.samples, ts.n_terms, ["fold"])
    labels = sorted({l for c in per_fold.values() for l in c.labels})
    import numpy as np

    def dense(c):
        n = np.zeros(len(labels))
        counts = np.zeros((len(labels), ts.n_terms))
        for i, l in enumerate(c.labels):
            n[labels.index(l)] = c.n[i]
            counts[labels.index(l)] = c.counts[i]
        return n, counts

    dense_by_fold = {g[0]: dense(c) for g, c in per_fold.items()}
    n_all = sum(d[0] for d in dense_by_fold.values())
    c_all = sum(d[1] for d in dense_by_fold.values())
    models = {}
    for fold in range(1, ts.k + 1):
        n_f, c_f = dense_by_fold.get(fold, (np.zeros(len(labels)), np.zeros((len(labels), ts.n_terms))))
        n_tr, c_tr = n_all - n_f, c_all - c_f
        present = n_tr > 0
        cnt = ClassTermCounts([l for l, p in zip(labels, present) if p], n_tr[present], c_tr[present])
        models[fold] = fit_multinomial_nb(cnt) if kind == "multinomial_nb" else fit_bernoulli_nb(cnt)
    return models


def _kfold_nb_predictions(ts: TrainingSet, kind: str) -> DataFrame:
    models = _kfold_nb_models(ts, kind)
    pred = None
    for fold, model in models.items():
        pred = model.predict("features") if pred is None else pred
        pred = F.when(F.col("fold") == fold, model.predict("features")).otherwise(pred)
    return ts.samples.select(ts.id_col, "fold", "label", pred.alias("prediction"))


def mean_roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated ROC curve of multinomial Naive Bayes on a 100-point grid."""
    return ev.mean_roc_band(kfold_roc(spark, data_dir))


# ---------------------------------------------------------------- linear members

def _linear_fit(ts: TrainingSet, loss: str, test_fold: int = 1):
    from tonefield.operators import linear
    from tonefield.operators.models import linear_scorer

    (w, b), = linear.fit_batched(ts.train(test_fold), ts.n_terms, [linear.Problem(loss)])
    return linear_scorer(w, b, loss)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, free intercept) on folds 2 to 5."""
    from tonefield.operators.models import linear_table

    ts = review_training_set(spark, data_dir)
    return linear_table(spark, _linear_fit(ts, "logistic"), ts.vocabulary)


def train_hinge_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge loss with L2 weight 1e-4 on folds 2 to 5."""
    from tonefield.operators.models import linear_table

    ts = review_training_set(spark, data_dir)
    return linear_table(spark, _linear_fit(ts, "hinge"), ts.vocabulary)


def train_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared hinge loss, C = 1, penalised intercept, on folds 2 to 5."""
    from tonefield.operators.models import linear_table

    ts = review_training_set(spark, data_dir)
    return linear_table(spark, _linear_fit(ts, "squared_hinge"), ts.vocabulary)


# ---------------------------------------------------------------- stored vocabulary

VOCABULARY_TOKEN_RULE = "lower-cased runs of two or more Unicode letters, digits or _"


def vocabulary_store(spark: SparkSession, data_dir: str, size: int = voc.DEFAULT_SIZE) -> DataFrame:
    """The corpus's stored vocabulary, rebuilt and replaced when size or token rule differ.

    A corpus has one entry. The rebuilt vocabulary becomes its newest version, the only one read.
    """
    params = {"size": size, "token_rule": VOCABULARY_TOKEN_RULE}
    home = store.store_home(spark, "vocabularies", corpus=f"{data_dir.rstrip('/')}/review_files.parquet")
    latest = store.latest_version(spark, home)
    if latest is None or json.loads(spark.read.parquet(f"{latest}/params").first()["params"]) != params:
        latest = store.new_version(home)
        voc.vocabulary_top(corpus(spark, data_dir), size).write.parquet(f"{latest}/terms")
        stored = spark.createDataFrame([(json.dumps(params),)], "params string")
        stored.coalesce(1).write.parquet(f"{latest}/params")
        store.commit(spark, latest)
    return spark.read.parquet(f"{latest}/terms").select(
        F.col("idx").cast("int"), "term", F.col("frequency").cast("long")
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's share of post texts beside its share of the corpus: large drifts mean a stale vocabulary."""
    post_texts = posts.extract_post_text(read_table(spark, data_dir, "post_feed")).select("text")
    sides = {"post": post_texts, "corpus": corpus(spark, data_dir).select(F.col("body").alias("text"))}
    terms = None
    for side, texts in sides.items():
        counted = texts.select(F.explode(vocabulary_terms("text")).alias("term")).groupBy("term").agg(
            F.count(F.lit(1)).alias(f"{side}_count"))
        terms = counted if terms is None else terms.join(counted, "term", "full")
    terms = written(terms.na.fill(0), "term-counts")
    totals = terms.agg(*[F.sum(f"{side}_count").alias(side) for side in sides]).first()
    shares = {f"{side}_share": F.col(f"{side}_count") / F.lit(float(totals[side] or 1)) for side in sides}
    known = vocabulary_store(spark, data_dir).select("term", F.lit(True).alias("known"))
    return terms.withColumns(shares).join(known, "term", "left").select(
        "term", "post_count", "corpus_count", "post_share", "corpus_share",
        (F.col("post_share") - F.col("corpus_share")).alias("drift"),
        F.coalesce("known", F.lit(False)).alias("in_vocabulary"),
    )
