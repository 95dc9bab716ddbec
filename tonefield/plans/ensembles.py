"""Ensemble jobs: spec checks, training and saving, votes, comparisons, curves.

``fitted_ensemble`` is the one place an ensemble is trained: it fits the members of a spec on
folds 2 to 5, saves the model with its vocabulary, seed and fold count as a new version of the
store entry for (corpus, spec, parameters) and returns the reloaded model. Scoring jobs call it
too, so they load the saved model when one exists and train only when none does.
"""

from __future__ import annotations

from pyspark.ml.classification import Classifier, DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield import store
from tonefield.operators import ensemble as ens
from tonefield.operators import evaluation as ev
from tonefield.operators import curves
from tonefield.operators.samples import DEFAULT_FOLDS, DEFAULT_SEED
from tonefield.operators.vocabulary import DEFAULT_SIZE
from tonefield.plans.training import TrainingSet, review_training_set
from tonefield.sources.tables import read_table

TOKEN_RULE = "word-or-punctuation runs; scoring: ASCII punctuation deleted, white-space split"


def _members(spark: SparkSession, data_dir: str, spec: str) -> list[ens.Member]:
    return ens.load_spec(read_table(spark, data_dir, "ensemble_members"), spec)


def _params(data_dir: str, spec: str, members: list[ens.Member], ts_seed: int, k: int, size: int) -> dict:
    """What a saved model depends on; an edited spec therefore never scores with an older model."""
    return {"corpus": f"{data_dir.rstrip('/')}/review_files.parquet", "spec": spec, "seed": ts_seed, "folds": k,
            "members": [[m.name, m.estimator] for m in members],
            "vocabulary_size": size, "token_rule": TOKEN_RULE, "test_fold": 1}


def train_and_save(spark: SparkSession, data_dir: str, spec: str, ts: TrainingSet | None = None) -> tuple[ens.Ensemble, str]:
    """Validate the spec, fit its members on folds 2 to 5, save a new version; return (model, path)."""
    members = _members(spark, data_dir, spec)
    ts = ts or review_training_set(spark, data_dir)
    fitted = ens.fit_members(members, ts.train(), ts.n_terms)
    params = _params(data_dir, spec, members, ts.seed, ts.k, ts.size)
    model = ens.Ensemble(fitted, ts.vocabulary, params)
    path = store.new_version(store.store_home(spark, "models", **params))
    model.save(path)
    store.commit(spark, path)
    return ens.Ensemble.load(spark, path), path


def fitted_ensemble(spark: SparkSession, data_dir: str, spec: str = "default") -> ens.Ensemble:
    """The saved model for this corpus and spec, trained and saved first if none is stored."""
    params = _params(data_dir, spec, _members(spark, data_dir, spec), DEFAULT_SEED, DEFAULT_FOLDS, DEFAULT_SIZE)
    latest = store.latest_version(spark, store.store_home(spark, "models", **params))
    if latest:
        return ens.Ensemble.load(spark, latest)
    return train_and_save(spark, data_dir, spec)[0]


# ---------------------------------------------------------------- specs and training

def ensemble_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every ensemble spec, with the first failing rule."""
    return ens.spec_check(read_table(spark, data_dir, "ensemble_members"))


def train_ensemble(spark: SparkSession, data_dir: str, spec: str = "default") -> DataFrame:
    """Fit every member of the spec on the training folds; one row per fitted member.

    The fits are saved under the members' names as the newest model of the spec, so scoring jobs
    use them from then on.
    """
    _members(spark, data_dir, spec)  # an invalid spec fails before any fit
    ts = review_training_set(spark, data_dir)
    n_train = ts.train().count()
    model, _ = train_and_save(spark, data_dir, spec, ts)
    rows = [(m.pos, m.name, m.estimator, m.description, n_train) for m in model.members]
    return spark.createDataFrame(
        rows, "member_pos int, member_name string, estimator string, description string, n_train bigint"
    )


def train_sentiment_model(spark: SparkSession, data_dir: str, spec: str = "default") -> DataFrame:
    """Train and save the voting ensemble; the reloaded model's votes on the held-out fold."""
    ts = review_training_set(spark, data_dir)
    model, _ = train_and_save(spark, data_dir, spec, ts)
    scored = model.with_votes(ts.test())
    return scored.select("review_id", "label", F.col("prediction").cast("int").alias("prediction"))


def train_custom_ensemble(spark: SparkSession, data_dir: str, classifier: Classifier | None = None) -> DataFrame:
    """A classifier of the caller's choice, by default a decision tree, votes with both Naive Bayes members.

    The ensemble is fitted on folds 2 to 5, saved with its vocabulary and reloaded. Returns every review with
    the members' labels and their majority.
    """
    classifier = classifier or DecisionTreeClassifier(maxDepth=8, seed=DEFAULT_SEED)
    members = [
        ens.Member(1, "mnb", "multinomial_nb", None),
        ens.Member(2, "bnb", "bernoulli_nb", None),
        ens.Member(3, "tree", type(classifier).__name__, None, classifier=classifier),
    ]
    ens.validate_members(members)
    ts = review_training_set(spark, data_dir)
    settings = {param.name: str(value) for param, value in classifier.extractParamMap().items()}
    params = _params(data_dir, "custom", members, ts.seed, ts.k, ts.size) | {"settings": settings}
    path = store.new_version(store.store_home(spark, "models", **params))
    ens.Ensemble(ens.fit_members(members, ts.train(), ts.n_terms), ts.vocabulary, params).save(path)
    store.commit(spark, path)
    split = F.when(F.col("fold") == 1, "test").otherwise("train").alias("split")
    return ens.Ensemble.load(spark, path).with_votes(ts.samples).select(
        "review_id", split, "label", *(F.col("votes")[m.name].alias(m.name) for m in members), F.col("prediction").cast("int"))


def _fit_in_memory(spark: SparkSession, data_dir: str, spec: str, ts: TrainingSet) -> ens.Ensemble:
    fitted = ens.fit_members(_members(spark, data_dir, spec), ts.train(), ts.n_terms)
    return ens.Ensemble(fitted, ts.vocabulary, {})


def majority_vote(spark: SparkSession, data_dir: str, spec: str = "nb_trio") -> DataFrame:
    """Votes of the spec's members on every held-out review and their majority."""
    ts = review_training_set(spark, data_dir)
    model = _fit_in_memory(spark, data_dir, spec, ts)
    return model.with_votes(ts.test()).select(
        "review_id", F.col("votes_for_1").cast("int"), F.col("n_members").cast("int"), F.col("prediction").cast("int")
    )


def model_store(spark: SparkSession, data_dir: str, spec: str = "nb_trio") -> DataFrame:
    """Save the fitted ensemble twice at one new location, reload it and score the held-out fold."""
    ts = review_training_set(spark, data_dir)
    model = _fit_in_memory(spark, data_dir, spec, ts)
    model.params = _params(data_dir, spec, model.members, ts.seed, ts.k, ts.size)
    path = store.new_version(store.store_home(spark, "models", **model.params))
    model.save(path)
    model.save(path)
    store.commit(spark, path)
    reloaded = ens.Ensemble.load(spark, path)
    return reloaded.with_votes(ts.test()).select("review_id", F.col("prediction").cast("int"))


# ---------------------------------------------------------------- comparisons on one fold

def _long_predictions(model: ens.Ensemble, rows: DataFrame, id_col: str) -> DataFrame:
    """``id, label, model, prediction`` for every member and ``ensemble``, scored in one pass."""
    scored = model.with_votes(rows)
    votes = F.map_concat("votes", F.create_map(F.lit("ensemble"), F.col("prediction")))
    return scored.select(id_col, "label", F.explode(votes).alias("model", "prediction"))


def _holdout_cells(spark: SparkSession, data_dir: str, spec: str) -> DataFrame:
    ts = review_training_set(spark, data_dir)
    model = _fit_in_memory(spark, data_dir, spec, ts)
    return ev.confusion_cells(_long_predictions(model, ts.test(), ts.id_col), ["model"])


def compare_models(spark: SparkSession, data_dir: str, spec: str = "nb_trio") -> DataFrame:
    """Classification reports of every member and the ensemble on the held-out fold."""
    return ev.classification_report(_holdout_cells(spark, data_dir, spec), ["model"])


def roc_auc(spark: SparkSession, data_dir: str, spec: str = "nb_trio") -> DataFrame:
    """Hard-label ROC point and area of every member and the ensemble."""
    return ev.roc_points(_holdout_cells(spark, data_dir, spec), ["model"])


def evaluate_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for the five default members and their vote; nothing is saved."""
    return compare_models(spark, data_dir, "default")


def evaluate_roc_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points for the five default members and their vote; nothing is saved."""
    return roc_auc(spark, data_dir, "default")


# ---------------------------------------------------------------- cross-validation and curves

def evaluate_kfold_roc(spark: SparkSession, data_dir: str, spec: str = "default") -> DataFrame:
    """Per model, fold ROC points from five refits, then the mean curve, band and areas."""
    ts = review_training_set(spark, data_dir)
    members = _members(spark, data_dir, spec)
    preds = curves.kfold_predictions(ts, members)
    cells = ev.confusion_cells(preds, ["model", "fold"])
    points = ev.roc_points(cells, ["model", "fold"])
    return ev.mean_roc_band(points, ["model"])


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curve of multinomial Naive Bayes: 50 training sizes, five folds."""
    ts = review_training_set(spark, data_dir)
    member = ens.Member(1, "mnb", "multinomial_nb", None)
    return curves.learning_curves(ts, [member]).drop("member_name")


def evaluate_learning_curves(spark: SparkSession, data_dir: str, spec: str = "default") -> DataFrame:
    """Learning curves of every member of the spec; nothing is saved."""
    ts = review_training_set(spark, data_dir)
    return curves.learning_curves(ts, _members(spark, data_dir, spec))
