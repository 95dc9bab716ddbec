"""How training sets are built: odd rows, and plans that do each step once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tonefield.operators.vocabulary import presence_features
from tonefield.plans import training

TERM_PATTERN = "{2,}"  # stands in a plan wherever terms are counted for a vocabulary


@pytest.fixture
def joined_plan(spark, monkeypatch):
    """Executed plans of everything that is checkpointed, the samples with their folds last."""
    plans, cut = [], training.cut_lineage

    def noted(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(training, "cut_lineage", noted)
    thresholds = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in thresholds:
        spark.conf.set(name, "-1")  # as for tables too large to be broadcast
    yield plans
    for name in thresholds:
        spark.conf.unset(name)


def _steps_above_features(plan: str) -> list[str]:
    """Plan steps between the join with the folds and the encoded samples."""
    lines = plan.split("== Initial Plan ==")[0].splitlines()
    end = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "features#" in line)
    start = max(i for i in range(end) if "Join" in lines[i])
    return lines[start + 1:end]


def test_review_features_are_shuffled_once(spark, tiny_dir, joined_plan):
    training.review_training_set(spark, tiny_dir)
    assert not [step for step in _steps_above_features(joined_plan[-1]) if "Exchange" in step or "Shuffle" in step]


@pytest.mark.parametrize("build", [training.review_training_set, training.document_training_set])
def test_terms_are_counted_once(spark, tiny_dir, joined_plan, build):
    build(spark, tiny_dir)
    assert TERM_PATTERN in joined_plan[0] and TERM_PATTERN not in joined_plan[-1]


def test_vocabularies_are_compared_on_one_reading_of_the_corpus(spark, tiny_dir, monkeypatch):
    reads, read = [], training.read_table
    monkeypatch.setattr(training, "read_table", lambda s, base, name: reads.append(name) or read(s, base, name))
    rows = {r["vocabulary"]: r for r in training.compare_vocabularies(spark, tiny_dir).collect()}
    assert sorted(reads) == ["review_files", "stop_words"]
    cells = training.confusion_matrix(spark, tiny_dir).collect()
    assert rows["top"]["n_correct"] == sum(r["n"] for r in cells if r["label"] == r["prediction"])


def test_repeated_review_ids_keep_a_row_for_every_label_and_fold(spark, tmp_path):
    rows = [(i, f"reviews/{'bad' if i % 2 else 'good'}/{i}.txt", f"plot {i}") for i in range(20)]
    rows += [(3, "reviews/bad/3.txt", "again"), (4, "reviews/bad/4.txt", None), (5, "reviews/bad/copy.txt", "plot 5")]
    spark.createDataFrame(rows, "review_id bigint, path string, body string").write.parquet(f"{tmp_path}/review_files.parquet")
    ts = training.review_training_set(spark, str(tmp_path))
    terms = {r["idx"]: r["term"] for r in ts.vocabulary.collect()}
    found = sorted((r["review_id"], r["label"], r["fold"], sorted(terms[i] for i in r["features"])) for r in ts.samples.collect())
    assert [r[0] for r in found] == sorted([*range(20), 4, 4, 4])
    assert next(r[3] for r in found if r[0] == 3) == ["again", "plot"]  # both bodies make one sample
    both = [r for r in found if r[0] == 4]
    assert {(r[1], tuple(r[3])) for r in both} == {(0, ()), (1, ("plot",))}
    assert sorted(r[2] for r in both if r[1] == 0) == sorted(r[2] for r in both if r[1] == 1)


def test_documents_without_known_tokens_keep_an_empty_row(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "x y"), (3, ""), (4, None), (1, "y d"), (None, "a")], "id int, text string")
    vocabulary = spark.createDataFrame([(0, "b"), (1, "c"), (2, "d"), (3, "a")], "idx int, term string")
    found = presence_features(docs, "id", F.split("text", " "), vocabulary).collect()
    assert {r["id"]: r["features"] for r in found} == {1: [0, 1, 2, 3], 2: [], 3: [], 4: [], None: [3]}
