"""Text sources and tokenisers against plain-Python restatements on the odd-row tables."""

from __future__ import annotations

import html
import os
import re

import pandas as pd
import pytest
from tonefield.functions.text import ascii_words, corpus_tokens, scoring_tokens
from tonefield.operators.samples import encode_labels
from tonefield.operators.vocabulary import vocabulary_top
from tonefield.plans import scanner
from tonefield.sources.corpus import folder_corpus


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _py_lines(content: bytes | None) -> list[str]:
    text = (content or b"").decode("utf-8", errors="replace")
    if text == "":
        return []
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_scan_text_lines_matches_python_split(spark, request, folder):
    d = request.getfixturevalue(folder)
    files = _table(d, "scan_files")
    want = sorted(
        (int(f.file_id), i + 1, line) for f in files.itertuples() for i, line in enumerate(_py_lines(f.content))
    )
    got = sorted((r.file_id, r.line_no, r.line) for r in scanner.scan_text_lines(spark, d).collect())
    assert got == want


def test_scan_documents_drops_undecodable_bytes(spark, odd_dir):
    files = _table(odd_dir, "scan_files")
    want = {int(f.file_id): (f.content or b"").decode("utf-8", errors="ignore") for f in files.itertuples()}
    got = {r.file_id: r.text for r in scanner.scan_documents(spark, odd_dir).collect()}
    assert got == want


def test_longest_lines_are_all_ties_of_the_maximum(spark, odd_dir):
    lines = [r.asDict() for r in scanner.scan_text_lines(spark, odd_dir).collect()]
    counts = {(r["file_id"], r["line_no"]): len(re.split(r"[ \t\n\x0b\f\r]+", r["line"])) for r in lines}
    top = max(counts.values()) if counts else None
    want = sorted(k for k, v in counts.items() if v == top)
    got = scanner.longest_lines(spark, odd_dir).collect()
    assert sorted((r.file_id, r.line_no) for r in got) == want
    assert all(r.n_words == top for r in got)


# Made-up page fragments for the test: a comment, a script holding a tag, an attribute with ">",
# an unclosed style, and named and numeric references.
PAGES = [
    ("<p>a<!-- hidden --> b</p>", "a b"),
    ("<script>var x = '<p>';</script>Hi &amp; bye", "Hi & bye"),
    ('<a title="x>y">link</a>&#233;&eacute;', "linkéé"),
    ("before<style>p {color: red}", "before"),
    ("no markup", "no markup"),
    ("", ""),
]


# Made-up strings for the test, with tabs, Unicode spaces, accents and punctuation runs.
TEXTS = ["Hello, World!! It's\tfine", "  café olé -- 42nd_street ", "", "...!!!", "A b　c"]


def test_tokenisers_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select("i", scoring_tokens("t").alias("s"), corpus_tokens("t").alias("c"), ascii_words("t").alias("a")).collect()
    punct = re.compile(r"[!-/:-@\[-`{-~]")
    for r in rows:
        text = TEXTS[r.i]
        assert r.s == punct.sub("", text).lower().split()
        assert r.c == re.findall(r"\w+|[^\w\s]+", text.lower())
        assert r.a == [w for w in re.split(r"[ \t\n\x0b\f\r]+", re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", text).lower()) if w]


def test_collapsed_lines_count_lines_that_are_alike(spark, odd_dir):
    lines = pd.DataFrame([r.asDict() for r in scanner.scan_text_lines(spark, odd_dir).collect()])
    lines["word"] = [re.sub("[^A-Za-z]", "", line).lower() for line in lines["line"]]
    want = {word: (len(rows), rows["file_id"].nunique()) for word, rows in lines.groupby("word")}
    found = {r["word"]: (r["frequency"], r["n_files"]) for r in scanner.count_collapsed_lines(spark, odd_dir).collect()}
    assert found == want and "" in found


def test_category_folders_are_a_corpus(spark, tmp_path):
    # Files made up for the test; one lies outside every category, one is no text file.
    for path, text in {"pos/a b.txt": "good\n", "pos/b.txt": "fine", "neg/a b.txt": "bad", "c.txt": "x", "neg/c.log": "x"}.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    rows = folder_corpus(spark, str(tmp_path)).collect()
    assert sorted((r["category"], r["body"]) for r in rows) == [("neg", "bad"), ("pos", "fine"), ("pos", "good\n")]
    assert len({r["review_id"] for r in rows}) == 3
    labels = {r["category"]: r["label"] for r in encode_labels(folder_corpus(spark, str(tmp_path))).collect()}
    assert labels == {"neg": 0, "pos": 1}


def test_stop_words_make_room_in_the_vocabulary(spark):
    corpus = spark.createDataFrame([("the the the fox fox hen an",)], "body string")
    stops = spark.createDataFrame([("the",), ("an",), ("the",)], "word string")
    assert [r["term"] for r in vocabulary_top(corpus, 2).collect()] == ["fox", "the"]
    assert [tuple(r) for r in vocabulary_top(corpus, 2, stop_list=stops).collect()] == [(0, "fox", 2), (1, "hen", 1)]
