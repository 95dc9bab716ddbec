"""The labelled review corpus: files filed under ``reviews/<category>/<name>.txt``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.sources.files import read_file_folder, whole_documents
from tonefield.store import _fs

CORPUS_PATH = r"^reviews/([^/]+)/[^/]*\.txt$"


def labeled_corpus(
    review_files: DataFrame, path_pattern: str = CORPUS_PATH, with_path: bool = False
) -> DataFrame:
    """``review_id, category, body`` (and ``path``) for files whose path matches the corpus layout.

    The category is the parent folder as written. README files, ``.orig`` copies, lock files and
    other depths are left out; empty bodies and copies under several paths are kept.
    """
    cols = [
        "review_id",
        F.regexp_extract("path", path_pattern, 1).alias("category"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    ]
    if with_path:
        cols.append("path")
    return review_files.where(F.col("path").rlike(path_pattern)).select(*cols)


def folder_corpus(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """``review_id, category, body, path`` of text files sorted into category folders under ``folder``.

    The rows can be used wherever those of ``labeled_corpus`` can. A file's category is the name of its folder,
    which lies directly in ``folder``; files elsewhere are left out, and so are empty ones, which Spark's
    file source does not list.
    """
    fs, root, _ = _fs(spark, folder)
    inside = f"{fs.makeQualified(root).toString().rstrip('/')}/"
    place = F.split(F.substring("path", len(inside) + 1, 1 << 20), "/")
    files = whole_documents(read_file_folder(spark, folder, glob)).where(F.size(place) == 2)
    return files.select(F.col("file_id").alias("review_id"), place[0].alias("category"), F.col("text").alias("body"), "path")
