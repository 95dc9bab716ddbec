"""Text files as lines or whole documents.

A file table has ``file_id``, ``path`` and ``content`` (bytes). :func:`read_file_folder` builds one
from a folder with Spark's ``binaryFile`` source, so the same jobs run on a directory tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.decode import utf8_dropping, utf8_replacing
from tonefield.functions.text import split_lines


def read_file_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file under ``folder`` as ``file_id, path, content, modified_at``.

    ``file_id`` is a stable hash of the path, so repeated reads number files alike.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path"),
        F.col("content"),
        F.col("modificationTime").alias("modified_at"),
    )


def text_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``file_id, path, line_no, line``; blank lines kept, empty files give none.

    Bytes are decoded as UTF-8 with each invalid sequence replaced by U+FFFD; a byte-order mark
    stays at the start of line 1.
    """
    return files.select(
        "file_id",
        "path",
        F.posexplode(split_lines(utf8_replacing("content"))).alias("pos", "line"),
    ).select(
        "file_id", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def whole_documents(files: DataFrame) -> DataFrame:
    """One row per file: ``file_id, path, text`` with undecodable bytes dropped."""
    return files.select("file_id", "path", F.coalesce(utf8_dropping("content"), F.lit("")).alias("text"))
