"""The document scanner: lines and words of text files, stop-word removal and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonefield.operators import wordstats as ws
from tonefield.session import fresh_location
from tonefield.sources.files import text_lines, whole_documents
from tonefield.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_lines(read_table(spark, data_dir, "scan_files"))


def _stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ws.english_stop_words(read_table(spark, data_dir, "stop_words"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text file as lines, blank lines included."""
    return _lines(spark, data_dir)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text file whole, as UTF-8 with undecodable bytes dropped."""
    return whole_documents(read_table(spark, data_dir, "scan_files"))


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned word of every line."""
    return ws.explode_words(_lines(spark, data_dir))


def count_collapsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are alike but for case, spacing, digits and punctuation, with their number."""
    return ws.collapsed_line_count(_lines(spark, data_dir))


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words longer than one character."""
    return ws.drop_short_words(ws.explode_words(_lines(spark, data_dir)))


def drop_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words without one-letter and English stop words."""
    words = ws.drop_short_words(ws.explode_words(_lines(spark, data_dir)))
    return ws.drop_stopwords(words, _stop_list(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every cleaned word, no filtering."""
    return ws.word_count(ws.explode_words(_lines(spark, data_dir)))


def top_words(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """The ``k`` most frequent cleaned words."""
    return ws.top_words(ws.word_count(ws.explode_words(_lines(spark, data_dir))), k)


def text_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven running counts of a scan with stop-word removal."""
    return ws.text_funnel(_lines(spark, data_dir), _stop_list(spark, data_dir))


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space separated items of every line."""
    return ws.words_per_line(_lines(spark, data_dir))


def longest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines tied at the largest item count."""
    return ws.longest_lines(_lines(spark, data_dir))


def scan_document_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_k: int = 80
) -> DataFrame:
    """Full scan with stop-word removal: writes the word counts, the seven counts and the top
    words under ``output_dir`` (a new folder in the shared store by default) and returns the
    stored word counts.

    The lines are read and cleaned once; the kept-word table is written once and the counts,
    funnel and top words derive from it, so the input is scanned twice (words, funnel) at most.
    """
    out = output_dir or fresh_location(spark, "scans")
    lines = _lines(spark, data_dir)
    stops = _stop_list(spark, data_dir)
    kept = ws.drop_stopwords(ws.drop_short_words(ws.explode_words(lines)), stops)
    ws.word_count(kept).write.mode("errorifexists").parquet(f"{out}/word_count")
    counts = spark.read.parquet(f"{out}/word_count")
    ws.text_funnel(lines, stops).write.mode("errorifexists").parquet(f"{out}/funnel")
    ws.top_words(counts, top_k).write.mode("errorifexists").parquet(f"{out}/top_words")
    return counts
