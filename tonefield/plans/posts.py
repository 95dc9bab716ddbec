"""Batch jobs over the post log: text extraction, rejects and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.functions.text import ascii_words
from tonefield.operators import sketches
from tonefield.operators import wordstats as ws
from tonefield.sources import posts
from tonefield.sources.tables import read_table


def extract_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level text of every distinct post message."""
    return posts.extract_post_text(read_table(spark, data_dir, "post_feed"))


def post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages without usable text, with the reason."""
    return posts.quarantine_posts(read_table(spark, data_dir, "post_feed"))


def post_words(texts: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Cleaned words of post texts without one-letter and stop words, one row per occurrence."""
    words = texts.select(F.explode(ascii_words("text")).alias("word"))
    return ws.drop_stopwords(words.where(F.length("word") > 1), stop_list)


def _post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = posts.extract_post_text(read_table(spark, data_dir, "post_feed"))
    return post_words(texts, ws.english_stop_words(read_table(spark, data_dir, "stop_words")))


def post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact word counts over all post texts."""
    return ws.word_count(_post_words(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct post words; repeated messages cannot change it."""
    texts = posts.post_texts(read_table(spark, data_dir, "post_feed"))
    stops = ws.english_stop_words(read_table(spark, data_dir, "stop_words"))
    return sketches.approx_distinct(post_words(texts, stops))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 80) -> DataFrame:
    """The ``k`` most frequent post words from a bounded-memory summary."""
    return sketches.frequent_words(_post_words(spark, data_dir), k)
