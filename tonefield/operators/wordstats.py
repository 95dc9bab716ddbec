"""Document-scanner statistics: cleaned words, stop-word removal, counts and top words.

Every count derives from one word table; ``text_funnel`` computes all seven counts in a single
aggregation pass instead of one job per count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonefield.functions.text import ascii_words, whitespace_items
from tonefield.session import broadcast_if_small


def english_stop_words(stop_words: DataFrame, list_name: str = "english") -> DataFrame:
    """Distinct words of one stop list, as a one-column table ``word``."""
    return stop_words.where(F.col("list_name") == list_name).select("word").distinct()


def explode_words(lines: DataFrame, collapse_lines: bool = False) -> DataFrame:
    """``file_id, line_no, word_pos, word``: lower-case ASCII-letter words of each line.

    With ``collapse_lines`` a line is one word, all its letters run together; a line without letters is
    the empty word. Lines that differ only in case, spacing, digits and punctuation then give the same word.
    """
    words = F.array(F.lower(F.regexp_replace("line", "[^A-Za-z]", ""))) if collapse_lines else ascii_words("line")
    return lines.select(
        "file_id", "line_no", F.posexplode(words).alias("pos", "word")
    ).select("file_id", "line_no", (F.col("pos") + 1).cast("int").alias("word_pos"), "word")


def drop_short_words(words: DataFrame) -> DataFrame:
    """Words longer than one character; positions keep their gaps."""
    return words.where(F.length("word") > 1)


def drop_stopwords(words: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Words equal to no stop word (a size-checked broadcast anti-join)."""
    return words.join(broadcast_if_small(stop_list), "word", "left_anti").select(*words.columns)


def word_count(words: DataFrame) -> DataFrame:
    """``word, frequency``: a partial and a final hash aggregate."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def collapsed_line_count(lines: DataFrame) -> DataFrame:
    """``word, frequency, n_files``: how many lines, in how many files, collapse to each word."""
    by_file = explode_words(lines, collapse_lines=True).groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return by_file.groupBy("word").agg(F.sum("n").alias("frequency"), F.count(F.lit(1)).alias("n_files"))


def top_words(counts: DataFrame, k: int = 80) -> DataFrame:
    """``rank, word, frequency`` of the ``k`` most frequent words, ties by word.

    ``orderBy(...).limit(k)`` plans as a bounded top-k (TakeOrderedAndProject); the rank is
    numbered over those k rows only.
    """
    top = counts.orderBy(F.desc("frequency"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("frequency"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "frequency")


FUNNEL_STEPS = [
    (1, "lines"),
    (2, "words"),
    (3, "words_before_short_filter"),
    (4, "words_after_short_filter"),
    (5, "words_after_stopwords"),
    (6, "words_before_counting"),
    (7, "distinct_words"),
]


def text_funnel(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """The scanner's seven running counts, from lines read to distinct kept words.

    One pass: ``posexplode_outer`` keeps a row for lines without words, so the line count, the
    conditional word counts and the exact distinct count of kept words come from a single
    aggregation over the tagged words.
    """
    stops = broadcast_if_small(stop_list.withColumn("is_stop", F.lit(True)))
    tagged = (
        lines.select(F.posexplode_outer(ascii_words("line")).alias("pos", "word"))
        .join(stops, "word", "left")
        .select(
            "pos",
            "word",
            (F.length("word") > 1).alias("long"),
            F.coalesce("is_stop", F.lit(False)).alias("stop"),
        )
    )
    kept = F.col("long") & ~F.col("stop")
    row = tagged.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("lines"),
        F.count("word").alias("words"),
        F.count(F.when(F.col("long"), F.lit(1))).alias("long_words"),
        F.count(F.when(kept, F.lit(1))).alias("kept_words"),
        F.count_distinct(F.when(kept, F.col("word"))).alias("distinct_words"),
    )
    values = {
        "lines": "lines",
        "words": "words",
        "words_before_short_filter": "words",
        "words_after_short_filter": "long_words",
        "words_after_stopwords": "kept_words",
        "words_before_counting": "kept_words",
        "distinct_words": "distinct_words",
    }
    steps = F.array(
        *[
            F.struct(
                F.lit(step).alias("step"),
                F.lit(name).alias("statistic"),
                F.col(values[name]).cast("long").alias("value"),
            )
            for step, name in FUNNEL_STEPS
        ]
    )
    return row.select(F.inline(steps)).select(F.col("step").cast("int"), "statistic", "value")


def words_per_line(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, n_words``: items of the line split at ASCII white space runs."""
    return lines.select("file_id", "line_no", whitespace_items("line").cast("int").alias("n_words"))


def longest_lines(lines: DataFrame) -> DataFrame:
    """Every line whose item count equals the maximum over all lines (ties all kept).

    The maximum is a one-row aggregate joined back with a broadcast, so the lines are read twice
    but shuffled never.
    """
    counted = lines.select("file_id", "line_no", "line", whitespace_items("line").cast("int").alias("n_words"))
    top = counted.agg(F.max("n_words").alias("n_words"))
    return counted.join(F.broadcast(top), "n_words", "left_semi").select(
        "file_id", "line_no", "line", "n_words"
    )
