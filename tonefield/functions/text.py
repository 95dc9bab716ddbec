"""Tokenisers and line helpers as Spark column expressions (Java regular expressions).

Java's ``\\w`` and ``\\s`` are ASCII-only, so the Unicode classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 printable ASCII characters that are neither letters, digits nor space.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
# One maximal run of characters that are not Unicode white space.
NON_SPACE_RUN = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]+"
# A maximal run of word characters, or of characters that are neither word nor white space.
WORD_OR_PUNCT_RUN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]+"
# A maximal run of two or more word characters: a vocabulary term.
TERM_RUN = r"[\p{L}\p{N}_]{2,}"
# ASCII white space: space, tab, LF, vertical tab, form feed, CR.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Everything that is neither an ASCII letter nor ASCII white space.
NOT_ASCII_LETTER_OR_SPACE = r"[^A-Za-z \t\n\x0B\f\r]"
# Line terminators: CRLF, lone CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def _text(col: Column | str) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def scoring_tokens(col: Column | str) -> Column:
    """Scoring tokens: delete ASCII punctuation, lower-case, split on white space runs."""
    cleaned = F.lower(F.regexp_replace(_text(col), ASCII_PUNCTUATION, ""))
    return F.regexp_extract_all(cleaned, F.lit(NON_SPACE_RUN), 0)


def corpus_tokens(col: Column | str) -> Column:
    """Training tokens: lower-cased runs of word characters and runs of other non-space characters."""
    return F.regexp_extract_all(F.lower(_text(col)), F.lit(WORD_OR_PUNCT_RUN), 0)


def vocabulary_terms(col: Column | str) -> Column:
    """Lower-cased runs of two or more word characters, the candidates for the vocabulary."""
    return F.regexp_extract_all(F.lower(_text(col)), F.lit(TERM_RUN), 0)


def ascii_words(col: Column | str) -> Column:
    """Keep ASCII letters and white space, lower-case, split on white space, drop empty pieces."""
    kept = F.lower(F.regexp_replace(_text(col), NOT_ASCII_LETTER_OR_SPACE, ""))
    return F.filter(F.split(kept, ASCII_SPACE_RUN), lambda w: w != "")


def whitespace_items(col: Column | str) -> Column:
    """Number of items when splitting at every ASCII white space run, empty items included."""
    return F.size(F.split(_text(col), ASCII_SPACE_RUN, -1))


def split_lines(col: Column | str) -> Column:
    """Lines of a text: LF, CRLF and CR end a line; a final terminator adds no empty line."""
    text = _text(col)
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )
