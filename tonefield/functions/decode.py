"""Decoding file bytes as UTF-8 inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_replacing(col: Column | str) -> Column:
    """UTF-8 text where each maximal invalid byte sequence becomes one U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def utf8_dropping(col: Column | str) -> Column:
    """UTF-8 text with every undecodable byte dropped and everything else unchanged."""
    return F.regexp_replace(utf8_replacing(col), "�", "")
