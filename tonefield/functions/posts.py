"""Parsing post messages: the top-level ``text`` of one JSON object per payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Follows the payload, so that a payload which ends its surroundings early or holds more than one value shows.
_END = "end of payload"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _values(payload: Column, kind: str) -> Column:
    """The payload read as one JSON value of type ``kind``, in an array; null if it is not exactly one value."""
    return F.from_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')), f"array<{kind}>", _STRICT)


def _is_one_value(payload: Column) -> Column:
    values = _values(payload, "string")
    return F.coalesce((F.size(values) == 2) & (values[1] == _END), F.lit(False))


def _member(payload: Column, name: str) -> Column:
    """The top-level member ``name`` of an object, in its JSON type; of a repeated key the last one counts."""
    return F.when(_is_one_value(payload), F.from_json(payload, f"`{name}` variant", _STRICT)[name])


def parsed_text(payload: Column | str) -> Column:
    """The variant under the top-level ``text`` key, or null.

    It keeps its JSON type, so that a number or an object under ``text`` is not mistaken for a string.
    """
    return _member(F.col(payload) if isinstance(payload, str) else payload, "text")


def integer_member(payload: Column | str, name: str) -> Column:
    """The top-level member ``name`` if it is a whole number written without fraction or exponent."""
    value = _member(F.col(payload) if isinstance(payload, str) else payload, name)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def text_is_string(text_variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(text_variant) == "STRING", F.lit(False))


def text_value(text_variant: Column) -> Column:
    return F.variant_get(text_variant, "$", "string")


def reject_reason(payload: Column | str, text_variant: Column) -> Column:
    """Why a payload yields no text: ``empty``, ``malformed`` or ``no_text``; null when it does."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return (
        F.when(text_is_string(text_variant), F.lit(None).cast("string"))
        .when(p.isNull() | p.rlike(r"^\s*$"), "empty")
        .when(~_is_one_value(p), "malformed")
        .otherwise("no_text")
    )
