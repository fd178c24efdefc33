"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_object(text: Column) -> Column:
    """The variant of a text that holds one JSON object and nothing else; null for any other text.

    The parser stops at the end of the first value, so text behind it shows only once the
    whole is put inside something else: no text closes both a list and an object too early.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & _type_of(listed).startswith("OBJECT"), listed)


def field(value: Column, name: str) -> Column:
    """A field of an object, as a variant; null if it is absent."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def kind_of(value: Column) -> Column:
    """``integer``, ``text``, ``boolean``, ``missing`` (absent or null) or ``other`` for a field."""
    told = _type_of(value)
    return (
        F.when(value.isNull() | (told == "VOID"), "missing")
        .when(told == "BIGINT", "integer")
        .when(told == "STRING", "text")
        .when(told == "BOOLEAN", "boolean")
        .otherwise("other")
    )
