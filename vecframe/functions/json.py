"""Typed reads of JSON text fields, through Spark's Variant type.

Values are taken only when their JSON type matches: a string where text is
wanted, an integer number where a bigint is wanted. ``"7"``, ``7.5`` or a
missing key give NULL instead of a coerced value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text to a Variant; NULL when the text is not one valid JSON value.

    The parser stops after the first value, so text behind it only shows when
    the value stands inside another: in an array a second value would fail, in
    an object a comma would.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(text))


def kind(v: Column, path: str = "$") -> Column:
    """JSON type name at ``path``: BIGINT, DOUBLE, DECIMAL(p,s), STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when the path is absent."""
    target = v if path == "$" else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    return kind(v, path).isNotNull()


def is_null(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "VOID", F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The JSON string at ``path``, else NULL."""
    return F.when(kind(v, path) == "STRING", F.variant_get(v, path, "string"))


def integer_at(v: Column, path: str) -> Column:
    """The JSON integer at ``path`` as bigint, else NULL (strings and fractions too)."""
    return F.when(kind(v, path) == "BIGINT", F.variant_get(v, path, "bigint"))


def number_at(v: Column, path: str) -> Column:
    """Any JSON number at ``path`` as double, else NULL."""
    k = kind(v, path)
    is_num = (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")
    return F.when(F.coalesce(is_num, F.lit(False)), F.variant_get(v, path, "double"))
