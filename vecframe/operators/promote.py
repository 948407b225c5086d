"""Frequent fields inside JSON objects as typed columns, with everything else kept beside them.

A field is a path of keys joined by dots. It gets the first type of ``TYPES`` that
fits its value in more than half of the objects. Values that fit move to the field's
column; all others, and text that is no object, stay in a rest column, so the
original values can be put together again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which they are tried.
TYPES = ("bigint", "double", "boolean", "string")


class Number(str):
    """A JSON number as it is written, so that no digit is lost."""

    def value(self) -> Decimal | None:
        try:
            return Decimal(self)
        except ArithmeticError:
            return None


def _object(pairs: list) -> dict:
    made = dict(pairs)
    if len(made) < len(pairs):
        raise ValueError("repeated key")
    return made


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def parsed(text: str | None) -> dict | None:
    """The JSON object of a text; None for other text, repeated keys and nesting beyond Python's depth."""
    try:
        value = json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant, object_pairs_hook=_object)
        dumped(value)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def dumped(value, number=str) -> str:
    """JSON text with numbers as ``number`` writes them."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{dumped(v, number)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(dumped(v, number) for v in value) + "]"
    return number(value) if isinstance(value, Number) else json.dumps(value)


def as_type(value, name: str):
    """The value as a column of this type holds it, or None when it doesn't fit."""
    if isinstance(value, Number):
        exact = value.value()
        if exact is None:
            return None
        if name == "bigint" and -2 ** 63 <= exact < 2 ** 63 and exact == int(exact):
            return int(exact)
        if name == "double" and math.isfinite(float(value)) and Decimal(repr(float(value))) == exact:
            return float(value)
    elif isinstance(value, bool):
        return value if name == "boolean" else None
    elif isinstance(value, str) and name == "string":
        # half a surrogate pair can't be stored as text
        return value if value.isascii() or not any("\ud800" <= c <= "\udfff" for c in value) else None
    return None


def _fields(value: dict, path: str = "") -> Iterator[tuple[str, object]]:
    for key, inner in value.items():
        if key and "." not in key and as_type(key, "string") is not None:
            yield path + key, inner
            if isinstance(inner, dict):
                yield from _fields(inner, f"{path}{key}.")


def frequent_fields(df: DataFrame, column: str) -> DataFrame:
    """(field, column_type, typed_rows, rest_rows) of the fields to promote."""
    @F.udf("array<struct<field: string, fits: array<int>>>", useArrow=True)
    def found(text):
        value = parsed(text)
        # the entry without a field counts the object
        return None if value is None else [(None, [0] * len(TYPES))] + [
            (path, [int(as_type(v, t) is not None) for t in TYPES]) for path, v in _fields(value)]

    entries = df.select(F.explode(found(column)).alias("e")).select("e.*")
    counts = entries.groupBy("field").agg(F.count("*").alias("rows"), *[F.sum(F.col("fits")[i]).alias(t) for i, t in enumerate(TYPES)]).checkpoint()
    objects = counts.where(F.col("field").isNull()).select("rows").first()
    half = F.lit(objects.rows / 2 if objects else 0)
    column_type = F.coalesce(*[F.when(F.col(t) > half, t) for t in TYPES])
    typed = F.coalesce(*[F.when(F.col(t) > half, F.col(t)) for t in TYPES])
    return (counts.where(F.col("field").isNotNull() & column_type.isNotNull())
            .select("field", column_type.alias("column_type"), typed.alias("typed_rows"), (F.col("rows") - typed).alias("rest_rows")))


def column_names(fields: list[tuple[str, str]]) -> list[str]:
    """A column for each (field, type); the number keeps fields apart that differ in case or signs only."""
    return [f"attr{i}_" + "".join(c if c.isascii() and c.isalnum() else "_" for c in field) for i, (field, _) in enumerate(fields)]


def promote(df: DataFrame, column: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Replace a JSON column by one typed column for each (field, type) and the column ``<column>_rest``."""
    names = column_names(fields)
    schema = ", ".join([*[f"{n}: {t}" for n, (_, t) in zip(names, fields)], f"{column}_rest: string"])

    @F.udf(f"struct<{schema}>", useArrow=True)
    def split(text):
        value, taken = parsed(text), []
        for field, column_type in fields:
            *parents, last = field.split(".")
            inner = value
            for key in parents:
                inner = inner.get(key) if isinstance(inner, dict) else None
            fit = as_type(inner.get(last), column_type) if isinstance(inner, dict) else None
            if fit is not None:
                del inner[last]
            taken.append(fit)
        return (*taken, text if value is None else dumped(value))

    return df.withColumn("_split", split(column)).drop(column).select("*", "_split.*").drop("_split")


def rebuilt(column: str, fields: list[tuple[str, str]]) -> Column:
    """The JSON text put together from the columns that ``promote`` made."""
    @F.udf("string", useArrow=True)
    def joined(rest, *values):
        if all(v is None for v in values):
            return rest
        value = parsed(rest)
        for (field, column_type), v in zip(fields, values):
            if v is not None:
                *parents, last = field.split(".")
                inner = value
                for key in parents:
                    inner = inner[key]
                inner[last] = Number(repr(v)) if column_type in ("bigint", "double") else v
        return dumped(value)

    return joined(f"{column}_rest", *column_names(fields))


def _plain(number: Number) -> str:
    """One spelling for each number."""
    exact = number.value()
    if exact is None:
        return number
    sign, digits, exponent = exact.as_tuple()
    text = "".join(map(str, digits)).lstrip("0")
    short = text.rstrip("0")
    return f"{'-' * sign}{short}e{exponent + len(text) - len(short)}" if short else "0"


def _sorted(value):
    if isinstance(value, dict):
        return {k: _sorted(value[k]) for k in sorted(value)}
    return [_sorted(v) for v in value] if isinstance(value, list) else value


def canonical(column: str | Column) -> Column:
    """A text that is the same for equal JSON objects; other text as it is."""
    @F.udf("string", useArrow=True)
    def plain(text):
        value = parsed(text)
        return text if value is None else dumped(_sorted(value), _plain)

    return plain(column)
