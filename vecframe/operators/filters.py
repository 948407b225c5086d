"""Filter expressions that arrive as data: checked by a grammar, never evaluated as code.

A filter is one or more comparisons joined by ``and``: a number field with ``==``,
``>=`` or ``<=`` and a whole number, or a text field with ``==`` and double-quoted text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What one comparison asks of a row: a number comparison, or that the field is one of the texts.
CONDITIONS = "array<struct<field:string,op:string,number:long,texts:array<string>>>"
_COMPARE = {"==": pc.equal, ">=": pc.greater_equal, "<=": pc.less_equal}


def parsed_filter(text: Column, numbers: list[str], texts: list[str]) -> Column:
    """The comparisons of a filter as CONDITIONS; NULL when it is malformed, none for a NULL filter."""
    number = rf"({'|'.join(numbers)}) *(==|>=|<=) *([0-9]+)"
    quoted = rf'({"|".join(texts)}) *== *"([^"]*)"'
    one = f"(?:{number}|{quoted})"
    whole = text.rlike(rf"\A *{one}(?: +and +{one})* *\z")

    def condition(found: Column) -> Column:
        part = lambda i: F.regexp_extract(found, one, i)
        is_text = part(1) == ""
        return F.struct(F.when(is_text, part(4)).otherwise(part(1)).alias("field"), F.when(is_text, "in").otherwise(part(2)).alias("op"),
                        F.when(~is_text, part(3)).try_cast("long").alias("number"), F.when(is_text, F.array(part(5))).alias("texts"))

    found = F.transform(F.regexp_extract_all(text, F.lit(one), F.lit(0)), condition)
    fits = F.forall(found, lambda c: c["texts"].isNotNull() | c["number"].isNotNull())
    return (F.when(text.isNull(), F.array().cast(CONDITIONS)).when(whole & fits, found.cast(CONDITIONS)))


def one_of(field: str, values: Column) -> Column:
    """CONDITIONS that ask for one of the values; none when there are no values."""
    asked = F.array(F.struct(F.lit(field).alias("field"), F.lit("in").alias("op"), F.lit(None).cast("long").alias("number"),
                             values.alias("texts"))).cast(CONDITIONS)
    return F.when(F.size(values) > 0, asked).otherwise(F.array().cast(CONDITIONS))


def condition_masks(queries: pa.Table) -> Callable[[pa.Table], Callable[[slice], np.ndarray]]:
    """For a table with a ``conditions`` column: which rows of a batch pass the conditions of which queries.

    Each distinct comparison is evaluated once a batch; NULL fields pass none.
    """
    distinct: dict[tuple, int] = {}
    asked = [sorted({distinct.setdefault((c["field"], c["op"], c["number"], tuple(c["texts"] or ())), len(distinct)) for c in own})
             for own in queries["conditions"].to_pylist()]

    def masks(rows: pa.Table) -> Callable[[slice], np.ndarray]:
        passed = np.empty((len(distinct), len(rows)), dtype=bool)
        for (field, op, number, texts), i in distinct.items():
            found = pc.is_in(rows[field], value_set=pa.array(texts, pa.string())) if op == "in" else _COMPARE[op](rows[field], number)
            passed[i] = found.fill_null(False).to_numpy()
        return lambda part: np.stack([passed[own].all(axis=0) for own in asked[part]])
    return masks
