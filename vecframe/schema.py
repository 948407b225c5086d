"""Declared collection schemas and the Spark types they map to.

A field is declared with one of the collection type names below. The declared
type, the primary-key flag, vector dimension, string length limit and default
travel with the data as Spark field metadata, which Parquet keeps, so a written
collection describes itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names of the collection model.
BOOL = "BOOL"
INT8 = "INT8"
INT16 = "INT16"
INT32 = "INT32"
INT64 = "INT64"
FLOAT = "FLOAT"
DOUBLE = "DOUBLE"
VARCHAR = "VARCHAR"
ARRAY = "ARRAY"
JSON = "JSON"
BINARY_VECTOR = "BINARY_VECTOR"
FLOAT_VECTOR = "FLOAT_VECTOR"
FLOAT16_VECTOR = "FLOAT16_VECTOR"

# Inclusive value ranges of the small integer types.
INT_RANGES = {INT8: (-128, 127), INT16: (-32768, 32767), INT32: (-2147483648, 2147483647)}

_META = "vecframe"


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str
    primary: bool = False
    dim: int | None = None
    max_length: int | None = None
    default: Any = None
    element: str | None = None  # element type of ARRAY fields
    extra: dict = field(default_factory=dict)

    def storage_type(self) -> T.DataType:
        """Type the collection stores the field as."""
        if self.dtype == FLOAT_VECTOR:
            return T.ArrayType(T.FloatType())
        return self.read_type()

    def read_type(self) -> T.DataType:
        """Type a collection read returns: float vectors widened to double."""
        simple = {
            BOOL: T.BooleanType(), INT8: T.IntegerType(), INT16: T.IntegerType(),
            INT32: T.IntegerType(), INT64: T.LongType(), FLOAT: T.FloatType(),
            DOUBLE: T.DoubleType(), VARCHAR: T.StringType(), JSON: T.StringType(),
            BINARY_VECTOR: T.BinaryType(), FLOAT16_VECTOR: T.BinaryType(),
            FLOAT_VECTOR: T.ArrayType(T.DoubleType()),
        }
        if self.dtype == ARRAY:
            inner = Field("_", self.element or VARCHAR).read_type()
            return T.ArrayType(inner)
        return simple[self.dtype]

    def metadata(self) -> dict:
        meta = {"type": self.dtype, "primary": self.primary}
        if self.dim is not None:
            meta["dim"] = self.dim
        if self.max_length is not None:
            meta["max_length"] = self.max_length
        if self.default is not None:
            meta["default"] = self.default
        if self.element is not None:
            meta["element"] = self.element
        return {_META: meta}


def primary_key(fields: list[Field]) -> str:
    keys = [f.name for f in fields if f.primary]
    if len(keys) != 1:
        raise ValueError("a collection needs exactly one primary key field")
    return keys[0]


def _typed(df: DataFrame, fields: list[Field], widen: bool) -> list[Column]:
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"fields not in the input: {missing}")
    cols = []
    for f in fields:
        t = f.read_type() if widen else f.storage_type()
        cols.append(F.col(f.name).cast(t).alias(f.name, metadata=f.metadata()))
    return cols


def with_schema(df: DataFrame, fields: list[Field]) -> DataFrame:
    """The declared fields in declared order, in storage types, carrying metadata."""
    return df.select(*_typed(df, fields, widen=False))


def schema_conform(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Declared fields only, in declared order, cast to the read types.

    Undeclared columns are dropped; float vectors become ``array<double>``
    with the same values. Nothing is validated or filtered.
    """
    return df.select(*_typed(df, fields, widen=True))


def widen_vectors(df: DataFrame) -> DataFrame:
    """Cast every ``array<float>`` column to ``array<double>``, keeping order and metadata."""
    cols = []
    for sf in df.schema.fields:
        if isinstance(sf.dataType, T.ArrayType) and isinstance(sf.dataType.elementType, T.FloatType):
            cols.append(F.col(sf.name).cast("array<double>").alias(sf.name, metadata=sf.metadata))
        else:
            cols.append(F.col(sf.name))
    return df.select(*cols)


def describe(df: DataFrame) -> DataFrame:
    """One row per declared field of a written collection, from its own metadata."""
    rows = []
    for pos, sf in enumerate(df.schema.fields):
        meta = sf.metadata.get(_META)
        if meta is None:
            continue
        rows.append((pos, sf.name, meta.get("type"), bool(meta.get("primary", False)),
                     meta.get("dim"), meta.get("max_length")))
    schema = "position int, field_name string, data_type string, is_primary boolean, dim int, max_length int"
    return df.sparkSession.createDataFrame(rows, schema)


# The article collection: 768-d title vectors beside scalar fields.
ARTICLE_DIM = 768
ARTICLE_TEXT_MAX = 500
ARTICLE_FIELDS = [
    Field("id", INT64, primary=True),
    Field("title", VARCHAR, max_length=ARTICLE_TEXT_MAX),
    Field("title_vector", FLOAT_VECTOR, dim=ARTICLE_DIM),
    Field("link", VARCHAR, max_length=ARTICLE_TEXT_MAX),
    Field("reading_time", INT64),
    Field("publication", VARCHAR, max_length=ARTICLE_TEXT_MAX),
    Field("claps", INT64),
    Field("responses", INT64),
]
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS]

# The books collection: 4-d vectors and a short title.
BOOK_FIELDS = [
    Field("book_id", INT64, primary=True),
    Field("book_intro", FLOAT_VECTOR, dim=4),
    Field("book_title", VARCHAR, max_length=64),
]

# The entity collection: one field of every declared type.
ENTITY_FIELDS = [
    Field("entity_id", INT64, primary=True),
    Field("ext_key", VARCHAR),
    Field("is_active", BOOL, default=False),
    Field("tier", INT8),
    Field("level", INT16),
    Field("quota", INT32, default=0),
    Field("views", INT64),
    Field("score", FLOAT),
    Field("weight", DOUBLE, default=0.0),
    Field("label", VARCHAR, max_length=128, default=""),
    Field("tags", ARRAY, element=VARCHAR),
    Field("attrs", JSON),
    Field("code_bits", BINARY_VECTOR, dim=128),
    Field("embedding", FLOAT_VECTOR, dim=16),
    Field("embedding_f16", FLOAT16_VECTOR, dim=16),
]
