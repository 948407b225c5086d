"""Jobs over ``mixed_entities``: one field of every declared type, with bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import json as J
from vecframe.functions.half import float16_vectors
from vecframe.operators.mutate import fill_defaults, validate_rows
from vecframe.operators.promote import canonical, frequent_fields, promote, rebuilt
from vecframe.operators.splits import key_range_split
from vecframe.runtime import saved, table
from vecframe.schema import ENTITY_FIELDS, schema_conform

DECLARED = [f.name for f in ENTITY_FIELDS]
TAG_VALUES = ["red", "sale"]


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "mixed_entities")


def entity_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared fields only, in declared order, cast to the collection read types."""
    return schema_conform(entities(spark, data_dir), ENTITY_FIELDS)


def entity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row accepted or rejected against the declared schema, with the first failing rule."""
    v = validate_rows(entities(spark, data_dir), ENTITY_FIELDS)
    return v.select("entity_id", "ext_key", "accepted", "reason")


def entity_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL scalar fields replaced by their declared defaults."""
    filled = fill_defaults(entities(spark, data_dir), ENTITY_FIELDS)
    return filled.select("entity_id", "ext_key", "is_active", "quota", "weight", "label")


def dynamic_fields(df: DataFrame, declared: list[str], out: str = "meta") -> DataFrame:
    """Fold the columns not in the declared schema into one compact JSON object column.

    NULL values are left out, so a row whose extra columns are all NULL gets ``{}``.
    """
    extras = [c for c in df.columns if c not in declared]
    packed = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in extras])) if extras else F.lit("{}")
    return df.withColumn(out, packed)


def entity_dynamic_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared columns folded into a JSON ``meta`` field."""
    return dynamic_fields(entities(spark, data_dir), DECLARED).select("entity_id", "ext_key", "meta")


def entity_half_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-precision entity vectors decoded to float arrays."""
    df = entities(spark, data_dir).select("entity_id", "ext_key", "embedding_f16")
    return float16_vectors(df, "embedding_f16", "embedding_from_f16", "decode", dim=16).select(
        "entity_id", "ext_key", "embedding_from_f16")


def array_filter(df: DataFrame, field: str, values: list[str], mode: str = "any") -> DataFrame:
    """Rows whose array ``field`` holds any (or all) of ``values``, compared as exact text."""
    has = [F.coalesce(F.array_contains(F.col(field), F.lit(v)), F.lit(False)) for v in values]
    any_ = has[0]
    all_ = has[0]
    for h in has[1:]:
        any_ = any_ | h
        all_ = all_ & h
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    return df.where(any_ if mode == "any" else all_).withColumn("all_match", all_)


def entity_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose tags hold 'red' or 'sale', flagging those with both."""
    return array_filter(entities(spark, data_dir), "tags", TAG_VALUES).select("entity_id", "ext_key", "tags", "all_match")


def entity_attr_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values from the JSON attributes, kept where color = 'red' and size >= 10."""
    df = entities(spark, data_dir)
    v = J.parse(F.col("attrs"))
    out = df.select("entity_id", "ext_key",
                    J.string_at(v, "$.color").alias("color"),
                    J.integer_at(v, "$.size").alias("size"),
                    J.number_at(v, "$.dims.w").alias("width"))
    return out.where((F.col("color") == "red") & (F.col("size") >= 10))


def string_key_range_splits(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Equal-count inclusive ranges of the distinct ext_key values, in binary order."""
    keys = entities(spark, data_dir).select("ext_key").where(F.col("ext_key").isNotNull()).distinct()
    return key_range_split(keys, "ext_key", n, count_col="key_count")


def entity_attrs_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entities with the frequent fields of ``attrs`` as typed columns; one row per promoted field.

    The attributes are put together again from the written table and compared with
    the originals; a difference is an error.
    """
    df = entities(spark, data_dir)
    report = frequent_fields(df, "attrs").checkpoint()
    # fewer than twice the fields of an average object
    fields = [(r.field, r.column_type) for r in report.orderBy("field").collect()]
    written = saved(promote(df, "attrs", fields), "entities-with-columns")
    before, after = df.select(canonical("attrs").alias("attrs")), written.select(canonical(rebuilt("attrs", fields)).alias("attrs"))
    lost = before.exceptAll(after).first()
    if lost is not None:
        raise ValueError(f"attributes changed on their way through the columns: {lost.attrs}")
    return report
