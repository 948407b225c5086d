"""Row-level changes to a collection as DataFrame transforms.

Each returns the new collection; the caller writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.operators.splits import exact_rank
from vecframe.runtime import saved
from vecframe.schema import INT_RANGES, FLOAT_VECTOR, BINARY_VECTOR, FLOAT16_VECTOR, VARCHAR, Field


def latest_by_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    return (df.groupBy(key).agg(F.max_by(packed, order).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def upsert(base: DataFrame, updates: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """Replace rows by key and add new keys; one row per key afterwards.

    Several updates of one key need ``order_by`` (the greatest wins); without
    it a repeated key is an error. Base rows of updated
    keys are removed whole by an anti-join, so applying the same updates twice
    gives the same result. The updates are computed once and kept in the shared
    folder, as both the anti-join and the result read them.
    """
    if order_by:
        updates = latest_by_key(updates, key, order_by).select(*updates.columns)
    upd = saved(updates.select(*base.columns), "updates")
    repeated = None if order_by else upd.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"{repeated['count']} updates of key {repeated[key]!r}; name the columns that order them")
    kept = base.join(upd.select(key), key, "left_anti")
    return kept.unionByName(upd)


def delete_where(df: DataFrame, predicate: Column | str, partition: str | None = None) -> DataFrame:
    """Remove the rows for which the predicate is TRUE, in one named partition or in all; FALSE and NULL stay."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    if partition is not None:
        cond = cond & (F.col("partition") == partition)
    return df.where(~F.coalesce(cond, F.lit(False)))


def delete_by_keys(df: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """Remove the rows whose key appears in a second table."""
    k = keys.select(F.col(keys_col or key).alias(key)).where(F.col(key).isNotNull())
    return df.join(k, key, "left_anti")


def lookup_by_keys(df: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None,
                   fields: list[str] | None = None) -> DataFrame:
    """Rows whose key is in a second table, each once however often it is named."""
    k = keys.select(F.col(keys_col or key).alias(key)).where(F.col(key).isNotNull())
    out = df.join(k, key, "left_semi")
    return out.select(*fields) if fields else out


def fill_defaults(df: DataFrame, fields: list[Field]) -> DataFrame:
    """NULL scalar fields become their declared default; other values stay."""
    defaults = {f.name: f.default for f in fields if f.default is not None}
    cols = []
    for c in df.columns:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def auto_id(df: DataFrame, order_by: list[str], id_col: str = "auto_id", start: int = 0) -> DataFrame:
    """Dense 64-bit ids ``start`` .. ``start + m - 1`` in ``order_by`` order.

    Repeatable across runs and input partitionings when ``order_by`` is unique.
    The rows are computed once and kept in the shared folder, as ranking reads
    them several times.
    """
    ranked, _ = exact_rank(saved(df, "rows-to-number"), order_by, "_pos")
    return ranked.withColumn(id_col, (F.col("_pos") + F.lit(start)).cast("long")).drop("_pos")


def validation_reason(fields: list[Field]) -> Column:
    """First failing rule of a row against its declared schema; NULL when accepted.

    Rules in order: null_key, bad_dim, too_long, out_of_range, non_finite.
    """
    key = [f for f in fields if f.primary]
    null_key = F.lit(False) if not key else F.col(key[0].name).isNull()
    bad_dim = F.lit(False)
    too_long = F.lit(False)
    out_of_range = F.lit(False)
    non_finite = F.lit(False)
    for f in fields:
        c = F.col(f.name)
        if f.dtype == FLOAT_VECTOR:
            bad_dim = bad_dim | F.coalesce(F.size(c) != f.dim, F.lit(True)) | c.isNull()
            non_finite = non_finite | F.coalesce(
                F.exists(c, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit(False))
        elif f.dtype == BINARY_VECTOR:
            bad_dim = bad_dim | F.coalesce(F.octet_length(c) != f.dim // 8, F.lit(True))
        elif f.dtype == FLOAT16_VECTOR:
            bad_dim = bad_dim | F.coalesce(F.octet_length(c) != 2 * f.dim, F.lit(True))
        elif f.dtype == VARCHAR and f.max_length is not None and not f.primary:
            too_long = too_long | F.coalesce(F.char_length(c) > f.max_length, F.lit(False))
        elif f.dtype in INT_RANGES and f.dtype != "INT32":
            lo, hi = INT_RANGES[f.dtype]
            out_of_range = out_of_range | F.coalesce(~c.between(lo, hi), F.lit(False))
    return (F.when(null_key, "null_key").when(bad_dim, "bad_dim").when(too_long, "too_long")
            .when(out_of_range, "out_of_range").when(non_finite, "non_finite"))


def validate_rows(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Add ``accepted`` and ``reason`` columns from the declared schema's rules."""
    return (df.withColumn("reason", validation_reason(fields))
            .withColumn("accepted", F.col("reason").isNull()))
