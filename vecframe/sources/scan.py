"""Filtered, projected collection reads, optionally cut into disjoint key ranges.

Predicates are Spark SQL text or Columns and reach the Parquet scan as pushed
filters; field lists prune the columns the scan reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException, ParseException

from vecframe.schema import widen_vectors


def parse_fields(fields: str | list[str] | None, columns: list[str]) -> list[str]:
    """Field names of a comma list, trimmed and case-sensitive, in schema order.

    ``None`` or an empty list means every field. An unknown name is an error.
    """
    if fields is None:
        return list(columns)
    names = fields.split(",") if isinstance(fields, str) else list(fields)
    wanted = [n.strip() for n in names if n.strip()]
    if not wanted:
        return list(columns)
    unknown = [n for n in wanted if n not in columns]
    if unknown:
        raise ValueError(f"unknown field(s) {unknown}; the collection has {columns}")
    chosen = set(wanted)
    return [c for c in columns if c in chosen]


def as_predicate(predicate: Column | str | None) -> Column | None:
    """A Column from Spark SQL text, raising ValueError on text that does not parse."""
    if predicate is None or isinstance(predicate, Column):
        return predicate
    if not predicate.strip():
        return None
    try:
        return F.expr(predicate)
    except ParseException as exc:
        raise ValueError(f"predicate does not parse: {predicate!r}: {exc}") from exc


def _filter(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    cond = as_predicate(predicate)
    if cond is None:
        return df
    try:
        return df.where(cond)
    except AnalysisException as exc:
        raise ValueError(f"predicate is not valid on this collection: {predicate!r}: {exc}") from exc


def project_fields(df: DataFrame, fields: str | list[str] | None) -> DataFrame:
    """Keep the listed fields, in schema order."""
    return df.select(*parse_fields(fields, df.columns))


def predicate_query(df: DataFrame, predicate: Column | str | None, fields: str | list[str] | None = None) -> DataFrame:
    """Rows passing a boolean filter, which may use fields that are not returned."""
    names = parse_fields(fields, df.columns)
    return _filter(df, predicate).select(*names)


def key_range_scan(df: DataFrame, key: str, start, end, predicate: Column | str | None = None) -> DataFrame:
    """Rows with ``start <= key <= end`` that also pass the predicate.

    The range and the predicate are combined as whole expressions, so no row
    outside the range is returned whatever the predicate says.
    """
    rng = F.col(key).between(F.lit(start), F.lit(end))
    cond = as_predicate(predicate)
    return df.where(rng if cond is None else (rng & cond))


def collection_scan(
    source: DataFrame | str,
    key: str,
    predicate: Column | str | None = None,
    fields: str | list[str] | None = None,
    num_partitions: int | None = None,
    widen: bool = False,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Read a collection's matching rows and chosen fields.

    ``source`` is a DataFrame or a Parquet path. With ``num_partitions`` the
    rows are laid out as that many disjoint key ranges, one task each; the rows
    returned never depend on that number. ``widen`` returns float vectors as
    ``array<double>``, as the collection read type does.
    """
    if num_partitions is not None and int(num_partitions) < 1:
        raise ValueError(f"num_partitions must be at least 1, got {num_partitions}")
    if isinstance(source, str):
        if spark is None:
            raise ValueError("a SparkSession is needed to read a path")
        df = spark.read.parquet(source)
    else:
        df = source
    if key not in df.columns:
        raise ValueError(f"key {key!r} is not a field of the collection")
    names = parse_fields(fields, df.columns)
    out = _filter(df, predicate)
    if num_partitions is not None:
        keep = names if key in names else names + [key]
        out = out.select(*keep).repartitionByRange(int(num_partitions), F.col(key))
    out = out.select(*names)
    return widen_vectors(out) if widen else out


def read_options(options: dict | None) -> dict:
    """Check and type the options of a configured collection read.

    Keys: ``collection`` (required), ``num_partitions`` (default 4),
    ``predicate`` (Spark SQL text, default none) and ``fields`` (comma list,
    default all). Option names are case-insensitive.
    """
    opts = {str(k).strip().lower(): v for k, v in (options or {}).items()}
    allowed = {"collection", "num_partitions", "predicate", "fields", "key"}
    unknown = set(opts) - allowed
    if unknown:
        raise ValueError(f"unknown option(s) {sorted(unknown)}")
    if not opts.get("collection"):
        raise ValueError("option 'collection' is required")
    raw = opts.get("num_partitions", 4)
    try:
        n = int(str(raw).strip())
    except ValueError as exc:
        raise ValueError(f"num_partitions must be an integer, got {raw!r}") from exc
    if n < 1:
        raise ValueError(f"num_partitions must be at least 1, got {n}")
    return {
        "collection": str(opts["collection"]),
        "num_partitions": n,
        "predicate": opts.get("predicate") or None,
        "fields": opts.get("fields") or None,
        "key": opts.get("key") or None,
    }
