"""Writing collections: create, append to named partitions, hash buckets, sorted layouts.

All writes go to Parquet. A write never targets the files it is reading: the
input's files are checked first, because overwriting a path that the same
plan reads deletes the data before it is read.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.schema import Field, with_schema

PARTITION_COL = "partition"
BUCKET_COL = "bucket"
VERSION_PREFIX = "v-"


def _norm(path: str) -> str:
    """A path or URI reduced to its path part, without a trailing slash."""
    parsed = urlparse(path)
    p = parsed.path if parsed.scheme else path
    return p.rstrip("/")


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``path`` holds any file that ``df`` reads."""
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(f)
        if src == target or src.startswith(target + "/"):
            raise ValueError(f"refusing to write {path}: it is an input of the data being written")


def _versions(spark, path: str) -> list[str]:
    """Complete versions of a collection folder, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
    done = [n for n in names if n.startswith(VERSION_PREFIX)
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS"))]
    return [f"{path.rstrip('/')}/{n}" for n in done]


def read_collection(spark, path: str) -> DataFrame:
    """The newest complete version of a collection folder."""
    versions = _versions(spark, path)
    if not versions:
        raise ValueError(f"no collection at {path}")
    return spark.read.parquet(versions[-1])


def collection_create(df: DataFrame, path: str, fields: list[Field] | None = None,
                      replace: bool = False) -> DataFrame:
    """Write a typed collection into the folder ``path`` and return it read back.

    With ``fields`` the rows are cast to the declared storage types and carry
    the field metadata (key, dimension, length limit). A collection folder
    holds versions; ``replace`` adds a new version that readers of the folder
    see instead of the old one, which is left in place (nothing is deleted).
    Without ``replace`` an existing collection is an error. Writing a
    collection from rows that are read from that same folder is refused.
    """
    refuse_self_overwrite(df, path)
    spark = df.sparkSession
    if _versions(spark, path) and not replace:
        raise ValueError(f"a collection already exists at {path}")
    out = with_schema(df, fields) if fields else df
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def insert(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows, optionally into a named partition folder; nothing is deduplicated.

    Existing files are left untouched: the write only adds new files.
    """
    refuse_self_overwrite(df, path)
    if partition is None:
        df.write.mode("append").parquet(path)
    else:
        df.withColumn(PARTITION_COL, F.lit(partition)).write.mode("append").partitionBy(PARTITION_COL).parquet(path)


def partition_scan(df: DataFrame, partitions: list[str], predicate: Column | None = None) -> DataFrame:
    """Rows of the named partitions only; the folder filter prunes the scan."""
    out = df.where(F.col(PARTITION_COL).isin(list(partitions)))
    return out if predicate is None else out.where(predicate)


def bucket_of(c: Column, n: int) -> Column:
    """Hash bucket in 0..n-1 of a value; equal values (and all NULLs) share a bucket."""
    return F.pmod(F.xxhash64(c), F.lit(n)).cast("int")


def partition_by_key(df: DataFrame, path: str, field: str, n: int) -> DataFrame:
    """Write rows into ``n`` hash-bucket folders of ``field`` and return them read back.

    Rows are gathered by bucket before the write. Adaptive execution sizes the
    tasks by the data: small buckets share one, and a bucket that holds a large
    share of the rows is written by many.
    """
    if n < 1:
        raise ValueError("the number of buckets must be at least 1")
    refuse_self_overwrite(df, path)
    tagged = df.withColumn(BUCKET_COL, bucket_of(F.col(field), n))
    (tagged.hint("rebalance", F.col(BUCKET_COL))
     .write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(path))
    return df.sparkSession.read.parquet(path)


def read_bucket(spark, path: str, field: str, value, n: int) -> DataFrame:
    """Rows whose ``field`` equals ``value``, reading only the folder of its bucket."""
    b = spark.range(1).select(bucket_of(F.lit(value), n)).first()[0]
    df = spark.read.parquet(path)
    return df.where((F.col(BUCKET_COL) == F.lit(b)) & (F.col(field) == F.lit(value))).drop(BUCKET_COL)


def write_sorted(df: DataFrame, path: str, field: str, num_files: int | None = None) -> DataFrame:
    """Lay a table out range-partitioned and sorted by ``field`` and return it read back.

    Each file and row group then covers a narrow value range, so an equality
    or prefix filter on ``field`` skips files by their min/max statistics.
    """
    refuse_self_overwrite(df, path)
    ranged = df.repartitionByRange(num_files, F.col(field)) if num_files else df.repartitionByRange(F.col(field))
    ranged.sortWithinPartitions(field).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_lookup(df: DataFrame, field: str, prefix: str) -> DataFrame:
    """Rows whose ``field`` starts with ``prefix`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(field).startswith(F.lit(prefix)))
