"""Physical layouts of the article collection: hash buckets and exact key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.splits import key_range_split, ranges_expr
from vecframe.operators.write import BUCKET_COL, partition_by_key, read_bucket, refuse_self_overwrite
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS

BUCKETS = 16
EXPORT_SPLITS = 16
LAUNCHPAD = "The Launchpad"


def write_buckets(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    path = run_path(spark, "articles-by-publication")
    return path, partition_by_key(table(spark, data_dir, "articles"), path, "publication", BUCKETS)


def articles_bucket_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles written into 16 hash buckets of publication; each row's bucket read back."""
    _, written = write_buckets(spark, data_dir)
    return written.select("id", "publication", F.col(BUCKET_COL).cast("int").alias("bucket"))


def bucket_partition_read(spark: SparkSession, data_dir: str, publication: str = LAUNCHPAD) -> DataFrame:
    """One publication read from the bucketed layout, touching only its bucket's folder."""
    path, _ = write_buckets(spark, data_dir)
    return read_bucket(spark, path, "publication", publication, BUCKETS).select(*ARTICLE_COLUMNS)


def export_key_ranges(df: DataFrame, path: str, key: str, n: int) -> DataFrame:
    """Write rows into n folders of exact equal-count key ranges; return them read back.

    The ranges are computed from the key column alone (n rows reach the
    driver); each full row is then tagged by a search over those ranges, so
    wide rows are written straight from their scan without a sort or shuffle.
    """
    refuse_self_overwrite(df, path)
    ranges = [(r["split_id"], r["start_key"], r["end_key"])
              for r in key_range_split(df.select(key), key, n).collect()]
    tagged = df.withColumn("split_id", ranges_expr(F.col(key), ranges))
    tagged.write.mode("errorifexists").partitionBy("split_id").parquet(path)
    return df.sparkSession.read.parquet(path)


def key_range_export(spark: SparkSession, data_dir: str, n: int = EXPORT_SPLITS) -> DataFrame:
    """Every article written into 16 exact equal-count id ranges; a report read back from the folders."""
    back = export_key_ranges(table(spark, data_dir, "articles"), run_path(spark, "articles-export"), "id", n)
    return (back.groupBy(F.col("split_id").cast("int").alias("split_id"))
            .agg(F.min("id").alias("start_key"), F.max("id").alias("end_key"),
                 F.count(F.lit(1)).alias("row_count"), F.sum("claps").alias("claps_total")))
