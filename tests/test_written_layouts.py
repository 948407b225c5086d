"""Written layouts and metadata, checked on the files and against rows written out by hand."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from vecframe.operators.write import partition_by_key, read_bucket
from vecframe.plans.feed_jobs import collection_describe
from vecframe.plans.layouts import articles_bucket_write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_article_is_in_the_one_bucket_of_its_publication(spark, data_root, folder):
    got = articles_bucket_write(spark, f"{data_root}/{folder}")
    want = spark.read.parquet(f"{data_root}/{folder}/articles.parquet").select("id", "publication")
    assert got.columns == ["id", "publication", "bucket"]
    rows = sorted(map(tuple, got.select("id", "publication").collect()), key=str)
    assert rows == sorted(map(tuple, want.collect()), key=str)
    buckets = got.groupBy("publication").agg(F.min("bucket"), F.max("bucket")).collect()
    assert all(low == high and 0 <= low < 16 for _, low, high in buckets)


def test_a_hot_bucket_is_written_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/buckets"
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    # a third of the rows share one shelf
    df = spark.range(0, 30000, 1, 8).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("shelf"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set(setting, "100KB")
    try:
        partition_by_key(df, path, "shelf", 16)
    finally:
        spark.conf.unset(setting)
    hot = read_bucket(spark, path, "shelf", "hot", 16)
    assert hot.count() == 10000 and spark.read.parquet(path).count() == 30000
    assert max(len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{path}/*=*")) >= 4


def test_loaded_collection_describes_its_fields(spark, sf001):
    got = [tuple(r) for r in collection_describe(spark, sf001).orderBy("position").collect()]
    assert got == [
        (0, "id", "INT64", True, None, None),
        (1, "title", "VARCHAR", False, None, 500),
        (2, "title_vector", "FLOAT_VECTOR", False, 768, None),
        (3, "link", "VARCHAR", False, None, 500),
        (4, "reading_time", "INT64", False, None, None),
        (5, "publication", "VARCHAR", False, None, 500),
        (6, "claps", "INT64", False, None, None),
        (7, "responses", "INT64", False, None, None),
    ]
