"""The nightly refresh of the article collection and its index, and its export as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.mutate import upsert
from vecframe.operators.write import collection_create
from vecframe.plans.changes import merge_changes
from vecframe.plans.feed_jobs import article_csv_load, load_collection
from vecframe.plans.ivf_jobs import fixed_index, write_index
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_FIELDS
from vecframe.sources import bulk
from vecframe.sources import feed as FD
from vecframe.sources.csv import read_export, write_export


def nightly_collection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CSV export, the import files and the change log in this order, then bring the index up to date.

    The centroids stay as they are. ``index_state`` tells whether an article is
    'pending' (no vector), 'added', 'moved' to another list or 'kept'.
    """
    articles, lines, files = (table(spark, data_dir, t) for t in ("articles", "article_feed", "import_batches"))
    FD.rejected_lines(lines).write.parquet(run_path(spark, "rejected-lines"))
    bulk.rejected_column_files(files).write.parquet(run_path(spark, "rejected-files"))
    loaded = upsert(articles.select(*ARTICLE_COLUMNS), FD.load_articles(lines), "id")
    imported = upsert(loaded, bulk.column_import(files).select("batch_id", "pos", *ARTICLE_COLUMNS), "id", order_by=["batch_id", "pos"])
    changed = merge_changes(imported, table(spark, data_dir, "article_changes"))
    fresh = collection_create(changed, run_path(spark, "articles-refreshed"), ARTICLE_FIELDS)

    result = fresh.select("id", "title", "publication", "claps")
    if articles.isEmpty():
        return result.select("*", F.lit(None).cast("int").alias("list_id"), F.lit(None).cast("double").alias("score"), F.lit("pending").alias("index_state"))
    before = fixed_index(spark, articles)
    now = write_index(spark, fresh, before.centroids, "refreshed-index")
    old = before.members.select("id", F.col("list_id").alias("old_list"))
    state = (F.when(F.col("list_id").isNull(), "pending").when(F.col("old_list").isNull(), "added")
             .when(F.col("old_list") != F.col("list_id"), "moved").otherwise("kept"))
    return (result.join(now.members.select("id", "list_id", "score"), "id", "left").join(old, "id", "left")
            .select("id", "title", "publication", "claps", "list_id", "score", state.alias("index_state")))


def feed_vector_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded collection as CSV files in the export's form and load it again from them."""
    path = run_path(spark, "article-export")
    write_export(article_csv_load(spark, data_dir), path)
    return load_collection(spark, read_export(spark, path), run_path(spark, "articles-reloaded"), run_path(spark, "rejected-lines"))
