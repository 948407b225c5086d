"""Jobs over the article CSV export: load, quarantine, report, upsert, append.

``article_feed`` holds the export's lines as read, every cell text. The load
validates each distinct line, quarantines rejects with their reason, keeps
one row per id (the line with the greatest (file_name, line_no)) and writes a
typed collection whose field metadata records the key, dimension and limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.ivf import train_centroids
from vecframe.operators.mutate import auto_id, delete_where, upsert
from vecframe.operators.write import PARTITION_COL, collection_create, insert, partition_scan
from vecframe.plans.reads import configured_read
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_FIELDS, describe, with_schema
from vecframe.sources import feed as FD

DEFAULT_PARTITION = "_default"
FEED_PARTITION = "feed"


def load_collection(spark: SparkSession, feed: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Validate the feed, quarantine rejects, and (re)create the collection at ``path``."""
    FD.rejected_lines(feed).write.mode("errorifexists").parquet(quarantine_path)
    return collection_create(FD.load_articles(feed), path, ARTICLE_FIELDS, replace=True)


def article_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a fresh typed collection and return it read back."""
    base = run_path(spark, "articles-from-feed")
    return load_collection(spark, table(spark, data_dir, "article_feed"), f"{base}/collection", f"{base}/quarantine")


def article_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected export line once, with the first rule it breaks."""
    return FD.rejected_lines(table(spark, data_dir, "article_feed")).select("file_name", "line_no", "reason")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, repeated copies, accepted lines and rejects by reason."""
    return FD.quality_report(table(spark, data_dir, "article_feed"))


def feed_auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense repeatable ids for the valid export lines, in (file_name, line_no) order."""
    feed = table(spark, data_dir, "article_feed")
    lines = (FD.validate_feed(feed, check_id=False).where(F.col("reason").isNull())
             .select(*FD.LINE_KEY).distinct())
    return auto_id(lines, FD.LINE_KEY).select("auto_id", *FD.LINE_KEY)


def feed_upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace and add articles from the export's accepted lines; write to a new location."""
    arts = table(spark, data_dir, "articles")
    updates = FD.load_articles(table(spark, data_dir, "article_feed"))
    merged = upsert(arts, updates, "id")
    return collection_create(merged, run_path(spark, "articles-upserted"), ARTICLE_FIELDS)


def article_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the collection under partition '_default' plus every accepted export line under 'feed'.

    The copy is written first; the feed rows are then appended into their own
    partition folder, adding files without touching existing ones.
    """
    path = run_path(spark, "articles-partitioned")
    insert(with_schema(table(spark, data_dir, "articles"), ARTICLE_FIELDS), path, DEFAULT_PARTITION)
    lines = FD.accepted_rows(table(spark, data_dir, "article_feed")).dropDuplicates(FD.LINE_KEY)
    insert(with_schema(lines, ARTICLE_FIELDS), path, FEED_PARTITION)
    return spark.read.parquet(path).select(*ARTICLE_COLUMNS, PARTITION_COL)


def feed_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 'feed' partition of the appended collection with claps >= 100, reading only that folder."""
    coll = article_append(spark, data_dir)
    return partition_scan(coll, [FEED_PARTITION], F.col("claps") >= 100).select(*ARTICLE_COLUMNS)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per partition folder of the appended collection."""
    coll = article_append(spark, data_dir)
    return coll.groupBy(PARTITION_COL).agg(F.count(F.lit(1)).alias("row_count"),
                                           F.countDistinct("id").alias("distinct_ids"))


def collection_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the loaded collection as recorded in its own metadata."""
    return describe(article_csv_load(spark, data_dir))


def article_collection_setup(spark: SparkSession, data_dir: str, nlist: int = 2048) -> DataFrame:
    """Load the export into a fresh collection, then build its IVF_FLAT index (L2).

    Writes the collection, the quarantine, the centroid table and the rows
    clustered by list; returns each collection row's list and distance.
    """
    from vecframe.plans.ivf_jobs import write_index
    coll = article_csv_load(spark, data_dir)
    centroids = train_centroids(coll, "title_vector", nlist)
    index = write_index(spark, coll, centroids, "setup-ivf")
    return index.members.select("id", "list_id", "score")


def articles_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles of 'The Launchpad' with fewer than 100 claps; write to a new location."""
    arts = table(spark, data_dir, "articles")
    kept = delete_where(arts, (F.col("publication") == "The Launchpad") & (F.col("claps") < 100))
    return collection_create(kept, run_path(spark, "articles-deleted"), ARTICLE_FIELDS)


def named_collection_reload(spark: SparkSession, data_dir: str, name: str = "live_articles") -> DataFrame:
    """Replace an existing collection by the CSV export, then read it by its name: three fields, claps of 100 or more."""
    collections = run_path(spark, "collections")
    collection_create(table(spark, data_dir, "articles"), f"{collections}/{name}", ARTICLE_FIELDS)
    load_collection(spark, table(spark, data_dir, "article_feed"), f"{collections}/{name}", run_path(spark, "rejected-lines"))
    return configured_read(spark, collections, {"collection": name, "predicate": "claps >= 100", "fields": " claps, id,publication"})
