"""Deletes, replacements and compaction of the stored article collection, without rewriting its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators import row_store as R
from vecframe.operators.changes import DELETE, latest_changes
from vecframe.operators.splits import key_range_split, ranges_expr
from vecframe.operators.write import PARTITION_COL
from vecframe.plans.feed_jobs import DEFAULT_PARTITION, FEED_PARTITION
from vecframe.runtime import run_path, saved, table
from vecframe.schema import ARTICLE_COLUMNS
from vecframe.sources import feed as FD

FOLDERS = 16
#: Share of dead rows from which on a folder is rewritten.
DEAD_SHARE = 0.25


def feed_partition_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection in partitions, without the rows of partition 'feed' that have fewer than 100 claps."""
    root = run_path(spark, "partitioned-store")
    R.append_rows(table(spark, data_dir, "articles").select(*ARTICLE_COLUMNS, F.lit(DEFAULT_PARTITION).alias(PARTITION_COL)), root, PARTITION_COL)
    lines = FD.accepted_rows(table(spark, data_dir, "article_feed")).dropDuplicates(FD.LINE_KEY)
    R.append_rows(lines.select(*ARTICLE_COLUMNS, F.lit(FEED_PARTITION).alias(PARTITION_COL)), root, PARTITION_COL)
    R.delete_rows(R.read_rows(spark, root, PARTITION_COL).where((F.col(PARTITION_COL) == FEED_PARTITION) & (F.col("claps") < 100)), root)
    return R.read_rows(spark, root, PARTITION_COL).select(*ARTICLE_COLUMNS, PARTITION_COL)


def collection_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's deletes and the CSV export's rows, compact folders with many dead rows, and report each folder."""
    articles, root = table(spark, data_dir, "articles"), run_path(spark, "article-store")
    # one row for each folder
    ranges = [(r.split_id, r.start_key, r.end_key) for r in key_range_split(articles.select("id"), "id", FOLDERS).collect()]
    by_range = (ranges_expr(F.col("id"), ranges) if ranges else F.lit(0)).cast("int").alias("split_id")
    R.append_rows(articles.select(*ARTICLE_COLUMNS, by_range), root, "split_id")

    gone = latest_changes(table(spark, data_dir, "article_changes").select("article_id", "ts", "seq", "op"), "article_id").where(F.col("op") == DELETE)
    R.delete_rows(R.read_rows(spark, root, "split_id").join(gone.select(F.col("article_id").alias("id")), "id", "left_semi"), root)

    new = saved(FD.load_articles(table(spark, data_dir, "article_feed")).select(*ARTICLE_COLUMNS), "loaded-lines")
    last_start = F.lit(0)
    for split, start, _ in sorted(ranges):
        last_start = F.when(F.col("id") >= start, split).otherwise(last_start)
    replaced = R.read_rows(spark, root, "split_id").join(new.select("id"), "id", "left_semi")
    R.append_rows(new.withColumn("split_id", last_start.cast("int")), root, "split_id", replaced)

    report = R.compact(spark, root, "split_id", F.col("dead_rows") > DEAD_SHARE * F.col("stored_rows"))
    live = (R.read_rows(spark, root, "split_id").groupBy("split_id")
            .agg(F.count("*").alias("live_rows"), F.sum("claps").alias("claps_total")))
    return (report.join(live, "split_id", "left").na.fill(0, ["live_rows", "claps_total"])
            .select("split_id", "stored_rows", "dead_rows", "compacted", "live_rows", "claps_total"))
