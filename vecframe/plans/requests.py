"""Search requests that each have their own candidates: own filters and partitions, or an own point in time."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.as_of import live_masks, states_at
from vecframe.operators.filters import condition_masks, one_of, parsed_filter
from vecframe.operators.search import knn_join_masked
from vecframe.operators.write import PARTITION_COL
from vecframe.plans.feed_jobs import DEFAULT_PARTITION, FEED_PARTITION
from vecframe.plans.search import resolve_queries
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_DIM
from vecframe.sources import feed as FD

NUMBER_FIELDS = ["id", "reading_time", "claps", "responses"]
TEXT_FIELDS = ["title", "link", "publication"]
#: Requests whose points in time are answered together.
TIMES = 1 << 14


def request_options_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k per request among the articles that pass its own filter, in the partitions it names.

    Requests whose filter is malformed are written to a quarantine table and get no
    rows. Articles are searched beside the rows of the CSV export, each in its partition.
    """
    articles = table(spark, data_dir, "articles")
    loaded = FD.load_articles(table(spark, data_dir, "article_feed"))
    collection = (articles.select(*ARTICLE_COLUMNS, F.lit(DEFAULT_PARTITION).alias(PARTITION_COL))
                  .unionByName(loaded.select(*ARTICLE_COLUMNS, F.lit(FEED_PARTITION).alias(PARTITION_COL))))
    options = table(spark, data_dir, "request_options").select(
        "request_id", "filter", parsed_filter(F.col("filter"), NUMBER_FIELDS, TEXT_FIELDS).alias("asked"),
        one_of(PARTITION_COL, F.col("partition_names")).alias("places"))
    (options.where("asked is null").select("request_id", "filter")
     .write.parquet(run_path(spark, "request-quarantine")))
    options = options.where("asked is not null").select("request_id", F.concat("asked", "places").alias("conditions"))
    queries = resolve_queries(table(spark, data_dir, "search_requests"), articles).join(options, "request_id")
    hits = knn_join_masked(collection, queries.select(F.col("request_id").alias("qid"), F.col("top_k").cast("int").alias("k"), "qvec", "conditions"),
                           condition_masks, key="id", field="title_vector", dim=ARTICLE_DIM, fields=[PARTITION_COL, "title", "publication"],
                           ties=[PARTITION_COL])
    return hits.select(F.col("qid").alias("request_id"), "rank", "id", PARTITION_COL, "score", "title", "publication")


def time_travel_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k per request among the articles that were live when it was asked, by the change log."""
    articles, requests = table(spark, data_dir, "articles"), table(spark, data_dir, "search_requests")
    asked = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', asked_at)")
    queries = resolve_queries(requests, articles).join(requests.select("request_id", asked.alias("asked")), "request_id")
    queries = (queries.where("asked is not null")
               .select(F.col("request_id").alias("qid"), F.col("top_k").cast("int").alias("k"), "qvec", "asked")).checkpoint()
    slices = -(-queries.count() // TIMES) or 1
    answers = [_answered_as_of(articles, table(spark, data_dir, "article_changes"),
                               queries.where(F.pmod(F.xxhash64("qid"), F.lit(slices)) == i)) for i in range(slices)]
    hits = answers[0]
    for more in answers[1:]:
        hits = hits.unionByName(more)
    return hits.select(F.col("qid").alias("request_id"), "rank", "id", "score")


def _answered_as_of(articles: DataFrame, changes: DataFrame, queries: DataFrame) -> DataFrame:
    # a slice of the requests: about TIMES points in time
    times = np.sort(queries.select("asked").distinct().toArrow()["asked"].to_numpy())
    states = states_at(changes, "article_id", times).withColumnRenamed("article_id", "id")
    candidates = articles.select("id", "title_vector").join(states, "id", "left")
    return knn_join_masked(candidates, queries, partial(live_masks, times=times), key="id", field="title_vector", dim=ARTICLE_DIM, fields=[])
