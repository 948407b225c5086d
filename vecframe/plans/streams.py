"""Streaming jobs over the data folder's tables, run to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecframe.operators.write import collection_create
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_FIELDS
from vecframe.streaming import channels as C
from vecframe.streaming import jobs as S


def article_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per article from the change log read as a stream."""
    base = run_path(spark, "changelog-stream")
    stream = S.file_stream(spark, f"{data_dir}/article_changes.parquet")
    S.changelog_stream(stream, f"{base}/sink", f"{base}/checkpoint")
    return S.changelog_state(spark, f"{base}/sink")


def article_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article collection ingested from the export read as a stream.

    After the stream has consumed the available input, the per-batch winners
    are compacted into a typed collection (latest line per id), which is
    returned read back.
    """
    base = run_path(spark, "feed-stream")
    stream = S.file_stream(spark, f"{data_dir}/article_feed.parquet")
    S.feed_ingest_stream(stream, f"{base}/sink", f"{base}/checkpoint")
    return collection_create(S.feed_collection(spark, f"{base}/sink"), f"{base}/collection", ARTICLE_FIELDS,
                             replace=True)


def streaming_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact L2 top-k answers for search requests arriving as a stream."""
    base = run_path(spark, "knn-stream")
    stream = S.file_stream(spark, f"{data_dir}/search_requests.parquet")
    S.knn_answer_stream(stream, table(spark, data_dir, "articles"), f"{base}/sink", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink").select("request_id", "rank", "id", "score")


def book_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books collection replicated from its channels, complete on each of them up to ``as_of``."""
    base = run_path(spark, "book-replica")
    stream = S.file_stream(spark, f"{data_dir}/book_messages.parquet")
    channels = table(spark, data_dir, "book_messages").select("channel").distinct()
    C.replica_stream(stream, channels, "book_id", f"{base}/sink", f"{base}/checkpoint")
    return C.replica_state(spark, "book_id", f"{base}/sink").select("book_id", "ts", "book_intro", "book_title", "as_of")
