"""Structured Streaming jobs: change-log compaction, feed ingest, streaming search.

Every job reads its table folder as a file stream, checkpoints offsets (and
state) below the given location, and writes each micro-batch into its own
``batch=<id>`` folder with overwrite. A micro-batch replayed after a failure
therefore rewrites the same folder, so the sink holds every batch exactly
once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.changes import DELETE, INSERT
from vecframe.operators.search import knn_join
from vecframe.runtime import is_folder
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_DIM
from vecframe.sources import feed as FD


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet table as a stream: one file, or a folder of part files that can grow."""
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    # a stream's source must be a folder: watch the one that holds the file, for this name only
    folder, _, name = path.rpartition("/")
    return stream.option("pathGlobFilter", name).parquet(folder)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def changelog_stream(changes: DataFrame, sink: str, checkpoint: str, key: str = "article_id") -> None:
    """Keep the latest (ts, seq) message per key of a change stream, deletes included.

    A stateful aggregation holds one winner per key ever seen (deletes stay in
    state, so a late older insert cannot revive a key; no watermark may drop
    them). Update mode emits only the keys a micro-batch changed. That state
    grows with the key space, so unless the session names a state store of
    its own, the query runs on the RocksDB store, which keeps state on disk;
    the choice is recorded in the checkpoint and kept on restart.
    """
    spark = changes.sparkSession
    valid = changes.where(F.col("op").isin(INSERT, DELETE))
    win = (valid.groupBy(key)
           .agg(F.max_by(F.struct("ts", "seq", "op", "payload"), F.struct("ts", "seq")).alias("w"))
           .select(key, "w.ts", "w.seq", "w.op", "w.payload"))
    previous = spark.conf.get(_STATE_PROVIDER, None)
    if previous is None or previous.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        q = (win.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer(sink)).trigger(availableNow=True).start())
    finally:
        if previous is None:
            spark.conf.unset(_STATE_PROVIDER)
        else:
            spark.conf.set(_STATE_PROVIDER, previous)
    run_to_end(q)


def changelog_state(spark: SparkSession, sink: str, key: str = "article_id") -> DataFrame:
    """Current live rows from the emitted winners: the latest per key, deletes dropped."""
    rows = spark.read.parquet(sink)
    latest = (rows.groupBy(key)
              .agg(F.max_by(F.struct("ts", "seq", "op", "payload"), F.struct("ts", "seq")).alias("w"))
              .select(key, "w.ts", "w.seq", "w.op", "w.payload"))
    return latest.where(F.col("op") == INSERT).select(key, "ts", "seq", "payload")


def feed_ingest_stream(feed: DataFrame, sink: str, checkpoint: str) -> None:
    """Validate export lines per micro-batch: winners per id to ``updates``, rejects to ``quarantine``.

    Each batch writes its per-id winners (greatest (file_name, line_no)) and
    its rejected lines; the collection is the latest line per id over all
    batches, so arrival order, batch sizes and replays do not change it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = FD.accepted_rows(batch)
        packed = F.struct(*FD.LINE_KEY, *[F.col(c) for c in ARTICLE_COLUMNS if c != "id"])
        winners = (rows.groupBy("id").agg(F.max_by(packed, F.struct(*FD.LINE_KEY)).alias("w"))
                   .select("id", "w.*"))
        winners.write.mode("overwrite").parquet(f"{sink}/updates/batch={batch_id}")
        FD.rejected_lines(batch).write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")

    q = (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(availableNow=True).start())
    run_to_end(q)


def feed_collection(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested collection: for each id the accepted line with the greatest (file_name, line_no)."""
    rows = spark.read.parquet(f"{sink}/updates")
    return FD.latest_per_id(rows).select(*ARTICLE_COLUMNS)


def feed_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Every rejected line once, with its reason."""
    return spark.read.parquet(f"{sink}/quarantine").dropDuplicates(FD.LINE_KEY).select(*FD.LINE_KEY, "reason")


def knn_answer_stream(requests: DataFrame, articles: DataFrame, sink: str, checkpoint: str,
                      dim: int = ARTICLE_DIM) -> None:
    """Answer each micro-batch of search requests with exact L2 top-k over static articles."""
    from vecframe.plans.search import resolve_queries

    def write(batch: DataFrame, batch_id: int) -> None:
        queries = resolve_queries(batch, articles, dim)
        hits = knn_join(articles, queries, key="id", field="title_vector", query_key="request_id",
                        query_field="qvec", k="top_k", dim=dim)
        hits.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    q = (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(availableNow=True).start())
    run_to_end(q)
