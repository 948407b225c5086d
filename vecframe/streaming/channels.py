"""One consistent collection from several channels: nothing is published that another channel may still precede.

Each channel sends ticks, which say that it has sent everything up to a time. The
time that all channels have reached is the frontier. Messages beyond it are held
back, from one micro-batch to the next; the others are released as one winner for
each key. A micro-batch writes its held messages, its winners and then the
ticks, each into its own folder; one that is replayed after a failure starts
from the folders of the batch before and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.changes import DELETE, INSERT
from vecframe.runtime import path_exists
from vecframe.streaming.jobs import run_to_end

TICK = "tick"
_ORDER = ("ts", "seq", "channel")


def _winners(messages: DataFrame, key: str) -> DataFrame:
    """The latest message of each key, aggregated in each task before the shuffle."""
    others = [c for c in messages.columns if c != key]
    return (messages.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*_ORDER)).alias("last"))
            .select(*[F.col(c) if c == key else F.col(f"last.{c}").alias(c) for c in messages.columns]))


def replica_stream(messages: DataFrame, channels: DataFrame, key: str, sink: str, checkpoint: str) -> None:
    """Release the messages (channel, seq, ts, op, key, further columns) of a stream up to the frontier.

    ``channels`` names the channels of the collection; one that has sent no tick yet
    holds everything back, and one that is not named counts from its first message on.
    Repeated messages, any order of arrival and any batch size give the same state.
    """
    spark = messages.sparkSession
    columns = [c for c in messages.columns if c != "batch"]
    ticks_so_far = channels.select("channel", F.lit(None).cast("long").alias("ts")).distinct()
    if not path_exists(spark, f"{sink}/ticks/batch=-1/_SUCCESS"):
        nothing = spark.createDataFrame([], messages.select(*columns).schema)
        for name, rows in (("held", nothing), ("released", nothing), ("ticks", ticks_so_far)):
            rows.write.mode("overwrite").parquet(f"{sink}/{name}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read
        sent = batch.select("channel", F.when(F.col("op") == TICK, F.col("ts")).alias("ts"))
        ticks = (read.parquet(f"{sink}/ticks/batch={batch_id - 1}").unionByName(sent).groupBy("channel").agg(F.max("ts").alias("ts"))
                 .coalesce(1).checkpoint())
        frontier = _frontier(ticks)
        changes = batch.where(F.col("op").isin(INSERT, DELETE) & F.col(key).isNotNull()).select(*columns)
        waiting = read.parquet(f"{sink}/held/batch={batch_id - 1}").unionByName(changes)
        due = F.lit(False) if frontier is None else F.col("ts") <= frontier
        waiting.where(~due).dropDuplicates(["channel", "seq"]).write.mode("overwrite").parquet(f"{sink}/held/batch={batch_id}")
        _winners(waiting.where(due), key).write.mode("overwrite").parquet(f"{sink}/released/batch={batch_id}")
        ticks.write.mode("overwrite").parquet(f"{sink}/ticks/batch={batch_id}")

    run_to_end(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())


def _frontier(ticks: DataFrame) -> int | None:
    """The time that all channels have reached; None while one of them has sent no tick."""
    least, silent = ticks.agg(F.min("ts"), F.count_if(F.col("ts").isNull())).first()
    return None if silent else least


def replica_state(spark: SparkSession, key: str, sink: str) -> DataFrame:
    """The collection as of the frontier: the rows of winning inserts, and the frontier as ``as_of``."""
    ticks = spark.read.parquet(f"{sink}/ticks")
    last = ticks.agg(F.max("batch")).first()[0]
    frontier = _frontier(ticks.where(F.col("batch") == last))
    released = spark.read.parquet(f"{sink}/released").where(F.col("batch") <= last).drop("batch")
    return (_winners(released, key).where(F.col("op") == INSERT).drop("op")
            .withColumn("as_of", F.lit(frontier).cast("long")))
