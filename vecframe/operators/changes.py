"""Change records applied as data: point-in-time snapshots and compaction.

A change log holds one row per message with the changed key, an event time,
a message number that breaks ties in time, and an operation. The latest
message per key (greatest (ts, seq)) decides the key's state; deletes are
dropped only after that winner is chosen, so an older insert arriving late
never revives a deleted key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
DELETE = "delete"


def latest_changes(changes: DataFrame, key: str, ts: str = "ts", seq: str = "seq", op: str = "op",
                   at: int | None = None) -> DataFrame:
    """The winning message per key among insert and delete messages with ts <= at.

    ``max_by`` is aggregated partially in every task before the shuffle, so a
    key that a large share of the messages touch still sends one row per task.
    """
    valid = changes.where(F.col(op).isin(INSERT, DELETE))
    if at is not None:
        valid = valid.where(F.col(ts) <= F.lit(at))
    others = [c for c in changes.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(ts), F.col(seq))
    return (valid.groupBy(key).agg(F.max_by(packed, order).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in others]))


def snapshot_as_of(changes: DataFrame, key: str, ts: str = "ts", seq: str = "seq", op: str = "op",
                   at: int | None = None) -> DataFrame:
    """Live rows at time ``at`` (all time when None): winning inserts only."""
    win = latest_changes(changes, key, ts, seq, op, at)
    return win.where(F.col(op) == INSERT)


def state_diff(before: DataFrame, after: DataFrame, key: str, value: str) -> DataFrame:
    """Keys added, removed or modified between two states (key, value) tables.

    Returns (key, change_kind, value_before, value_after); keys whose value is
    byte-for-byte the same in both give no row.
    """
    b = before.select(F.col(key), F.col(value).alias("_before"), F.lit(True).alias("_in_b"))
    a = after.select(F.col(key), F.col(value).alias("_after"), F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    kind = (F.when(F.col("_in_b").isNull(), "added").when(F.col("_in_a").isNull(), "removed")
            .when(~F.col("_before").eqNullSafe(F.col("_after")), "modified"))
    return (j.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
            .select(key, "change_kind", F.col("_before").alias(f"{value}_before"),
                    F.col("_after").alias(f"{value}_after")))


def dedupe_messages(changes: DataFrame, message_key: str = "seq") -> DataFrame:
    """One row per message; replays are identical copies, so any copy serves."""
    return changes.dropDuplicates([message_key])


def utc_day(ts_micros: Column) -> Column:
    """UTC calendar date of a microsecond epoch time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts_micros / F.lit(86_400_000_000)).cast("int"))
