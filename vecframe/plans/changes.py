"""Jobs over the article change log: dedup, snapshots, compaction, merge, checks.

The log (``article_changes``) holds insert and delete messages per article,
with event time ``ts`` in microseconds and message number ``seq``; replays are
identical copies of a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import json as J
from vecframe.operators import changes as C
from vecframe.operators.mutate import delete_by_keys
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_FIELDS, with_schema

KEY = "article_id"
SNAPSHOT_AT = 1777593600000000  # 2026-05-01 00:00 UTC
DIFF_FROM = 1772323200000000  # 2026-03-01 00:00 UTC
PAYLOAD_TEXT = ["title", "link", "publication"]
PAYLOAD_INTS = ["reading_time", "claps", "responses"]


def change_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change message (distinct seq), columns unchanged."""
    return C.dedupe_messages(table(spark, data_dir, "article_changes"), "seq")


def current_state(changes: DataFrame, at: int | None = None) -> DataFrame:
    """Live articles from the log (at a time, or now): article_id, ts, seq, payload."""
    return C.snapshot_as_of(changes, KEY, at=at).select(KEY, "ts", "seq", "payload")


def article_snapshot_as_of(spark: SparkSession, data_dir: str, at: int = SNAPSHOT_AT) -> DataFrame:
    """Live state of every article at ``at`` (microseconds since the epoch)."""
    return current_state(table(spark, data_dir, "article_changes"), at)


def article_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted current state of every article from the whole log."""
    return current_state(table(spark, data_dir, "article_changes"))


def article_state_diff(spark: SparkSession, data_dir: str, t1: int = DIFF_FROM, t2: int = SNAPSHOT_AT) -> DataFrame:
    """Articles added, removed or modified between the states at t1 and t2."""
    log = table(spark, data_dir, "article_changes")
    return C.state_diff(current_state(log, t1), current_state(log, t2), KEY, "payload")


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct articles per UTC day of event time and operation."""
    log = table(spark, data_dir, "article_changes")
    return (log.withColumn("day", C.utc_day(F.col("ts")))
            .groupBy("day", "op")
            .agg(F.countDistinct("seq").alias("messages"), F.countDistinct(KEY).alias("articles")))


def change_reject_reason(op: Column, v: Column) -> Column:
    """First failing rule of a change message, NULL when it may be applied.

    ``v`` is the payload parsed once to a Variant (NULL when it is not JSON).
    """
    is_insert = op == C.INSERT
    missing = F.lit(False)
    for name in PAYLOAD_TEXT + PAYLOAD_INTS:
        missing = missing | ~J.has_key(v, f"$.{name}")
    bad_type = F.coalesce(J.kind(v, "$.title") != "STRING", F.lit(True))
    for name in ("link", "publication"):
        k = J.kind(v, f"$.{name}")
        bad_type = bad_type | F.coalesce(~k.isin("STRING", "VOID"), F.lit(True))
    for name in PAYLOAD_INTS:
        bad_type = bad_type | F.coalesce(J.kind(v, f"$.{name}") != "BIGINT", F.lit(True))
    return (F.when(~F.coalesce(op.isin(C.INSERT, C.DELETE), F.lit(False)), "bad_op")
            .when(is_insert & ~J.is_object(v), "bad_payload")
            .when(is_insert & missing, "missing_field")
            .when(is_insert & bad_type, "bad_type"))


def change_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each malformed message once, with the first rule it breaks."""
    log = C.dedupe_messages(table(spark, data_dir, "article_changes"), "seq")
    parsed = log.withColumn("_v", J.parse(F.col("payload")))
    return (parsed.withColumn("reason", change_reject_reason(F.col("op"), F.col("_v")))
            .where(F.col("reason").isNotNull()).select("seq", KEY, "reason"))


def merge_changes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """The collection after applying the whole log, with an ``_indexed`` flag.

    Articles without a change stay, a winning delete removes the row, a winning
    insert takes the payload's typed fields and keeps the stored vector (NULL
    for ids new to the collection). ``_indexed`` tells whether the id was in
    the collection before.

    Plan: the collection is left-joined with the per-key winners (one row per
    changed key, which adaptive execution broadcasts when it is small, so the
    vectors need not move), and the winners for new ids come from an anti-join
    against the collection's id column alone.
    """
    win = (C.latest_changes(changes, KEY).select(F.col(KEY).alias("id"), "op", "payload")
           .withColumn("_v", J.parse(F.col("payload"))))
    existing = articles.join(win, "id", "left")
    changed = F.col("op").isNotNull()
    kept_cols = []
    for name in ARTICLE_COLUMNS:
        if name in ("id", "title_vector"):
            kept_cols.append(F.col(name))
        else:
            kept_cols.append(F.when(changed, _payload_col(name)).otherwise(F.col(name)).alias(name))
    old = (existing.where(~changed | (F.col("op") == C.INSERT))
           .select(*kept_cols, F.lit(True).alias("_indexed")))
    fresh = win.where(F.col("op") == C.INSERT).join(articles.select("id"), "id", "left_anti")
    new_cols = []
    for name in ARTICLE_COLUMNS:
        if name == "id":
            new_cols.append(F.col("id"))
        elif name == "title_vector":
            new_cols.append(F.lit(None).cast("array<float>").alias(name))
        else:
            new_cols.append(_payload_col(name).alias(name))
    return old.unionByName(fresh.select(*new_cols, F.lit(False).alias("_indexed")))


def _payload_col(name: str) -> Column:
    v = F.col("_v")
    obj = J.is_object(v)
    if name in PAYLOAD_TEXT:
        return F.when(obj, J.string_at(v, f"$.{name}"))
    return F.when(obj, J.integer_at(v, f"$.{name}"))


def apply_changes_to_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change log into the collection and write it to a new location."""
    merged = merge_changes(table(spark, data_dir, "articles"), table(spark, data_dir, "article_changes"))
    path = run_path(spark, "articles-merged")
    with_schema(merged, ARTICLE_FIELDS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def index_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the updated collection, those an index over the original ids covers, and the rest."""
    merged = merge_changes(table(spark, data_dir, "articles"), table(spark, data_dir, "article_changes"))
    return (merged.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count(F.when(F.col("_indexed"), 1)).alias("indexed_rows"))
            .withColumn("pending_rows", F.col("total_rows") - F.col("indexed_rows")))


def articles_delete_by_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose id has no delete message anywhere in the log."""
    log = table(spark, data_dir, "article_changes")
    keys = log.where(F.col("op") == C.DELETE).select(F.col(KEY).alias("id")).distinct()
    return delete_by_keys(table(spark, data_dir, "articles"), keys, "id")
