"""Properties of splits, ranks, mutations and change compaction, on small built rows."""

import pytest
from pyspark.sql import functions as F

from vecframe.operators import changes as C
from vecframe.operators.mutate import auto_id, delete_by_keys, delete_where, upsert
from vecframe.plans import reads
from vecframe.runtime import table


def test_auto_id_is_repeatable(spark):
    df = spark.createDataFrame([(f"file{i % 4}", i) for i in range(40)], "file_name string, line_no long")
    a = sorted(tuple(r) for r in auto_id(df, ["file_name", "line_no"]).collect())
    b = sorted(tuple(r) for r in auto_id(df.repartition(7), ["file_name", "line_no"]).collect())
    assert a == b and sorted(r[2] for r in a) == list(range(40))


def test_upsert_replaces_adds_and_is_idempotent(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    upd = spark.createDataFrame([(2, "B"), (4, "D")], "id long, v string")
    once = upsert(base, upd, "id")
    twice = upsert(once, upd, "id")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    dup = spark.createDataFrame([(2, "x", 1), (2, "y", 5)], "id long, v string, o int")
    got = upsert(base, dup, "id", order_by=["o"])
    assert (2, "y") in [tuple(r) for r in got.collect()]


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "The Launchpad", 5), (3, "The Launchpad", 500)],
                               "id long, publication string, claps long")
    kept = delete_where(df, (F.col("publication") == "The Launchpad") & (F.col("claps") < 100))
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    gone = delete_by_keys(df, spark.createDataFrame([(2,), (9,), (None,)], "id long"), "id")
    assert sorted(r.id for r in gone.collect()) == [1, 3]


def test_change_compaction_does_not_depend_on_order(spark):
    # made-up change rows: re-insert after delete, equal times, delete of an absent key,
    # an old insert arriving after its delete, and a replayed message
    rows = [(1, 10, 0, "insert", "a"), (1, 20, 1, "delete", None), (1, 30, 2, "insert", "b"),
            (2, 10, 3, "insert", "c"), (2, 10, 4, "delete", None),
            (3, 50, 5, "delete", None),
            (4, 40, 7, "delete", None), (4, 35, 8, "insert", "late"),
            (5, 5, 9, "insert", "x"), (5, 5, 9, "insert", "x"), (6, 1, 10, "upsert", "bad")]
    schema = "article_id long, ts long, seq long, op string, payload string"
    df = spark.createDataFrame(rows, schema)
    want = [(1, 30, 2, "b"), (5, 5, 9, "x")]
    for variant in (df, df.repartition(5), spark.createDataFrame(list(reversed(rows)), schema)):
        got = C.snapshot_as_of(variant, "article_id").select("article_id", "ts", "seq", "payload")
        assert sorted(tuple(r) for r in got.collect()) == want
    at20 = C.snapshot_as_of(df, "article_id", at=20).select("article_id", "payload").collect()
    assert sorted(tuple(r) for r in at20) == [(5, "x")]


def test_read_options_are_checked(spark, sf001):
    with pytest.raises(ValueError, match="unknown field"):
        reads.configured_read(spark, sf001, {"collection": "articles", "fields": "id, nope"})
    with pytest.raises(ValueError, match="num_partitions"):
        reads.configured_read(spark, sf001, {"collection": "articles", "num_partitions": 0})
    with pytest.raises(ValueError, match="predicate"):
        reads.configured_read(spark, sf001, {"collection": "articles", "predicate": "claps >="})
    df = reads.configured_read(spark, sf001, {"collection": "articles", "num_partitions": 5,
                                              "fields": " claps,id ", "predicate": "claps >= 0"})
    assert df.columns == ["id", "claps"] and df.rdd.getNumPartitions() == 5


def test_range_and_predicate_combine_as_whole_expressions(spark):
    from vecframe.sources.scan import key_range_scan
    df = spark.createDataFrame([(i, i * 10) for i in range(10)], "id long, claps long")
    got = key_range_scan(df, "id", 2, 4, "claps >= 30 OR claps < 10")
    assert sorted(r.id for r in got.collect()) == [3, 4]
    assert key_range_scan(df, "id", 5, 4).count() == 0


def _expected_splits(keys, n):
    keys = sorted(keys)
    m = len(keys)
    out = {}
    for r, k in enumerate(keys):
        sid = min(r // (m // n), n - 1) if m >= n else r
        lo, hi, c = out.get(sid, (k, k, 0))
        out[sid] = (min(lo, k), max(hi, k), c + 1)
    return sorted((s, lo, hi, c) for s, (lo, hi, c) in out.items())


def test_replacing_a_collection_keeps_the_old_version(spark):
    import os
    import tempfile
    from vecframe.operators.write import collection_create, read_collection

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "coll")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    collection_create(first, path)
    with pytest.raises(ValueError, match="already exists"):
        collection_create(second, path)
    got = collection_create(second, path, replace=True)
    assert sorted(r.id for r in got.collect()) == [2, 3]
    assert sorted(r.id for r in read_collection(spark, path).collect()) == [2, 3]
    versions = [d for d in os.listdir(path) if d.startswith("v-")]
    assert len(versions) == 2


def test_upsert_reads_its_updates_once(spark, sf001):
    articles = spark.read.parquet(f"{sf001}/articles.parquet").select("id", "claps")
    feed = spark.read.parquet(f"{sf001}/article_changes.parquet")
    updates = feed.groupBy(F.col("article_id").alias("id")).agg(F.max("ts").cast("string").alias("claps"))
    merged = upsert(articles.withColumn("claps", F.col("claps").cast("string")), updates, "id")
    # the merge itself reads the kept updates, not the feed they come from
    assert not any("article_changes" in f for f in merged.inputFiles())
    assert merged.count() == articles.select("id").union(updates.select("id")).distinct().count()
