"""Rules for malformed input and table layouts, with rows written out by hand."""

import tempfile

import pytest
from pyspark.sql import functions as F

from vecframe.functions import json as J
from vecframe.operators.bits import hamming_knn
from vecframe.operators.components import connected_components
from vecframe.operators.mutate import delete_where, upsert
from vecframe.operators.write import collection_create
from vecframe.plans import reads, streams
from vecframe.plans.changes import article_current_state
from vecframe.sources import feed


def test_only_one_whole_json_value_parses(spark):
    # made up for the test: valid objects, and objects with text behind them
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in df.where(J.is_object(J.parse(F.col("t")))).collect()}
    assert got == {0, 1}


def test_integers_and_vectors_are_checked_to_the_last_character(spark):
    df = spark.createDataFrame([("12",), ("-7",), ("12\n",), ("12\r\n",), ("1.5",), ("",)], "t string")
    assert [r[0] for r in df.select(feed._try_long(F.col("t"))).collect()] == [12, -7, None, None, None, None]
    df = spark.createDataFrame([("[1, 2]",), ("[1e39, 2]",), ("[3.4e38, -1]",), ("[1\n, 2]",), ("[1]",), (None,)], "t string")
    assert [r[0] for r in df.select(feed.is_vector_text(F.col("t"), 2)).collect()] == [True, False, True, False, False, False]


def test_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(edges, "a", "b").groupBy("component").count().collect()
    assert [(r[0], r[1]) for r in got] == [(0, 1001)]


def test_components_ignore_nulls_and_loops(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (9, 9), (None, 4), (3, 8)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges, "a", "b").collect()} == {(3, 3), (5, 3), (8, 3)}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_empty_sketch_table_has_no_neighbours(spark):
    assert hamming_knn(spark.createDataFrame([], "k long, b binary"), "k", "b", 32, 5).count() == 0


def test_written_collection_is_read_by_name_at_its_newest_version(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(i, i * 10) for i in range(20)], "id long, claps long")
    collection_create(rows, f"{base}/stories")
    collection_create(rows.where("id < 10"), f"{base}/stories", replace=True)
    got = reads.configured_read(spark, base, {"collection": "stories", "predicate": "claps >= 50", "fields": "id"})
    assert sorted(r.id for r in got.collect()) == [5, 6, 7, 8, 9]


@pytest.mark.parametrize("files", [1, 3])
def test_change_stream_reads_folders_of_part_files(spark, sf001, files):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf001}/article_changes.parquet").repartition(files).write.parquet(f"{base}/article_changes.parquet")
    got = streams.article_changelog_stream(spark, base)
    want = article_current_state(spark, sf001)
    assert got.select("article_id", "seq").exceptAll(
        spark.read.parquet(f"{sf001}/article_changes.parquet").select("article_id", "seq")).count() == 0
    assert got.count() == want.count()


def test_repeated_updates_need_an_order(spark):
    base = spark.createDataFrame([(1, "a")], "id long, v string")
    twice = spark.createDataFrame([(1, "b"), (1, "c"), (2, "d")], "id long, v string")
    with pytest.raises(ValueError, match="2 updates of key 1"):
        upsert(base, twice, "id")
    assert {tuple(r) for r in upsert(base, twice, "id", ["v"]).collect()} == {(1, "c"), (2, "d")}


def test_delete_can_be_limited_to_a_partition(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, "b")], "id long, partition string")
    assert {tuple(r) for r in delete_where(rows, "id = 1", "b").collect()} == {(1, "a"), (None, "b"), (2, "b")}
