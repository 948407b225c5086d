"""Hot keys and hot lists: results stay exact when a large share of rows meets in one place."""

import numpy as np
import pytest
from vecframe.operators.changes import snapshot_as_of
from vecframe.operators.search import knn_join


def test_hot_key_compaction_aggregates_before_the_shuffle(spark):
    # made-up change rows: one article gets a third of all messages
    rows = [(1 if i % 3 == 0 else i, i, i, "insert", f"p{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "article_id long, ts long, seq long, op string, payload string")
    snap = snapshot_as_of(df, "article_id")
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    got = {r.article_id: r.payload for r in snap.collect()}
    assert got[1] == "p297" and len(got) == 200
