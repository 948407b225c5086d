"""Filters that arrive as data, and searches in which each query has its own candidates, against plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vecframe.operators import search
from vecframe.operators.as_of import live_masks, states_at
from vecframe.operators.filters import condition_masks, one_of, parsed_filter


def test_only_well_formed_filters_are_read(spark):
    cases = {"a>=1": [("a", ">=", 1, None)], " a == 007  and  t==\"x and a>=2\" ": [("a", "==", 7, None), ("t", "in", None, ["x and a>=2"])],
             "t == \"\"": [("t", "in", None, [""])], None: [], "": None, "a = 1": None, "a>=1 and": None, "a>=1 or a<=2": None, "b>=1": None,
             "a>=\"x\"": None, "t>=\"x\"": None, "a>=-1": None, "A>=1": None, "a>=99999999999999999999": None, "a>=1\n": None,
             "a>=1; drop": None, "t==\"x": None}
    rows = spark.createDataFrame([(c,) for c in cases], "f string").select("f", parsed_filter(F.col("f"), ["a"], ["t"]).alias("c")).collect()
    assert {r.f: r.c if r.c is None else [tuple(x) for x in r.c] for r in rows} == cases


@pytest.mark.parametrize("most", [1000, 3])
def test_each_query_sees_the_rows_that_its_filter_passes(spark, monkeypatch, most):
    monkeypatch.setattr(search, "rows_per_block", lambda size: most)
    rng = random.Random(3)
    rows = [(rng.randint(0, 60), [float(rng.randint(0, 3)), 0.0], rng.choice([None, 1, 2, 3]), rng.choice(["x", "y", None])) for _ in range(200)]
    rows = list({(r[0], r[3]): r for r in rows}.values())
    queries = [(i, rng.randint(1, 9), [1.0, 0.5], rng.choice([None, "a>=2", "a<=2 and a>=2", "a==9"]), rng.choice([[], ["x"], ["y", "x"], ["z"]]))
               for i in range(20)]
    df = spark.createDataFrame(queries, "qid long, k int, qvec array<double>, f string, places array<string>").withColumn(
        "conditions", F.concat(parsed_filter(F.col("f"), ["a"], ["t"]), one_of("t", F.col("places"))))
    hits = search.knn_join_masked(spark.createDataFrame(rows, "id long, v array<double>, a long, t string"), df, condition_masks,
                                  key="id", field="v", dim=2, fields=["t"], ties=["t"]).collect()
    passes = {None: lambda a: True, "a>=2": lambda a: a and a >= 2, "a<=2 and a>=2": lambda a: a == 2, "a==9": lambda a: False}
    want = []
    for qid, k, q, f, places in queries:
        seen = sorted((sum((x - y) ** 2 for x, y in zip(v, q)), i, (t is not None, t)) for i, v, a, t in rows
                      if passes[f](a) and (not places or t in places))
        want += [(qid, n + 1, i, s, t[1]) for n, (s, i, t) in enumerate(seen[:k])]
    assert sorted(map(tuple, hits)) == want


def test_states_at_times_follow_the_latest_change(spark):
    rng = random.Random(4)
    log = [(rng.choice([1, 1, 1, 2, 3, None]), rng.randint(0, 50), n, rng.choice(["insert", "delete", "tick"])) for n in range(300)]
    times = np.array([-1, 0, 7, 20, 49, 60])
    got = states_at(spark.createDataFrame(log, "id long, ts long, seq long, op string"), "id", times).toArrow()
    queries = pa.table({"asked": times})
    mask = live_masks(queries, times)(got)(slice(0, len(times)))
    for column, key in enumerate(got["id"].to_pylist()):
        for row, at in enumerate(times):
            seen = [(ts, seq, op) for i, ts, seq, op in log if i == key and ts <= at and op != "tick"]
            assert mask[row, column] == (not seen or max(seen)[2] == "insert")
