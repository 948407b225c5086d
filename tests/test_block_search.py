"""Exact search in blocks: the same answers as brute force, however the rows are cut."""

import numpy as np
import pyarrow as pa
import pytest
from vecframe.operators import bits, grid, search


@pytest.fixture()
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(search, "rows_per_block", lambda row_bytes: 7)
    monkeypatch.setattr(search, "_PAIR_ROWS", 7)
    monkeypatch.setattr(bits, "_BLOCK_ITEMS", 7)
    monkeypatch.setattr(grid, "_MIN_ROWS", 7)


def _rows(n, seed):
    # small integers make ties common; a third of the rows share one shelf, some have none
    rng = np.random.default_rng(seed)
    shelves = ["a", "b", None, "hot", "hot", "c"]
    return [(f"k{i:03d}", [float(x) for x in rng.integers(-2, 3, 3)], shelves[i % 6]) for i in range(n)]


def _l2(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("shelved", [False, True])
def test_string_keys_in_many_blocks_match_brute_force(spark, tiny_blocks, shelved):
    rows = _rows(60, 1)
    df = spark.createDataFrame(rows + [("bad", [1.0], "a"), ("none", None, "a")], "k string, v array<float>, s string")
    hits = search.knn_join(df, df, key="k", field="v", query_key="k", query_field="v", k=4, dim=3,
                           group=("s", "s") if shelved else None, exclude_self=True, result_key="near")
    want = set()
    for k, v, s in rows:
        others = sorted((_l2(v, w), o) for o, w, t in rows if o != k and (not shelved or (s is not None and s == t)))
        want |= {(k, i + 1, o, d) for i, (d, o) in enumerate(others[:4])}
    got = [tuple(r) for r in hits.select("k", "rank", "near", "score").collect()]
    assert len(got) == len(want) and set(got) == want


def test_many_queries_are_sent_in_slices_and_no_vector_is_copied_for_each(spark, tiny_blocks, monkeypatch):
    def copied(*args, **kwargs):
        raise AssertionError("both sides were copied for every slice of the other")

    monkeypatch.setattr(search, "in_blocks", copied)
    # queries that want different numbers of hits, more than a block holds
    rows = [(k, v, i % 12) for i, (k, v, _) in enumerate(_rows(50, 5))]
    df = spark.createDataFrame(rows, "k string, v array<float>, n int")
    hits = search.knn_join(df, df, key="k", field="v", query_key="k", query_field="v", k="n", dim=3, result_key="near", fields=["n"])
    want = [(k, i + 1, o, d, m) for k, v, n in rows for i, (d, o, m) in enumerate(sorted((_l2(v, w), o, m) for o, w, m in rows)[:n])]
    assert sorted(tuple(r) for r in hits.select("k", "rank", "near", "score", "n").collect()) == sorted(want)


def test_search_filters_before_ranking_and_returns_fields(spark):
    rows = _rows(40, 2)
    df = spark.createDataFrame(rows, "k string, v array<float>, s string")
    got = search.knn_search(df, [0, 0, 0], key="k", field="v", k=3, predicate="s = 'hot'", fields=["s"]).collect()
    want = sorted((_l2(v, [0, 0, 0]), k) for k, v, s in rows if s == "hot")[:3]
    assert sorted((r["rank"], r["score"], r["k"], r["s"]) for r in got) == [
        (i + 1, d, k, "hot") for i, (d, k) in enumerate(want)]


def test_every_pair_meets_once(spark, tiny_blocks):
    rows = _rows(40, 3)
    df = spark.createDataFrame(rows, "k string, v array<float>, s string")
    pairs = search.pair_join(df, df, left_key="k", right_key="k", field="v", dim=3)
    got = sorted((r.left_id, r.right_id, r.l2) for r in pairs.collect())
    assert got == [(a, b, _l2(v, w)) for a, v, _ in rows for b, w, _ in rows if a < b]
    assert search.pair_join(df.limit(0), df, left_key="k", right_key="k", field="v", dim=3).count() == 0


def test_sketches_in_many_blocks_match_brute_force(spark, tiny_blocks):
    rng = np.random.default_rng(4)
    # few distinct sketches: most distances tie
    items = sorted({(int(k), bytes(8) + bytes([int(b)] * 8)) for k, b in rng.integers(0, 30, size=(60, 2))})
    df = spark.createDataFrame(items, "k long, b binary")
    want = []
    for k, b in items:
        near = sorted((sum((x ^ y).bit_count() for x, y in zip(b, c)), o, c) for o, c in items if (o, c) != (k, b))
        want += [(k, b, i + 1, o, c, d) for i, (d, o, c) in enumerate(near[:5])]
    got = [(r[0], bytes(r[1]), r[2], r[3], bytes(r[4]), r[5]) for r in bits.hamming_knn(df, "k", "b", 16, 5).collect()]
    assert sorted(got) == sorted(want)


def test_unwanted_candidates_are_left_out_before_ranking(spark):
    cand = spark.createDataFrame([(i, [float(i)]) for i in (1, 2, 3, 3, 4, 5)], "id long, v array<double>")
    asked = spark.createDataFrame([(0, [1.0], [5, 3, 99]), (1, [1.0], []), (2, [1.0], None)], "q long, w array<double>, seen array<long>")
    hits = search.knn_join(cand, asked, key="id", field="v", query_key="q", query_field="w", k=2, dim=1, metric="IP", unwanted="seen")
    assert sorted((r.q, r.rank, r.id) for r in hits.collect()) == [(0, 1, 4), (0, 2, 2), (1, 1, 5), (1, 2, 4), (2, 1, 5), (2, 2, 4)]
