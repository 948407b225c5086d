"""Connected components against a union-find over the same edges."""

from compare import duck
from vecframe.operators.components import connected_components
from vecframe.plans import search
from vecframe.plans.reference_sql import reference_sql


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (10, 12), (10, 13), (20, 20)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 12: 10, 13: 10}


def test_near_duplicate_groups_match_union_find(spark, odd_dir):
    pairs = duck(odd_dir).execute(reference_sql("near_duplicate_articles")).fetchall()
    want = _union_find([(a, b) for a, b, _ in pairs])
    got = {r.id: (r.group_id, r.group_size) for r in search.near_duplicate_groups(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for k, (g, n) in got.items():
        assert n == sum(1 for x in want.values() if x == g)
