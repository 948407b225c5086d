"""The prefix trie against a plain dictionary of prefixes, over small made-up conversations."""

import hashlib
import random

import numpy as np

from vecframe.llm.prefix_trie import Slots, trie_digest


def _expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saving = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saving,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is not None, x or 0) if not isinstance(x, str) else x for x in r])


def test_trie_matches_plain_prefixes(spark):
    # made-up turns; many conversations share their start, some are whole copies, one is long
    rng = random.Random(8)
    said, rows = {}, []
    for conv in range(300):
        turns = [("user", "héllo"), ("assistant", "")][:rng.choice([0, 1, 2, 2, 2])]
        turns += [(rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(rng.randint(0, 5) if conv else 200)]
        said[conv] = turns
        rows += [(conv, i or None, r or None, t or None, "x") for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "x"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in said] * 2 + [(None,)], "conv_id long")
    got = trie_digest(df, ids).collect()
    assert _order(got) == _order(_expected(said))
    with_turns = {c: t for c, t in said.items() if t}
    assert len(with_turns) < 300 and _order(trie_digest(df).collect()) == _order(_expected(with_turns))


def test_repeated_and_tied_turns_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 1, "b", "y"), (1, 1, "a", "z"), (1, None, None, None), (1, 1, "a", "z")]
    got = trie_digest(spark.createDataFrame(rows, schema)).collect()
    assert _order(got) == _order(_expected({1: [("", ""), ("a", "z"), ("a", "z"), ("b", "y")]}))
    assert trie_digest(spark.createDataFrame([], schema)).count() == 0


def test_each_key_has_its_own_slot():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    keys[:2500, 0] = 7
    slots = Slots(keys)
    assert sorted(slots.find(keys).tolist()) == list(range(5000))
    assert (slots.find(keys + np.uint64(1)) == -1).all() and len(Slots(keys[:0]).find(keys)) == 5000
