"""Passage and near-duplicate removal against brute force over small made-up texts."""

import collections
import random

from pyspark.sql import functions as F

from vecframe.llm import minhash_dedup
from vecframe.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from vecframe.llm.substring_dedup import remove_repeated_passages


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.randint(1, 150))] for _ in range(40)]
    passage = [word() for _ in range(60)]
    texts = [" ".join(b) for b in base]
    for b in base[:15]:
        edited = list(b)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = word()
        texts += [" ".join(edited), "\n".join(b[:20] + passage[rng.randint(0, 20):] + b[20:])]
    texts += [None, "", " \t\n", "one", "ONE", "x " * 5000, "Same Words here Now ok", "same words here now OK", texts[0], texts[0]]
    return texts


def test_repeated_passages_match_brute_force(documents):
    texts = _texts()
    words = [(t or "").encode().split() for t in texts]
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for d, w in enumerate(words):
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        want[d] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents(texts)).collect()}
    assert got == want
    assert sum(n > 0 for _, n, _ in want.values()) > 10
    unnamed = remove_repeated_passages(documents(texts).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert collections.Counter(r[1:] for r in unnamed) == collections.Counter(want.values())


def _true_groups(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {d: (len(s), g, d == g) for d, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicate_groups_match_brute_force(documents):
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(texts)).collect()}
    want = _true_groups(texts)
    assert got == want
    assert sum(not kept for *_, kept in want.values()) > 5


def test_large_buckets_meet_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_BYTES", 1000)
    size = {i: 5000 if i == 7 else 100 for i in range(60)}
    members = spark.createDataFrame([(i % 2, i, n) for i, n in size.items()], "bucket long, set_id long, n_bytes long")
    blocks = collections.defaultdict(list)
    for r in minhash_dedup._blocks(members).collect():
        blocks[r.block].append((r.set_id, r.side))
    met = {frozenset((a, b)) for block in blocks.values() for a, s in block for b, t in block
           if a != b and (s != t or len({side for _, side in block}) == 1)}
    assert met == {frozenset((a, b)) for a in size for b in size if a < b and a % 2 == b % 2}
    assert max(sum(size[i] for i, _ in block if i != 7) for block in blocks.values()) < 3000


def test_dropping_near_duplicates_keeps_one_of_each_group_and_all_columns(documents):
    texts = _texts()
    docs = documents(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, (*_, k) in _true_groups(texts).items() if k]


def test_unlinked_texts_stay_whatever_their_id(spark):
    red, blue, green = ("".join(f"{c}{i} " for i in range(40)) for c in ("red", "blue", "green"))
    rows = [(None, red), (None, blue), (None, blue + "end"), (None, ""), (None, ""), (None, None), (3, green), (7, green + "end"),
            (7, "a clean text under a repeated id"), (7, "another clean text under the same id"), (8, "twice the same row here"),
            (8, "twice the same row here"), (None, green)]
    kept = [tuple(r) for r in drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(r in kept for r in rows[1:3]) == 1
    assert sorted(r for r in kept if r not in rows[1:3] and r[0]) == [rows[6], *sorted(rows[8:11])]
    assert sorted(str(r) for r in kept if r not in rows[1:3] and not r[0]) == sorted(str(r) for r in [rows[0], *rows[3:6]])


def test_empty_tables_give_empty_results(documents):
    none = documents(["x"]).limit(0)
    assert remove_repeated_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0


def test_texts_are_shuffled_once_to_remove_passages(spark):
    # made up for this test: one passage in two documents
    texts = [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(10, 70)), "alone", None]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.doc_id: r.n_removed for r in cut.collect()} == {0: 50, 1: 50, 2: 0, 3: 0}
        assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
