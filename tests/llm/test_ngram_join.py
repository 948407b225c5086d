"""The n-gram join against all pairs of small made-up texts."""

import random

import pytest

from vecframe.llm import ngram_join
from vecframe.llm.ngram_join import similar_documents


def _texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(1, 200))] for _ in range(60)]
    common = [word() for _ in range(30)]
    texts = [" ".join(b) for b in base] + [" ".join(common + b[:9]) for b in base[:20]]
    for b in base[:4]:
        for _ in range(40):
            edited = list(b)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = word()
            texts.append("\n".join(edited))
    return texts + [None, "", " \t\n", "one", "ONE", "one two", "One Two", "x " * 4000, "y z " * 3000, texts[0], texts[0]]


def _expected(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group, links = list(range(len(texts))), 0
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]):
                links += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert links > 100
    return [(d, len(s), g) for d, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("block_sets", [512, 7])
def test_join_matches_all_pairs(documents, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    texts = _texts()
    assert sorted(map(tuple, similar_documents(documents(texts)).collect())) == _expected(texts)


def test_no_documents_and_missing_ids(documents, spark):
    assert similar_documents(documents(["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (5, "A b c d"), (5, "a b c d"), (None, None), (None, "other")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents(rows).collect() if r.component_id)
    assert got == [(0, 2, 5), (5, 2, 5), (5, 2, 5)]
