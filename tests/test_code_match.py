"""The nearest binary code by Tanimoto distance, against a comparison of all pairs."""

import random

import pytest

from vecframe.operators import code_match


def _distance(a: bytes, b: bytes) -> float:
    x, y = int.from_bytes(a), int.from_bytes(b)
    return 1 - (x & y).bit_count() / (x | y).bit_count() if x | y else 0.0


@pytest.mark.parametrize("kind", ["near", "far", "sparse"])
def test_nearest_codes_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(code_match, "_BLOCK_CODES", 13)
    rng = random.Random(7)
    others = [(i, rng.randbytes(16)) for i in range(60)]
    if kind == "sparse":
        # few bits set, many ties, zeros on both sides
        others = [(i, (sum(1 << rng.randrange(128) for _ in range(i % 3))).to_bytes(17)[-16:]) for i in range(60)]
    others += [(100 + i, code) for i, code in others[:20]]
    queries = [(1000 + i, rng.randbytes(16)) for i in range(30)]
    if kind != "far":
        flips = [0, 1, 2, 3, 4, 6]
        queries = [(1000 + i, (int.from_bytes(rng.choice(others)[1]) ^ sum(1 << b for b in rng.sample(range(128), rng.choice(flips)))).to_bytes(16))
                   for i in range(60)]
    frames = [spark.createDataFrame([(i, bytearray(c)) for i, c in rows], "id long, code binary") for rows in (queries, others)]
    want = []
    for i, code in queries:
        distance, near = min((_distance(code, c), o) for o, c in others)
        want.append((i, near, distance))
    assert sorted(map(tuple, code_match.nearest_codes(*frames, 16).collect())) == sorted(want)
    assert code_match.nearest_codes(frames[0], frames[1].limit(0), 16).count() == 0
