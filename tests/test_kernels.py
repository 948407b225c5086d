"""The in-task kernels against brute force, with many exact ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vecframe.functions import kernels as K


def _brute(q, x, k, metric, keys):
    out = []
    for i in range(q.shape[0]):
        if metric == "L2":
            cost = ((x - q[i]) ** 2).sum(axis=1)
        else:
            cost = -(x * q[i]).sum(axis=1)
        order = np.lexsort((keys, cost))[:k]
        out.extend((i, j) for j in order)
    return out


@settings(max_examples=60, deadline=None)
@given(nq=st.integers(1, 6), nx=st.integers(1, 40), dim=st.integers(1, 5), k=st.integers(1, 12),
       metric=st.sampled_from(["L2", "IP"]), seed=st.integers(0, 10_000))
def test_topk_matches_brute_force_with_ties(nq, nx, dim, k, metric, seed):
    rng = np.random.default_rng(seed)
    # small integers make equal scores common, so the key order decides
    q = rng.integers(-2, 3, size=(nq, dim)).astype(np.float64)
    x = rng.integers(-2, 3, size=(nx, dim)).astype(np.float64)
    keys = rng.permutation(nx).astype(np.int64) * 7 - 50
    qi, xi, sc = K.topk_pairs(q, x, k, metric, x_keys=keys)
    assert list(zip(qi.tolist(), xi.tolist())) == _brute(q, x, min(k, nx), metric, keys)


@settings(max_examples=30, deadline=None)
@given(n=st.integers(1, 30), c=st.integers(1, 8), seed=st.integers(0, 10_000))
def test_nearest_centroid_prefers_lower_index_on_ties(n, c, seed):
    rng = np.random.default_rng(seed)
    cents = rng.integers(0, 2, size=(c, 3)).astype(np.float64)
    x = rng.integers(0, 2, size=(n, 3)).astype(np.float64)
    idx, sc = K.nearest_centroids(x, cents, 1)
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    assert (idx[:, 0] == d.argmin(axis=1)).all()
    assert np.allclose(sc[:, 0], d.min(axis=1))


def test_unit_rows_keeps_zero_rows():
    m = np.array([[3.0, 4.0], [0.0, 0.0]])
    u = K.unit_rows(m)
    assert np.allclose(u[0], [0.6, 0.8]) and not u[1].any()


def test_popcount_of_binary_words():
    import pyarrow as pa
    w, ok = K.binary_to_words(pa.array([b"\xff" * 8 + b"\x00" * 8, b"\x01" * 16, None, b"\x00" * 15]), 16)
    assert ok.tolist() == [True, True, False, False]
    assert K.popcount_rows(w).tolist() == [64, 16]
