"""NumPy kernels that run inside Spark tasks on Arrow batches.

Scores follow the collection's metric rules: L2 is the sum of squared
differences in double with no square root, IP the sum of products, both best
first after ordering (ascending L2, descending IP). Candidate screening uses
BLAS matrix products; every reported score is then recomputed pair by pair so
the value does not depend on how rows were blocked, and ties break on the
lower index (or key).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relative slack of the BLAS screening step against the pairwise recomputation.
_SCREEN_SLACK = 1e-10
_PAIR_CHUNK = 1 << 20  # pairs x dim values recomputed at once
_BLOCK_PAIRS = 1 << 20  # pairs screened at once


def list_to_matrix(arr: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Turn an Arrow list array of vectors into an (n, dim) float64 matrix.

    Returns the matrix of the rows that hold exactly ``dim`` non-null values and
    a boolean mask telling which input rows those are.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim)), np.zeros(0, dtype=bool)
    lengths = arr.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    ok = lengths == dim
    flat = arr.flatten()
    if flat.null_count:
        # rows with a null element are unusable
        starts = np.concatenate([[0], np.cumsum(np.where(lengths > 0, lengths, 0))])
        bad = np.flatnonzero(flat.is_null().to_numpy(zero_copy_only=False))
        row_of = np.searchsorted(starts, bad, side="right") - 1
        ok[row_of] = False
        flat = flat.fill_null(0)
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if ok.all():
        return values.reshape(n, dim), ok
    lens = np.where(lengths > 0, lengths, 0)
    starts = np.concatenate([[0], np.cumsum(lens)])[:-1]
    rows = np.flatnonzero(ok)
    if len(rows) == 0:
        return np.zeros((0, dim)), ok
    idx = starts[rows][:, None] + np.arange(dim)[None, :]
    return values[idx], ok


def matrix_to_list(mat: np.ndarray, value_type: pa.DataType = pa.float64()) -> pa.Array:
    """(n, dim) matrix to an Arrow list array of length n."""
    n, dim = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    values = pa.array(mat.reshape(-1), type=value_type)
    return pa.ListArray.from_arrays(offsets, values)


def unit_rows(mat: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length in double; all-zero rows stay zero."""
    norm = np.sqrt((mat * mat).sum(axis=1))
    safe = np.where(norm > 0, norm, 1.0)
    return mat / safe[:, None]


def pair_scores(a: np.ndarray, b: np.ndarray, metric: str, ai: np.ndarray, bi: np.ndarray) -> np.ndarray:
    """Exact scores, in double, of the pairs (row ``ai[i]`` of ``a``, row ``bi[i]`` of ``b``).

    Vectors are gathered a chunk of pairs at a time.
    """
    out = np.empty(len(ai))
    step = max(1, _PAIR_CHUNK // max(a.shape[1], 1))
    for s in range(0, len(ai), step):
        x, y = a[ai[s:s + step]], b[bi[s:s + step]]
        if metric == "L2":
            d = x - y
            out[s:s + step] = (d * d).sum(axis=1)
        else:
            out[s:s + step] = (x * y).sum(axis=1)
    return out


def may_be_within(a: np.ndarray, b: np.ndarray, max_l2: float) -> np.ndarray:
    """Mask of the pairs of rows that BLAS screening can't put beyond a squared L2 of ``max_l2``."""
    norms = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :]
    return norms - 2.0 * (a @ b.T) <= max_l2 + 1e-9 * norms + 1e-12


def _screen(q: np.ndarray, x: np.ndarray, metric: str, qn: np.ndarray, xn: np.ndarray):
    """Approximate cost matrix (lower is better) and a per-row error bound."""
    approx = q @ x.T
    if metric == "L2":
        approx *= -2.0
        approx += qn[:, None]
        approx += xn[None, :]
        err = _SCREEN_SLACK * (qn[:, None] + (xn.max() if len(xn) else 0.0)) + 1e-300
    else:
        np.negative(approx, out=approx)
        err = _SCREEN_SLACK * np.sqrt(qn)[:, None] * (np.sqrt(xn.max()) if len(xn) else 0.0) + 1e-300
    return approx, err


def topk_pairs(
    q: np.ndarray,
    x: np.ndarray,
    k: int | np.ndarray,
    metric: str,
    allowed=None,
    x_keys: np.ndarray | None = None,
    worst: np.ndarray | None = None,
):
    """For each row of ``q`` the ``k`` best rows of ``x``; ``k`` is one number or one for each row of ``q``.

    ``worst`` holds for each row of ``q`` a cost (L2, or the negative product) beyond
    which rows of ``x`` are not wanted, such as that of the ``k``-th found elsewhere.

    ``allowed(start, shape)`` may exclude pairs: given the first query row of
    a block and the block's (rows, len(x)) shape it returns a boolean mask of
    that shape, False for excluded pairs. Ties break on ``x_keys`` (default: the row
    index of ``x``). Returns flat arrays (query_row, x_row, score) sorted by
    query row, then score best first, then key.
    """
    nq, nx = q.shape[0], x.shape[0]
    ks = np.broadcast_to(np.asarray(k), nq)
    if nq == 0 or nx == 0 or ks.max() <= 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0)
    keys = np.arange(nx) if x_keys is None else x_keys
    qn = (q * q).sum(axis=1)
    xn = (x * x).sum(axis=1)
    block = max(1, _BLOCK_PAIRS // max(nx, 1))
    out_q, out_x, out_s = [], [], []
    for s in range(0, nq, block):
        qb = q[s:s + block]
        approx, err = _screen(qb, x, metric, qn[s:s + block], xn)
        if allowed is not None:
            approx[~allowed(s, approx.shape)] = np.inf
        slack = 2.0 * err[:, 0]
        limit = np.full(len(qb), np.inf) if worst is None else worst[s:s + block]
        mask = approx <= (limit + slack)[:, None]
        kk = min(max(int(ks[s:s + block].max()), 1), nx)
        crowded = np.flatnonzero(np.count_nonzero(mask, axis=1) > kk)
        if len(crowded):
            rows = approx[crowded]
            kth = np.partition(rows, kk - 1, axis=1)[:, kk - 1]
            mask[crowded] = rows <= (np.minimum(kth, limit[crowded]) + slack[crowded])[:, None]
        qi, xi = np.nonzero(mask)
        possible = np.isfinite(approx[qi, xi])
        qi, xi = qi[possible], xi[possible]
        if len(qi) == 0:
            continue
        sc = pair_scores(qb, x, metric, qi, xi)
        cost = sc if metric == "L2" else -sc
        order = np.lexsort((keys[xi], cost, qi))
        qi, xi, sc = qi[order], xi[order], sc[order]
        # keep the first k of every query row
        first = np.searchsorted(qi, qi, side="left")
        pos = np.arange(len(qi)) - first
        keep = pos < ks[s + qi]
        out_q.append(qi[keep] + s)
        out_x.append(xi[keep])
        out_s.append(sc[keep])
    if not out_q:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0)
    return np.concatenate(out_q), np.concatenate(out_x), np.concatenate(out_s)


def merge_topk(qi: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int, metric: str):
    """Keep the best ``k`` (score, key) entries per query row of merged candidates."""
    cost = scores if metric == "L2" else -scores
    order = np.lexsort((keys, cost, qi))
    qi, keys, scores = qi[order], keys[order], scores[order]
    first = np.searchsorted(qi, qi, side="left")
    keep = (np.arange(len(qi)) - first) < k
    return qi[keep], keys[keep], scores[keep]


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, k: int):
    """For each row of ``x`` the ``k`` nearest centroids by exact squared L2.

    Ties go to the lower centroid index. Returns (index (n, k), score (n, k)),
    with k capped at the number of centroids.
    """
    k = min(k, centroids.shape[0])
    qi, ci, sc = topk_pairs(x, centroids, k, "L2")
    n = x.shape[0]
    return ci.reshape(n, k), sc.reshape(n, k)


def popcount_rows(words: np.ndarray) -> np.ndarray:
    """Number of set bits per row of a (n, w) uint64 matrix."""
    return np.bitwise_count(words).sum(axis=1).astype(np.int64)


def binary_to_words(arr: pa.Array, nbytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary array of packed bit vectors to (n, nbytes/8) big-endian uint64 words.

    Rows that are NULL or not exactly ``nbytes`` long are masked out.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, nbytes // 8), dtype=np.uint64), np.zeros(0, dtype=bool)
    arr = arr.cast(pa.binary())
    lengths = pc.binary_length(arr).fill_null(-1).to_numpy(zero_copy_only=False)
    ok = lengths == nbytes
    rows = np.flatnonzero(ok)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[arr.offset:arr.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    idx = offsets[rows][:, None] + np.arange(nbytes)[None, :]
    buf = np.ascontiguousarray(data[idx]) if len(rows) else np.zeros((0, nbytes), np.uint8)
    words = buf.view(">u8").astype(np.uint64)
    return words, ok
