"""Half-precision codec and vector normalisation against NumPy."""

import numpy as np
import pyarrow as pa

from vecframe.functions.half import decode_array, encode_array
from vecframe.plans import entities, vectors
from vecframe.runtime import table


def test_encode_rounds_like_numpy_half():
    vals = np.array([0.0, -0.0, 1.0, 65504.0, 65520.0, 1e6, -1e6, 6e-8, 2.98e-8, np.nan, 1.00048828125,
                     1.000732421875], dtype=np.float32)
    out = encode_array(pa.array([vals.tolist(), None], type=pa.list_(pa.float32())))
    assert out[1].as_py() is None
    assert out[0].as_py() == vals.astype("<f2").tobytes()


def test_decode_needs_exact_length():
    good = np.array([1.5, -2.0, 0.0, np.inf], dtype="<f2").tobytes()
    out = decode_array(pa.array([good, good[:-2], None], pa.binary()), 4).to_pylist()
    assert out[0] == [1.5, -2.0, 0.0, float("inf")]
    assert out[1] is None and out[2] is None


def test_article_vectors_to_half_matches_numpy(spark, sf001):
    got = {r.id: bytes(r.title_vector_f16) for r in vectors.article_vectors_to_half(spark, sf001).collect()}
    for r in table(spark, sf001, "articles").select("id", "title_vector").collect():
        want = np.asarray(r.title_vector, dtype=np.float32).astype("<f2").tobytes()
        assert got[r.id] == want and len(want) == 1536


def test_entity_half_to_float_matches_numpy(spark, odd_dir):
    def key(r):
        return (r[0] is None, r[0] or 0, r[1] or "", repr(r[2]))
    got = sorted(((r.entity_id, r.ext_key, None if r.embedding_from_f16 is None else
                   [float(x) if x == x else "nan" for x in r.embedding_from_f16])
                  for r in entities.entity_half_to_float(spark, odd_dir).collect()), key=key)
    want = []
    for r in table(spark, odd_dir, "mixed_entities").select("entity_id", "ext_key", "embedding_f16").collect():
        b = r.embedding_f16
        vals = None
        if b is not None and len(b) == 32:
            vals = [float(x) if x == x else "nan" for x in np.frombuffer(bytes(b), "<f2").astype(np.float32)]
        want.append((r.entity_id, r.ext_key, vals))
    assert got == sorted(want, key=key)


def test_normalize_is_idempotent(spark, sf001):
    rows = vectors.article_vector_normalize(spark, sf001).collect()
    for r in rows:
        u = np.asarray(r.unit_vector)
        if r.norm > 0:
            assert abs(np.linalg.norm(u) - 1) < 1e-9
            assert np.allclose(u / np.linalg.norm(u), u, atol=1e-12)
        else:
            assert not u.any()
