"""IEEE 754 half-precision vector codec, run as a vectorised Arrow job.

Vectors are stored as little-endian binary16 values, two bytes per element,
element i at bytes 2i and 2i+1. Encoding rounds each float to the nearest half
value (ties to even); values beyond the half range become signed infinity and
tiny values become subnormal or signed zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def encode_array(arr: pa.Array) -> pa.Array:
    """List-of-float Arrow array to binary half-precision values (NULL stays NULL)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = arr.flatten()
    vals = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float32)
    with np.errstate(over="ignore"):
        half = vals.astype("<f2")
    data = pa.py_buffer(half.tobytes())
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths * 2, out=offsets[1:])
    validity = arr.is_valid()
    out = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()), data])
    return pc.if_else(validity, out, pa.nulls(n, pa.binary()))


def decode_array(arr: pa.Array, dim: int) -> pa.Array:
    """Binary half-precision values to list<float>; NULL unless exactly 2*dim bytes."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    arr = arr.cast(pa.binary())
    lengths = pc.binary_length(arr).fill_null(-1).to_numpy(zero_copy_only=False)
    ok = lengths == 2 * dim
    rows = np.flatnonzero(ok)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[arr.offset:arr.offset + n + 1] if n else np.zeros(1, np.int32)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if n and bufs[2] is not None else np.zeros(0, np.uint8)
    idx = offsets[rows][:, None] + np.arange(2 * dim)[None, :]
    raw = np.ascontiguousarray(data[idx]) if len(rows) else np.zeros((0, 2 * dim), np.uint8)
    floats = raw.view("<f2").astype(np.float32).reshape(-1)
    out_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(np.where(ok, dim, 0), out=out_offsets[1:])
    values = pa.array(floats, pa.float32())
    mask = pa.array(~ok)
    return pa.ListArray.from_arrays(pa.array(out_offsets), values, mask=mask)


def float16_vectors(df: DataFrame, field: str, out: str, direction: str = "encode", dim: int | None = None) -> DataFrame:
    """Add column ``out``: ``field`` encoded to (or decoded from) half precision.

    ``encode`` turns ``array<float>`` into ``binary``; ``decode`` turns
    ``binary`` of exactly 2*dim bytes into ``array<float>`` (else NULL).
    """
    if direction not in ("encode", "decode"):
        raise ValueError("direction must be 'encode' or 'decode'")
    if direction == "decode" and not dim:
        raise ValueError("decoding needs the vector dimension")
    out_type = "binary" if direction == "encode" else "array<float>"
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in df.columns] + [f"`{out}` {out_type}"])

    def run(batches):
        for rb in batches:
            col = rb.column(field)
            conv = encode_array(col) if direction == "encode" else decode_array(col, dim)
            yield pa.RecordBatch.from_arrays(list(rb.columns) + [conv], names=list(rb.schema.names) + [out])

    return df.mapInArrow(run, schema)
