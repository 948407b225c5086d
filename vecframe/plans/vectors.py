"""Per-vector transforms of the article collection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vecframe.functions.half import float16_vectors
from vecframe.runtime import table


def normalize_vectors(df: DataFrame, key: str, field: str) -> DataFrame:
    """(key, norm, unit_vector): each vector scaled to unit length in double.

    The norm is the square root of the sum of squares in double; a zero
    vector (norm 0) is returned unchanged. Vectorised per Arrow batch.
    """
    def run(batches):
        for rb in batches:
            col = rb.column(field)
            lengths = col.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            vals = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            row = np.repeat(np.arange(len(lengths)), lengths)
            sq = np.zeros(len(lengths))
            np.add.at(sq, row, vals * vals)
            norms = np.sqrt(sq)
            div = np.where(norms > 0, norms, 1.0)[row]
            unit = vals / div
            offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
            np.cumsum(lengths, out=offsets[1:])
            valid = col.is_valid()
            unit_arr = pa.ListArray.from_arrays(pa.array(offsets), pa.array(unit, pa.float64()),
                                                mask=pc.invert(valid))
            norm_arr = pa.array(norms, pa.float64(), mask=~valid.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([rb.column(key), norm_arr, unit_arr], names=[key, "norm", "unit_vector"])

    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, field).mapInArrow(run, f"{key} {key_type}, norm double, unit_vector array<double>")


def article_vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article vector scaled to unit length, with its norm."""
    return normalize_vectors(table(spark, data_dir, "articles"), "id", "title_vector")


def article_vectors_to_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article vector as little-endian IEEE half-precision bytes."""
    arts = table(spark, data_dir, "articles").select("id", "title_vector")
    return float16_vectors(arts, "title_vector", "title_vector_f16", "encode").select("id", "title_vector_f16")
