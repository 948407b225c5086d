"""Jobs over 256-bit title sketches: nearest sketches and close pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecframe.operators.bits import binary_items, hamming_knn, hamming_pairs
from vecframe.runtime import table

SKETCH_BYTES = 32


def sketch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_items(table(spark, data_dir, "title_sketches"), "article_id", "sketch", SKETCH_BYTES)


def sketch_hamming_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every distinct sketch, the k nearest other sketches by Hamming distance."""
    return hamming_knn(sketch_items(spark, data_dir), "article_id", "sketch", SKETCH_BYTES, k)


def sketch_pair_distances(spark: SparkSession, data_dir: str, max_distance: int = 8) -> DataFrame:
    """Hamming and Tanimoto distances of every sketch pair within ``max_distance`` bits."""
    return hamming_pairs(sketch_items(spark, data_dir), "article_id", "sketch", SKETCH_BYTES, max_distance)
