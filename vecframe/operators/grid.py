"""Compare every row of one table with every row of another, in blocks of bounded size.

Both tables are cut into slices by a hash of their key, and each pair of
slices meets in one cogroup. No side is collected or broadcast: a larger table
gives more blocks, not larger ones, and a small one is simply a single slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that can only match equal values are first dealt into this many bins by that value.
BINS = 1024
# A slice smaller than this is not worth a task of its own.
_MIN_ROWS = 256
BLOCK_KEYS = ["_bin", "_left_slice", "_right_slice"]


def rows_per_block(row_bytes: int, budget: int = 32 << 20) -> int:
    """Rows of ``row_bytes`` each that fit the memory given to one side of a block."""
    return max(1, budget // row_bytes)


def in_blocks(left: DataFrame, right: DataFrame, left_key: list[str], right_key: list[str],
              left_rows: int, right_rows: int, match: tuple[str, str] | None = None):
    """Cogroups (left block, right block) in which each pair of rows meets exactly once.

    With ``match=(left_col, right_col)`` only rows whose values fall into the same
    hash bin meet, so the caller still compares the values. A value held by a
    large share of the rows gets as many slices as its rows ask for.
    """
    tasks = left.sparkSession.sparkContext.defaultParallelism

    def binned(df: DataFrame, column: str | None) -> DataFrame:
        value = F.lit(0) if column is None else F.pmod(F.xxhash64(column), F.lit(BINS))
        return df.withColumn("_bin", value.cast("int"))

    def slices(rows: Column, most: int, at_least: Column) -> Column:
        return F.greatest(F.ceil(rows / most), at_least).cast("int")

    left = binned(left, match and match[0])
    right = binned(right, match and match[1])
    # at most BINS rows
    sizes = F.broadcast(
        left.groupBy("_bin").agg(F.count(F.lit(1)).alias("_nl"))
        .join(right.groupBy("_bin").agg(F.count(F.lit(1)).alias("_nr")), "_bin")
        .select("_bin", slices(F.col("_nl"), left_rows, F.lit(1)).alias("_ls"),
                slices(F.col("_nr"), right_rows, F.least(F.lit(tasks), F.ceil(F.col("_nr") / _MIN_ROWS))).alias("_rs")))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    lb = (left.join(sizes, "_bin")
          .withColumn("_left_slice", F.pmod(F.xxhash64(*left_key), F.col("_ls")).cast("int"))
          .withColumn("_right_slice", every("_rs")).drop("_ls", "_rs"))
    rb = (right.join(sizes, "_bin")
          .withColumn("_right_slice", F.pmod(F.xxhash64(*right_key), F.col("_rs")).cast("int"))
          .withColumn("_left_slice", every("_ls")).drop("_ls", "_rs"))
    return lb.groupBy(*BLOCK_KEYS).cogroup(rb.groupBy(*BLOCK_KEYS))
