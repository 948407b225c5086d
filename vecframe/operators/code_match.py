"""The nearest binary code by Tanimoto distance, without comparing all codes where near ones exist.

Two codes that differ in fewer bits than they have 32-bit words agree on a whole
word, so an equality join finds every such pair. A code with ``p`` bits set is at a
similarity of p / (p + n) at most from any code that differs in n bits. Where the join
found a better one, the search is over; only the other codes are compared with all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.functions import kernels as K
from vecframe.operators.bits import tanimoto, words32
from vecframe.operators.grid import in_blocks

# Codes on each side of a block of comparisons.
_BLOCK_CODES = 1 << 14


def nearest_codes(queries: DataFrame, others: DataFrame, nbytes: int) -> DataFrame:
    """(id, near_id, tanimoto): for each query the other code at the smallest distance, ties to the lowest id.

    Both sides hold (id long, code binary of ``nbytes``). Equal codes of ``others``
    count as one with their lowest id, so many copies of a code cost no more than one.
    Without other codes there are no rows. Two codes of zeros are at distance 0.
    """
    words = nbytes // 4
    others = others.groupBy("code").agg(F.min("id").alias("id"))

    def by_word(df: DataFrame, name: str) -> DataFrame:
        df = df.select(F.col("id").alias(f"{name}_id"), words32(F.col("code"), nbytes).alias(f"{name}_words"))
        return df.select("*", F.posexplode(f"{name}_words").alias("place", "word"))

    pairs = by_word(queries, "q").join(by_word(others, "o"), ["place", "word"])
    best = F.min(F.struct(tanimoto(F.col("q_words"), F.col("o_words")).alias("tanimoto"), F.col("o_id").alias("near_id")))
    near = pairs.groupBy(F.col("q_id").alias("id")).agg(best.alias("best")).select("id", "best.*")
    # found by the join, and nothing outside it can be as near
    ones = F.aggregate(words32(F.col("code"), nbytes), F.lit(0), lambda n, word: n + F.bit_count(word))
    settled = (near.join(queries.select("id", ones.alias("ones")), "id")
               .where(1 - F.col("tanimoto") > F.col("ones") / (F.col("ones") + words) + 1e-12)
               .select("id", "near_id", "tanimoto").checkpoint())
    rest = queries.join(settled, "id", "left_anti").select(F.col("id").alias("q_id"), F.col("code").alias("q_code"))
    local = (in_blocks(rest, others.select(F.col("id").alias("o_id"), F.col("code").alias("o_code")), ["q_id"], ["o_id"], _BLOCK_CODES, _BLOCK_CODES)
             .applyInArrow(_best_in_block(nbytes), "id long, near_id long, tanimoto double"))
    compared = (local.groupBy("id").agg(F.min(F.struct("tanimoto", "near_id")).alias("best"))
                .select("id", "best.near_id", "best.tanimoto"))
    return settled.unionByName(compared)


def _best_in_block(nbytes: int):
    """The nearest code of one block for each of its queries."""
    def run(q: pa.Table, o: pa.Table) -> pa.Table:
        o = o.sort_by("o_id")
        a, _ = K.binary_to_words(q["q_code"], nbytes)
        b, _ = K.binary_to_words(o["o_code"], nbytes)
        best, distance = np.zeros(len(a) if len(b) else 0, np.int64), np.zeros(len(a) if len(b) else 0)
        step = max(1, (1 << 20) // max(len(b), 1))
        for s in range(0, len(best), step):
            both = sum(np.bitwise_count(x[:, None] & y[None, :]).astype(np.int64) for x, y in zip(a[s:s + step].T, b.T))
            either = K.popcount_rows(a[s:s + step])[:, None] + K.popcount_rows(b)[None, :] - both
            d = np.where(either == 0, 0.0, 1.0 - both / np.maximum(either, 1))
            best[s:s + step] = d.argmin(axis=1)  # the first of equals has the lowest id
            distance[s:s + step] = d.min(axis=1)
        return pa.table({"id": q["q_id"].slice(0, len(best)), "near_id": o["o_id"].take(pa.array(best)), "tanimoto": pa.array(distance)})
    return run
