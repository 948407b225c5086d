"""Hamming and Tanimoto distances between packed binary vectors.

Bit 0 of a vector is the high bit of its first byte. Distances are counted on
unsigned 32-bit words taken from the hex text of the bytes, so ``bit_count``
never sees a sign-extended value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecframe.functions import kernels as K
from vecframe.operators.grid import in_blocks

# Items on each side of a block of comparisons.
_BLOCK_ITEMS = 1 << 14


def words32(c: Column, nbytes: int) -> Column:
    """Array of unsigned 32-bit words (as bigint) of a binary column of ``nbytes`` bytes."""
    hx = F.hex(c)
    return F.array(*[F.conv(F.substring(hx, 8 * i + 1, 8), 16, 10).cast("long") for i in range(nbytes // 4)])


def _sum_bits(a: Column, b: Column, op) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(op(x, y))), F.lit(0), lambda acc, v: acc + v)


def hamming(a_words: Column, b_words: Column) -> Column:
    return _sum_bits(a_words, b_words, lambda x, y: x.bitwiseXOR(y))


def tanimoto(a_words: Column, b_words: Column) -> Column:
    """1 - |a AND b| / |a OR b|; 0 when both vectors are all zeros."""
    inter = _sum_bits(a_words, b_words, lambda x, y: x.bitwiseAND(y))
    union = _sum_bits(a_words, b_words, lambda x, y: x.bitwiseOR(y))
    return F.when(union == 0, F.lit(0.0)).otherwise(1.0 - inter.cast("double") / union.cast("double"))


def binary_items(df: DataFrame, key: str, field: str, nbytes: int) -> DataFrame:
    """Distinct (key, vector) rows whose vector is exactly ``nbytes`` long."""
    return df.select(key, field).where(F.octet_length(field) == nbytes).distinct()


def hamming_pairs(items: DataFrame, key: str, field: str, nbytes: int, max_distance: int) -> DataFrame:
    """All item pairs (left before right by (key, bytes)) within ``max_distance`` bits.

    Exact by the pigeonhole rule: cut the bits into max_distance + 1 blocks;
    two vectors within the distance agree on at least one whole block. Pairs
    are found by an equi-join on (block, value), kept only at their first
    agreeing block so each pair appears once, then verified exactly.
    """
    nblocks = max_distance + 1
    hexlen = 2 * nbytes
    if nblocks > hexlen:
        raise ValueError("max_distance too large for block pruning")
    cuts = [round(i * hexlen / nblocks) for i in range(nblocks + 1)]
    hx = F.hex(F.col(field))
    blocks = F.array(*[F.substring(hx, cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in range(nblocks)])
    base = items.select(F.col(key).alias("_k"), F.col(field).alias("_b"), blocks.alias("_blocks"),
                        words32(F.col(field), nbytes).alias("_w"))
    exploded = base.select("*", F.posexplode("_blocks").alias("_bi", "_bv"))
    left = exploded.select(*[F.col(c).alias("l" + c) for c in exploded.columns])
    right = exploded.select(*[F.col(c).alias("r" + c) for c in exploded.columns])
    cond = ((F.col("l_bi") == F.col("r_bi")) & (F.col("l_bv") == F.col("r_bv"))
            & (F.struct(F.col("l_k"), F.col("l_b")) < F.struct(F.col("r_k"), F.col("r_b"))))
    pairs = left.join(right, cond)
    earlier = F.slice(F.col("l_blocks"), 1, F.col("l_bi"))
    earlier_r = F.slice(F.col("r_blocks"), 1, F.col("l_bi"))
    first_match = ~F.exists(F.zip_with(earlier, earlier_r, lambda a, b: a == b), lambda x: x)
    scored = (pairs.where(first_match)
              .withColumn("hamming", hamming(F.col("l_w"), F.col("r_w")).cast("int"))
              .where(F.col("hamming") <= max_distance))
    return scored.select(F.col("l_k").alias("left_id"), F.col("l_b").alias("left_sketch"),
                         F.col("r_k").alias("right_id"), F.col("r_b").alias("right_sketch"), "hamming",
                         tanimoto(F.col("l_w"), F.col("r_w")).alias("tanimoto"))


def hamming_knn(items: DataFrame, key: str, field: str, nbytes: int, k: int) -> DataFrame:
    """For every item the ``k`` nearest other items by Hamming distance.

    Ties break on the neighbour's key, then its bytes (unsigned). Items meet in
    blocks of bounded size, and each block keeps its own best k per item
    before the final window.
    """
    queries = items.select(F.col(key).cast("long").alias("q_k"), F.col(field).alias("q_b"))
    others = items.select(F.col(key).cast("long").alias("n_k"), F.col(field).alias("n_b"))
    local = (in_blocks(queries, others, ["q_k", "q_b"], ["n_k", "n_b"], _BLOCK_ITEMS, _BLOCK_ITEMS)
             .applyInArrow(_nearest_in_block(nbytes, k), "q_k long, q_b binary, n_k long, n_b binary, hamming int"))
    win = Window.partitionBy("q_k", "q_b").orderBy("hamming", "n_k", "n_b")
    ranked = local.withColumn("rank", F.row_number().over(win)).where(F.col("rank") <= k)
    return ranked.select(F.col("q_k").alias(key), F.col("q_b").alias(field), "rank",
                         F.col("n_k").alias("neighbor_id"), F.col("n_b").alias(f"neighbor_{field}"), "hamming")


def _nearest_in_block(nbytes: int, k: int):
    """The best k items of one block for each of its queries."""
    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        qw, _ = K.binary_to_words(q["q_b"], nbytes)
        cw, _ = K.binary_to_words(c["n_b"], nbytes)
        qk, ck = q["q_k"].to_numpy(), c["n_k"].to_numpy()
        rows, neighbours, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step = max(1, (1 << 20) // max(len(ck), 1))
        for s in range(0, len(qk) if len(ck) else 0, step):
            d = np.zeros((len(qk[s:s + step]), len(ck)), dtype=np.int64)
            for a, b in zip(qw[s:s + step].T, cw.T):
                d += np.bitwise_count(a[:, None] ^ b[None, :])
            # equal key and equal bytes: the item itself
            other = (d > 0) | (qk[s:s + step, None] != ck[None, :])
            d[~other] = 8 * nbytes + 1
            kth = np.partition(d, min(k, len(ck)) - 1, axis=1)[:, min(k, len(ck)) - 1]
            qi, ci = np.nonzero((d <= kth[:, None]) & other)
            order = np.lexsort([*cw[ci].T[::-1], ck[ci], d[qi, ci], qi])
            qi, ci = qi[order], ci[order]
            best = np.arange(len(qi)) - np.searchsorted(qi, qi, side="left") < k
            rows.append(qi[best] + s)
            neighbours.append(ci[best])
            distances.append(d[qi[best], ci[best]])
        qi, ci = pa.array(np.concatenate(rows)), pa.array(np.concatenate(neighbours))
        return pa.table({"q_k": q["q_k"].take(qi), "q_b": q["q_b"].take(qi), "n_k": c["n_k"].take(ci),
                         "n_b": c["n_b"].take(ci), "hamming": pa.array(np.concatenate(distances), pa.int32())})
    return run
