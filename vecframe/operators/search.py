"""Exact nearest-neighbour search and pairwise distances over float vectors.

Plan shape: queries of bounded size are sent to the tasks that read the
candidates, so no candidate vector is moved; each task scores its rows with BLAS
and keeps its own best k per query, and a window over (query, score, key) picks
the global top k. Where the queries are a large table themselves, they are sent in
slices of bounded size, with one pass over the candidates for each slice: no vector is
copied to disk once for every slice it has to meet. Keys may be integers or strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, IntegralType, StructField, StructType

from vecframe.functions import kernels as K
from vecframe.operators.grid import in_blocks, rows_per_block
from vecframe.runtime import ensure_parallel, run_path, saved

METRICS = ("L2", "IP", "COSINE")
# Rows on each side of a block whose pairs may all be returned.
_PAIR_ROWS = 1024
# Candidates scored at a time, and hits that a task holds before it reduces them to the best.
_SCORED_ROWS = 4096
_HELD_HITS = 1 << 17
# Queries sent at once at most, also where their vectors are short: each of them holds its best hits in every task.
_SENT_QUERIES = 8192
# The window keeps a per-partition limit below Spark's WindowGroupLimit threshold.
_WINDOW_LIMIT_MAX = 1000


def check_metric(metric: str) -> str:
    m = metric.upper()
    if m not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return m


def _key(df: DataFrame, name: str) -> Column:
    """A key column; integers of any width as long, so that both sides compare."""
    return F.col(name).cast("long") if isinstance(df.schema[name].dataType, IntegralType) else F.col(name)


def _codes(a: pa.ChunkedArray, b: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the values of two columns that compare as the values do."""
    both = pa.chunked_array(a.chunks + b.chunks, type=a.type)
    codes = pc.rank(both, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    return codes[:len(a)], codes[len(a):]


def knn_join(
    candidates: DataFrame,
    queries: DataFrame,
    *,
    key: str,
    field: str,
    query_key: str,
    query_field: str,
    k: int | str,
    dim: int,
    metric: str = "L2",
    group: tuple[str, str] | None = None,
    exclude_self: bool = False,
    result_key: str | None = None,
    predicate: Column | str | None = None,
    fields: list[str] | None = None,
    unwanted: str | None = None,
) -> DataFrame:
    """Exact top-k candidates for every query row.

    ``k`` is a number or the name of an integer column of ``queries``.
    ``predicate`` keeps only candidates for which it is true, before ranking.
    ``group=(candidate_col, query_col)`` restricts each query to candidates
    whose column equals the query's (exact text, NULL matches nothing); the
    restriction applies before ranking. ``exclude_self`` drops the candidate
    whose key equals the query key; ``unwanted`` names an array column of ``queries``
    with further candidate keys to leave out before ranking. Queries whose vector is NULL or not ``dim``
    long, and candidates likewise, take no part.

    Returns (query_key, rank, key, score) and the candidate ``fields``, with rank
    from 1, best first and ties on ascending key; ``result_key`` renames the
    candidate key column.
    """
    metric, fields = check_metric(metric), list(fields or [])
    out_key = result_key or key
    if dim < 1:
        raise ValueError("dim must be positive")
    if predicate is not None:
        candidates = candidates.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    kcol = F.col(k).cast("int") if isinstance(k, str) else F.lit(int(k))
    qcols = [_key(queries, query_key).alias("qid"), kcol.alias("k"), F.col(query_field).alias("qvec")]
    ccols = [_key(candidates, key).alias("cid"), F.col(field).alias("cvec")]
    if group:
        qcols.append(F.col(group[1]).alias("qgroup"))
        ccols.append(F.col(group[0]).alias("cgroup"))
    if unwanted:
        qcols.append(F.col(unwanted).alias("qskip"))
    q = queries.where(F.size(query_field) == dim).select(*qcols).where(F.col("k") > 0)
    if group:
        q = q.where(F.col("qgroup").isNotNull())
    # the query side is counted and then sent or joined: compute it once
    q = q.checkpoint(eager=True)
    rows, count = min(rows_per_block(dim * 8), _SENT_QUERIES), q.count()
    nearest = _nearest(dim, metric, bool(group), exclude_self, [f"field_{i}" for i in range(len(fields))])
    cand = candidates.select(*ccols, *[F.col(c).alias(f"field_{i}") for i, c in enumerate(fields)])
    if count <= rows:
        ranked = _rank_topk(_where_read(cand, q, nearest, metric)[0], metric, k)
    elif group:
        # only candidates of a group that is asked for are moved
        cand = cand.join(q.select(F.col("qgroup").alias("cgroup")).distinct(), "cgroup", "left_semi")
        schema = _hit_schema(q, cand)
        blocks = in_blocks(q, cand, ["qid"], ["cid"], rows, rows, match=("qgroup", "cgroup"))
        ranked = _rank_topk(blocks.applyInArrow(lambda left, right: nearest(left)(right).select(schema.names), schema), metric, k)
    else:
        ranked = _in_slices(cand, q, -(-count // rows), nearest, metric, k)
    return ranked.select(
        F.col("qid").alias(query_key), "rank", F.col("cid").alias(out_key), "score",
        *[F.col(f"field_{i}").alias(c) for i, c in enumerate(fields)])


def knn_join_masked(
    candidates: DataFrame,
    queries: DataFrame,
    masks: Callable[[pa.Table], Callable[[pa.Table], Callable[[slice], np.ndarray]]],
    *,
    key: str,
    field: str,
    dim: int,
    fields: list[str],
    ties: list[str] | None = None,
) -> DataFrame:
    """Exact L2 top-k for queries that each have their own candidates.

    ``queries`` holds qid, k, qvec and what ``masks`` reads. Given the queries,
    ``masks`` returns a function of a batch of candidates that tells which of them
    each query may see; pairs are masked before ranking. Queries go to the candidates
    in slices of bounded size, one pass over the candidates for each slice. Ties go
    to the lowest key, then to the lowest ``ties`` columns, which are among ``fields``.

    Returns (qid, rank, key, score) and the candidate ``fields``.
    """
    q = queries.where((F.size("qvec") == dim) & (F.col("k") > 0)).checkpoint(eager=True)
    slices = -(-q.count() // rows_per_block(dim * 8)) or 1
    cand = candidates.select(_key(candidates, key).alias("cid"), F.col(field).alias("cvec"),
                             *[c for c in candidates.columns if c not in (key, field)], F.col(key).alias(key))
    nearest = _nearest(dim, "L2", False, False, fields, masks, ties)
    parts = [_where_read(cand, q.where(F.pmod(F.xxhash64("qid"), F.lit(slices)) == i), nearest, "L2", fields, ties or [])[0]
             for i in range(slices)]
    local = parts[0]
    for part in parts[1:]:
        local = local.unionByName(part)
    return _rank_topk(local, "L2", "k", ties or []).select("qid", "rank", F.col("cid").alias(key), "score", *fields)


def _in_slices(cand: DataFrame, q: DataFrame, slices: int, nearest, metric: str, k) -> DataFrame:
    """Ranked hits of a large query side; each slice of queries is answered, written and forgotten before the next is sent."""
    spark = q.sparkSession
    cand = saved(ensure_parallel(cand), "candidates")
    asked, hits = run_path(spark, "queries"), run_path(spark, "hits")
    (q.withColumn("slice", F.pmod(F.xxhash64("qid"), F.lit(slices)).cast("int")).repartition(slices, "slice")
     .write.partitionBy("slice").parquet(asked))
    asked = spark.read.schema(StructType([*q.schema, StructField("slice", IntegerType())])).parquet(asked)
    for i in range(slices):
        local, sent = _where_read(cand, asked.where(F.col("slice") == i).drop("slice"), nearest, metric)
        ranked = _rank_topk(local, metric, k)
        ranked.write.mode("append").parquet(hits)
        sent.destroy()
    return spark.read.schema(ranked.schema).parquet(hits)


def _hit_schema(q: DataFrame, cand: DataFrame, fields: list[str] | None = None) -> StructType:
    """Columns of a hit: query, candidate, score, the query's k and carried fields."""
    carried = [f for f in cand.schema if (f.name in fields if fields is not None else f.name.startswith("field_"))]
    return StructType([StructField("qid", q.schema["qid"].dataType), StructField("cid", cand.schema["cid"].dataType),
                       StructField("score", DoubleType()), StructField("k", IntegerType()), *carried])


def _where_read(cand: DataFrame, q: DataFrame, nearest, metric: str, fields: list[str] | None = None,
                ties: list[str] | None = None) -> tuple[DataFrame, Broadcast]:
    """The best hits of each task that reads candidates, and the queries sent; the caller has checked their size."""
    schema = _hit_schema(q, cand, fields)
    sent = cand.sparkSession.sparkContext.broadcast(q.toArrow())
    cost = "ascending" if metric == "L2" else "descending"
    order = [("query", "ascending"), ("score", cost), *[(c, "ascending") for c in ("cid", *(ties or []))]]

    def best(hits: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(hits)
        table = table.take(pc.sort_indices(table, sort_keys=order))
        query = table["query"].to_numpy()
        return table.filter(pa.array(np.arange(len(table)) - np.searchsorted(query, query) < table["k"].to_numpy()))

    def worst(hits: pa.Table, queries: int) -> np.ndarray:
        """The cost of each query's k-th hit; without limit while it has fewer."""
        out, query, score = np.full(queries, np.inf), hits["query"].to_numpy(), hits["score"].to_numpy()
        last = np.arange(len(hits)) - np.searchsorted(query, query) == hits["k"].to_numpy() - 1
        out[query[last]] = score[last] if metric == "L2" else -score[last]
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, held, most, limit = nearest(sent.value), [], 0, None
        for batch in batches:
            for low in range(0, len(batch), _SCORED_ROWS):
                held.append(score(pa.Table.from_batches([batch.slice(low, _SCORED_ROWS)]), limit))
                if sum(map(len, held)) > most:
                    held = [best(held)]
                    limit = worst(held[0], len(sent.value))
                    most = max(_HELD_HITS, 2 * len(held[0]))
        if held:
            yield from best(held).select(schema.names).to_batches()

    return cand.mapInArrow(search, schema), sent


def _rank_topk(local: DataFrame, metric: str, k, ties: list[str] | None = None) -> DataFrame:
    order = F.col("score").asc() if metric == "L2" else F.col("score").desc()  # IP and COSINE: larger first
    w = Window.partitionBy("qid").orderBy(order, F.col("cid").asc(), *(ties or []))
    ranked = local.withColumn("rank", F.row_number().over(w))
    if isinstance(k, int) and k <= _WINDOW_LIMIT_MAX:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.where(F.col("rank") <= F.col("k")).drop("k")


def _nearest(dim: int, metric: str, grouped: bool, exclude_self: bool, fields: list[str], masks=None,
             ties: list[str] | None = None):
    """A function of the queries that returns one of the candidates: the best k of them for each query."""
    def prepared(q: pa.Table):
        # queries that want as many hits are screened together
        q = q.take(pc.sort_indices(q["k"]))
        qmat, ok = K.list_to_matrix(q["qvec"], dim)
        q = q.drop_columns("qvec").filter(pa.array(ok))
        qmat = K.unit_rows(qmat) if metric == "COSINE" else qmat
        masked = masks(q) if masks else None
        skips = "qskip" in q.column_names
        if skips:
            skip = q["qskip"].combine_chunks()
            skipping, skip = np.repeat(np.arange(len(q)), skip.value_lengths().fill_null(0).to_numpy()), skip.flatten()
        ks = q["k"].to_numpy().astype(np.int64)

        def score(c: pa.Table, worst: np.ndarray | None = None) -> pa.Table:
            cmat, ok = K.list_to_matrix(c["cvec"], dim)
            c = c.drop_columns("cvec").filter(pa.array(ok))
            cmat = K.unit_rows(cmat) if metric == "COSINE" else cmat
            # query and candidate keys need a common type only where they are compared
            qkey, ckey = _codes(q["qid"] if exclude_self else c["cid"].slice(0, 0), c["cid"])
            if ties:
                ckey[pc.sort_indices(c, sort_keys=[(t, "ascending") for t in ("cid", *ties)]).to_numpy()] = np.arange(len(c))
            qgroup, cgroup = _codes(q["qgroup"], c["cgroup"]) if grouped else (None, None)
            passes = masked(c) if masked else None
            if skips:
                keys = c["cid"].unique()
                own, at = pc.index_in(c["cid"], value_set=keys).to_numpy(), pc.index_in(skip, value_set=keys)
                here = at.is_valid().to_numpy(zero_copy_only=False)
                by, at = skipping[here], at.drop_null().to_numpy()

            def allowed(start: int, shape: tuple[int, int]) -> np.ndarray:
                part = slice(start, start + shape[0])
                mask = passes(part) if passes else np.ones(shape, dtype=bool)
                if grouped:
                    mask &= qgroup[part, None] == cgroup[None, :]
                if exclude_self:
                    same = np.flatnonzero(np.isin(ckey, qkey[part]))
                    mask[:, same] &= qkey[part, None] != ckey[None, same]
                if skips:
                    low, high = np.searchsorted(by, [start, start + shape[0]])
                    unwanted = np.zeros((shape[0], len(keys)), dtype=bool)
                    unwanted[by[low:high] - start, at[low:high]] = True
                    mask &= ~unwanted[:, own]
                return mask

            qi, ci, found = K.topk_pairs(qmat, cmat, ks, "L2" if metric == "L2" else "IP",
                                         allowed=allowed if grouped or exclude_self or passes or skips else None, x_keys=ckey, worst=worst)
            at = pa.array(ci)
            return pa.table({"query": pa.array(qi, pa.int64()), "qid": q["qid"].take(pa.array(qi)), "cid": c["cid"].take(at),
                             "score": pa.array(found, pa.float64()), "k": pa.array(ks[qi], pa.int32()), **{f: c[f].take(at) for f in fields}})
        return score
    return prepared


def knn_search(
    df: DataFrame,
    vector,
    *,
    key: str,
    field: str,
    k: int,
    metric: str = "L2",
    predicate: Column | str | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """The ``k`` rows nearest to one vector, with rank, score and output fields.

    The predicate filters before ranking. ``vector`` is a list of numbers; a
    vector of the wrong dimension is an error.
    """
    metric = check_metric(metric)
    vec = [float(v) for v in vector]
    dim = len(vec)
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = df.sparkSession
    queries = spark.createDataFrame([(0, vec)], "qid long, qvec array<double>")
    hits = knn_join(df, queries, key=key, field=field, query_key="qid", query_field="qvec",
                    k=k, dim=dim, metric=metric, predicate=predicate, fields=fields)
    return hits.select("rank", key, "score", *(fields or []))


def pair_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    field: str,
    dim: int,
    max_l2: float | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Squared L2 and inner product for pairs of rows of two tables.

    With ``ordered`` only pairs with left key < right key are kept (use the same
    table on both sides for each unordered pair once). With ``max_l2`` only
    pairs within that squared distance are returned; BLAS screening finds them
    and every reported value is recomputed exactly.
    """
    lv = left.select(_key(left, left_key).alias("lid"), F.col(field).alias("lvec"))
    rv = right.select(_key(right, right_key).alias("rid"), F.col(field).alias("rvec"))
    schema = StructType([StructField("left_id", lv.schema["lid"].dataType),
                         StructField("right_id", rv.schema["rid"].dataType),
                         StructField("l2", DoubleType()), StructField("ip", DoubleType())])
    return (in_blocks(lv, rv, ["lid"], ["rid"], _PAIR_ROWS, _PAIR_ROWS)
            .applyInArrow(_pairs_in_block(dim, max_l2, ordered), schema))


def _pairs_in_block(dim: int, max_l2: float | None, ordered: bool):
    """Scores of the pairs of one block."""
    def run(lt: pa.Table, rt: pa.Table) -> pa.Table:
        a, ok = K.list_to_matrix(lt["lvec"], dim)
        lid = lt["lid"].filter(pa.array(ok))
        b, ok = K.list_to_matrix(rt["rvec"], dim)
        rid = rt["rid"].filter(pa.array(ok))
        mask = np.ones((len(a), len(b)), dtype=bool)
        if ordered:
            lkey, rkey = _codes(lid, rid)
            mask &= lkey[:, None] < rkey[None, :]
        if max_l2 is not None:
            mask &= K.may_be_within(a, b, max_l2)
        li, ri = np.nonzero(mask)
        l2 = K.pair_scores(a, b, "L2", li, ri)
        if max_l2 is not None:
            near = l2 <= max_l2
            li, ri, l2 = li[near], ri[near], l2[near]
        return pa.table({"left_id": lid.take(pa.array(li)), "right_id": rid.take(pa.array(ri)),
                         "l2": pa.array(l2, pa.float64()),
                         "ip": pa.array(K.pair_scores(a, b, "IP", li, ri), pa.float64())})
    return run


def distance_matrix(left: DataFrame, right: DataFrame, *, key: str, field: str, dim: int,
                    metric: str = "L2") -> DataFrame:
    """One score for every left x right pair (both tables keyed by ``key``)."""
    metric = check_metric(metric)
    pairs = pair_join(left, right, left_key=key, right_key=key, field=field, dim=dim, ordered=False)
    return pairs.select("left_id", "right_id", F.col("l2" if metric == "L2" else "ip").alias("score"))
