"""Nearest-neighbour jobs over the article collection and its search requests.

A request's query is its ``query_vector``, else the stored vector of the
article named by ``ref_id``; requests with neither, an unknown id, or a
vector that is not 768 long are not answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.cells import range_pairs
from vecframe.operators.components import connected_components
from vecframe.operators.mutate import lookup_by_keys
from vecframe.operators.search import knn_join, knn_search, pair_join
from vecframe.runtime import table
from vecframe.schema import ARTICLE_DIM

# The article whose stored vector is the single-vector demo query.
DEMO_QUERY_ID = 1700000000000001000
NEAR_DUPLICATE_L2 = 0.05


def resolve_queries(requests: DataFrame, articles: DataFrame, dim: int = ARTICLE_DIM) -> DataFrame:
    """(request_id, top_k, publication, qvec) for every answerable request.

    Stored vectors are fetched by a semi-join on the named ids, so only the
    referenced articles leave the scan.
    """
    named = lookup_by_keys(articles.select("id", "title_vector"), requests, "id", "ref_id")
    joined = requests.join(named, requests["ref_id"] == named["id"], "left")
    q = joined.select("request_id", "top_k", requests["publication"],
                      F.coalesce(F.col("query_vector"), F.col("title_vector")).alias("qvec"))
    return q.where(F.size("qvec") == dim)


def _knn(spark, data_dir, metric, grouped=False):
    arts = table(spark, data_dir, "articles")
    reqs = table(spark, data_dir, "search_requests")
    queries = resolve_queries(reqs, arts)
    if grouped:
        queries = queries.where(F.col("publication").isNotNull())
    return knn_join(arts, queries, key="id", field="title_vector", query_key="request_id",
                    query_field="qvec", k="top_k", dim=ARTICLE_DIM, metric=metric,
                    group=("publication", "publication") if grouped else None)


def article_knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact L2 top-k articles per request."""
    return _knn(spark, data_dir, "L2")


def article_ip_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top-k articles per request by raw inner product."""
    return _knn(spark, data_dir, "IP")


def article_cosine_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k articles per request by cosine similarity (unit vectors, then inner product)."""
    return _knn(spark, data_dir, "COSINE")


def filtered_knn_by_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact L2 top-k per request among articles of the request's own publication."""
    return _knn(spark, data_dir, "L2", grouped=True)


def request_article_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles, vectors included, that requests name by id; each once."""
    arts = table(spark, data_dir, "articles")
    reqs = table(spark, data_dir, "search_requests")
    return lookup_by_keys(arts, reqs, "id", "ref_id", ["id", "title", "publication", "claps", "title_vector"])


def stored_vector(articles: DataFrame, key: int, dim: int = ARTICLE_DIM) -> list[float]:
    """The stored vector of one article; an absent article or wrong dimension is an error."""
    rows = articles.where(F.col("id") == F.lit(key)).select("title_vector").limit(2).collect()
    if not rows or rows[0][0] is None:
        raise ValueError(f"article {key} is not in the collection")
    vec = rows[0][0]
    if len(vec) != dim:
        raise ValueError(f"article {key} has a vector of {len(vec)} values, expected {dim}")
    return list(vec)


def single_vector_filtered_search(spark: SparkSession, data_dir: str, key: int = DEMO_QUERY_ID) -> DataFrame:
    """The ten articles nearest one stored vector among those with claps >= 5005."""
    arts = table(spark, data_dir, "articles")
    vec = stored_vector(arts, key)
    return knn_search(arts, vec, key="id", field="title_vector", k=10, predicate="claps >= 5005",
                      fields=["title", "publication"])


def request_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared L2 and inner product of every pair of request query vectors, left < right."""
    reqs = table(spark, data_dir, "search_requests").where(F.size("query_vector") == ARTICLE_DIM)
    return pair_join(reqs, reqs, left_key="request_id", right_key="request_id", field="query_vector",
                     dim=ARTICLE_DIM)


def related_articles_exact(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every article, its k nearest other articles by exact squared L2.

    Every pair is scored, in blocks of bounded size. The scalable form of this
    job is ``related_articles_ivf``.
    """
    arts = table(spark, data_dir, "articles")
    hits = knn_join(arts, arts, key="id", field="title_vector", query_key="id",
                    query_field="title_vector", k=k, dim=ARTICLE_DIM, exclude_self=True,
                    result_key="neighbor_id")
    return hits.select("id", "rank", "neighbor_id", "score")


def near_duplicate_articles(spark: SparkSession, data_dir: str, max_l2: float = NEAR_DUPLICATE_L2) -> DataFrame:
    """Pairs of articles (id_a < id_b) within a small squared L2 distance; zero vectors left out.

    Exact range join pruned by cells and the triangle inequality.
    """
    arts = table(spark, data_dir, "articles").where(F.exists("title_vector", lambda x: x != 0))
    pairs = range_pairs(arts, "id", "title_vector", ARTICLE_DIM, max_l2)
    return pairs.select(F.col("left_id").alias("id_a"), F.col("right_id").alias("id_b"),
                        F.col("l2").alias("score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str, max_l2: float = NEAR_DUPLICATE_L2) -> DataFrame:
    """Groups of articles linked by near-duplicate pairs (reposts of reposts).

    One row per article that has at least one near duplicate: its id, the
    group's smallest id as group_id, and the group's size.
    """
    pairs = near_duplicate_articles(spark, data_dir, max_l2)
    comp = connected_components(pairs, "id_a", "id_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size"))
