"""Laws of the trained IVF index and of approximate search through it."""

import numpy as np
import pytest
from vecframe.operators.search import knn_join
from vecframe.plans import feed_jobs, search
from vecframe.runtime import table


def _nearest(x, c):
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    return d.argmin(axis=1), d.min(axis=1)


def test_setup_indexes_exactly_the_loaded_ids(spark, sf001):
    out = feed_jobs.article_collection_setup(spark, sf001).toPandas()
    loaded = feed_jobs.article_csv_load(spark, sf001).select("id").toPandas()
    assert sorted(out.id) == sorted(loaded.id)
    assert out.id.is_unique and (out.score >= 0).all()


def _recall(got, exact, key, nb):
    e = exact.groupby(key)[nb].apply(set)
    g = got.groupby(key)[nb].apply(set)
    return np.mean([len(e[i] & g.get(i, set())) / len(e[i]) for i in e.index])
