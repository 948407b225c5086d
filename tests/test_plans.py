"""Plan shapes: filters reach the scan, top-k trims before the shuffle, layouts prune."""

from vecframe.plans import layouts, reads, search


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reads.publication_projected_read(spark, sf001))
    assert "PushedFilters: [IsNotNull(publication), EqualTo(publication,The Launchpad)]" in plan
    assert "ReadSchema: struct<id:bigint,reading_time:bigint,publication:string,claps:bigint>" in plan


def test_topk_window_is_limited_per_partition(spark, sf001):
    plan = _plan(search.related_articles_exact(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_bucket_read_touches_one_folder(spark, sf001):
    df = layouts.bucket_partition_read(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "(bucket#" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_key_range_read_uses_requested_split_count(spark, sf001):
    assert reads.publication_read(spark, sf001).rdd.getNumPartitions() == 3
    assert reads.high_claps_vector_read(spark, sf001).rdd.getNumPartitions() == 6


def test_partition_read_prunes_folders(spark, sf001):
    from vecframe.plans import feed_jobs
    plan = feed_jobs.feed_partition_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition" in plan and "feed" in plan.split("PartitionFilters: ")[1]


def test_prefix_filter_reaches_the_sorted_layout(spark, sf001):
    from vecframe.plans import books
    plan = books.book_title_prefix_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(book_title,Atlas )" in plan


def test_exact_rank_window_is_partitioned_by_bucket(spark, sf001):
    plan = reads.key_range_splits(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window [row_number()" in plan
    assert "hashpartitioning(_bucket" in plan
    assert "SinglePartition" not in plan
