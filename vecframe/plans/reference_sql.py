"""Reference SQL (DuckDB dialect) stating what each job returns, over the same tables.

Each file in ``sql/`` is a plain, single-machine statement of a job's result,
written independently of the Spark plan; the tests run both and compare.
Jobs whose result leaves values open (trained centroids, hash buckets) or that
only write files are checked by their laws in the tests instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# job name -> file in sql/
REFERENCE_SQL = {
    "article_id_title_query": "id_title_nonnegative.sql",
    "article_row_count": "article_counts_overall_and_high_claps.sql",
    "publication_projected_read": "launchpad_articles_four_fields.sql",
    "high_claps_scalar_read": "high_claps_articles_four_fields.sql",
    "configured_collection_read": "all_articles_widened.sql",
    "key_range_filtered_read": "id_range_high_claps_four_fields.sql",
    "key_range_splits": "id_ranges_128.sql",
    "split_row_counts": "launchpad_split_counts.sql",
    "key_batched_read": "three_id_batches.sql",
    "publication_article_counts": "publication_counts.sql",
    "publication_variants": "publication_spelling_variants.sql",
    "key_range_export": "id_range_export_report.sql",
    "string_key_range_splits": "ext_key_ranges_8.sql",
    "bucket_partition_read": "launchpad_articles_eight_fields.sql",
    "articles_delete_where": "articles_without_low_clap_launchpad.sql",
    "articles_delete_by_change_keys": "articles_without_deleted_ids.sql",
    "change_replay_dedup": "distinct_change_messages.sql",
    "article_snapshot_as_of": "live_articles_may_first.sql",
    "article_state_diff": "state_changes_march_to_may.sql",
    "daily_change_counts": "messages_per_day_and_op.sql",
    "change_log_rejects": "malformed_change_messages.sql",
    "apply_changes_to_articles": "articles_after_change_log.sql",
    "index_coverage_counts": "index_coverage_after_changes.sql",
    "feed_quality_report": "feed_quality_by_file.sql",
    "feed_auto_id": "feed_dense_line_ids.sql",
    "feed_upsert_articles": "articles_upserted_from_feed.sql",
    "book_replica_stream": "books_complete_on_all_channels.sql",
    "article_cosine_knn": "cosine_topk_per_request.sql",
    "filtered_knn_by_publication": "same_publication_l2_topk.sql",
    "request_options_search": "filtered_partition_l2_topk.sql",
    "time_travel_search": "l2_topk_among_live_articles.sql",
    "request_article_lookup": "referenced_articles.sql",
    "single_vector_filtered_search": "ten_nearest_high_claps.sql",
    "request_pair_distances": "request_vector_pair_distances.sql",
    "related_articles_exact": "ten_nearest_other_articles.sql",
    "near_duplicate_articles": "near_duplicate_pairs.sql",
    "book_nearest_five": "nearest_books.sql",
    "book_title_prefix_lookup": "books_with_title_prefix.sql",
    "article_vector_normalize": "unit_article_vectors.sql",
    "entity_schema_conform": "conformed_entities.sql",
    "entity_validation": "entity_checks.sql",
    "entity_default_fill": "entity_defaults.sql",
    "entity_tag_filter": "red_or_sale_entities.sql",
    "entity_attr_query": "red_large_entities.sql",
    "entity_dynamic_fold": "entity_extra_fields_json.sql",
    "sketch_hamming_knn": "sketch_five_nearest.sql",
    "sketch_pair_distances": "close_sketch_pairs.sql",
    "book_title_completions": "first_titles_of_every_prefix.sql",
    "nightly_collection_refresh": "articles_and_lists_after_refresh.sql",
}


def reference_sql(name: str) -> str:
    return (SQL_DIR / REFERENCE_SQL[name]).read_text()
