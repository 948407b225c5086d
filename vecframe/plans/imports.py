"""Bulk import jobs: column-based files into article rows, and merging them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecframe.operators.mutate import upsert
from vecframe.operators.write import collection_create
from vecframe.runtime import run_path, table
from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_FIELDS
from vecframe.sources import bulk


def column_batch_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the accepted column-based import files; rejected files are written with their reason."""
    files = table(spark, data_dir, "import_batches")
    bulk.rejected_column_files(files).write.mode("errorifexists").parquet(run_path(spark, "import-rejects"))
    return bulk.column_import(files)


def bulk_import_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted import rows into the collection by id (greatest (batch_id, pos) wins)."""
    files = table(spark, data_dir, "import_batches")
    bulk.rejected_column_files(files).write.mode("errorifexists").parquet(run_path(spark, "import-rejects"))
    rows = bulk.column_import(files)
    merged = upsert(table(spark, data_dir, "articles"), rows.select("batch_id", "pos", *ARTICLE_COLUMNS), "id",
                    order_by=["batch_id", "pos"])
    return collection_create(merged, run_path(spark, "articles-imported"), ARTICLE_FIELDS)
