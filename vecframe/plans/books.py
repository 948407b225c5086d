"""The books collection: small 4-d vectors and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecframe.functions.vectors import l2_to
from vecframe.operators.write import collection_create, prefix_lookup, write_sorted
from vecframe.runtime import run_path, table
from vecframe.schema import BOOK_FIELDS

QUERY = [3.0, 3.0, 3.0, 3.0]
PREFIX = "Atlas "


def valid_books(books: DataFrame) -> DataFrame:
    """Books with exactly 4 non-NULL vector values and a title of at most 64 characters, each row once."""
    ok = ((F.size("book_intro") == 4) & ~F.exists("book_intro", lambda x: x.isNull())
          & (F.char_length("book_title") <= 64))
    return books.where(F.coalesce(ok, F.lit(False))).distinct()


def book_nearest_five(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the validated books collection, then its five books nearest [3, 3, 3, 3] by L2."""
    coll = collection_create(valid_books(table(spark, data_dir, "books")), run_path(spark, "books"), BOOK_FIELDS)
    scored = coll.select("book_id", "book_title", l2_to(F.col("book_intro"), QUERY).alias("score"))
    top = scored.orderBy("score", "book_id", "book_title").limit(k)
    w = Window.orderBy("score", "book_id", "book_title")
    return top.select(F.row_number().over(w).alias("rank"), "book_id", "score", "book_title")


def book_title_prefix_lookup(spark: SparkSession, data_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Books laid out sorted by title, then every row whose title starts with ``prefix``."""
    laid = write_sorted(table(spark, data_dir, "books"), run_path(spark, "books-by-title"), "book_title")
    return prefix_lookup(laid, "book_title", prefix).select("book_id", "book_title")


def book_title_completions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every prefix of a title, the first five titles that begin with it and the number of all such titles.

    Titles are the distinct ones of 1 to 64 characters. Each task keeps its own first
    titles and counts of a prefix before anything is shuffled, so a prefix that most
    titles share costs no more than others.
    """
    title = F.col("book_title")
    titles = table(spark, data_dir, "books").select("book_title").where(F.char_length(title).between(1, 64)).distinct()
    starts = titles.select(title.alias("title"), F.explode(F.sequence(F.lit(1), F.char_length(title))).alias("n"))
    starts = starts.select(F.expr("substring(title, 1, n)").alias("prefix"), "title")
    first = starts.withColumn("rank", F.row_number().over(Window.partitionBy("prefix").orderBy("title"))).where(F.col("rank") <= k)
    matches = starts.groupBy("prefix").agg(F.count("*").alias("matches"))
    return first.join(matches, "prefix").select("prefix", "rank", "title", "matches")
