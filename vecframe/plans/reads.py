"""Collection reads of the article collection: filtered, projected, split by key.

Each job reads the ``articles`` table of a data folder. Predicates reach the
Parquet scan as pushed filters and field lists prune the scanned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators.splits import exact_rank, key_range_split, ranges_expr, split_id_expr
from vecframe.operators.write import read_collection
from vecframe.runtime import path_exists, table
from vecframe.sources.scan import collection_scan, key_range_scan, predicate_query, read_options

ARTICLE_KEY = "id"
LAUNCHPAD = "The Launchpad"
# The comma list with stray spaces that the demo reads pass.
FOUR_FIELDS = "id,reading_time, publication,claps  "
VECTOR_READ_FIELDS = "id, reading_time, publication, claps, link, responses, title_vector"


def configured_read(spark: SparkSession, data_dir: str, options: dict) -> DataFrame:
    """Read a named collection of ``data_dir`` under read options.

    The collection is a folder that ``collection_create`` wrote, read at its
    newest version, or else a Parquet table of that name.

    Options: collection, num_partitions (default 4), predicate (default none),
    fields (default all), key (default ``id``). The rows are laid out as
    num_partitions disjoint key ranges; vectors come back widened to double.
    """
    opts = read_options(options)
    written = f"{data_dir.rstrip('/')}/{opts['collection']}"
    df = read_collection(spark, written) if path_exists(spark, written) else table(spark, data_dir, opts["collection"])
    return collection_scan(df, opts["key"] or ARTICLE_KEY, predicate=opts["predicate"],
                           fields=opts["fields"], num_partitions=opts["num_partitions"], widen=True)


def configured_collection_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article with all fields under the default read options."""
    return configured_read(spark, data_dir, {"collection": "articles"})


def publication_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fields of one publication's articles, read as three key ranges."""
    arts = table(spark, data_dir, "articles")
    return collection_scan(arts, ARTICLE_KEY, predicate=F.col("publication") == LAUNCHPAD,
                           num_partitions=3, widen=True)


def publication_projected_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fields, named in a comma list with stray spaces, of one publication, in three ranges."""
    arts = table(spark, data_dir, "articles")
    return collection_scan(arts, ARTICLE_KEY, predicate=F.col("publication") == LAUNCHPAD,
                           fields=FOUR_FIELDS, num_partitions=3)


def high_claps_vector_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with at least 5005 claps, all fields but the title, six ranges, vectors as double."""
    arts = table(spark, data_dir, "articles")
    return collection_scan(arts, ARTICLE_KEY, predicate="claps >= 5005", fields=VECTOR_READ_FIELDS,
                           num_partitions=6, widen=True)


def high_claps_scalar_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four scalar fields of articles with at least 10000 claps, in two ranges."""
    arts = table(spark, data_dir, "articles")
    return collection_scan(arts, ARTICLE_KEY, predicate="claps >= 10000", fields=FOUR_FIELDS,
                           num_partitions=2)


def article_id_title_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke read of a loaded collection: id and title where id >= 0."""
    return predicate_query(table(spark, data_dir, "articles"), "id >= 0", "id,title")


def article_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the collection, overall and with claps >= 10000, in one aggregation."""
    arts = table(spark, data_dir, "articles")
    return arts.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count(F.when(F.col("claps") >= 10000, 1)).alias("filtered_count"))


def key_range_filtered_read(spark: SparkSession, data_dir: str,
                            start: int = 1700000000000000000, end: int = 1700000002147483648) -> DataFrame:
    """Four fields of one inclusive id range under claps >= 10000."""
    arts = table(spark, data_dir, "articles")
    rows = key_range_scan(arts, ARTICLE_KEY, start, end, "claps >= 10000")
    return rows.select("id", "reading_time", "publication", "claps")


def key_range_splits(spark: SparkSession, data_dir: str, n: int = 128) -> DataFrame:
    """All article ids cut into n equal-count inclusive key ranges."""
    return key_range_split(table(spark, data_dir, "articles"), ARTICLE_KEY, n)


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and id range of each of the three splits of one publication's read."""
    arts = table(spark, data_dir, "articles").where(F.col("publication") == LAUNCHPAD)
    return (key_range_split(arts, ARTICLE_KEY, 3)
            .select("split_id", F.col("start_key").alias("start_id"), F.col("end_key").alias("end_id"),
                    "row_count"))


def key_batched_read(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every article with id >= 0 in n exact equal-count id batches, with each row's batch.

    The n inclusive id ranges come from the id column alone (exact ranks, n
    rows reach the driver); one scan then tags each row with the range that
    holds it, so every matching row lands in exactly one batch. Rows are laid
    out one batch per task.
    """
    arts = table(spark, data_dir, "articles")
    matching = arts.where("id >= 0").select("id", "reading_time", "publication", "claps")
    ranges = [(r["split_id"], r["start_key"], r["end_key"])
              for r in key_range_split(matching.select(ARTICLE_KEY), ARTICLE_KEY, n).collect()]
    tagged = matching.withColumn("batch", ranges_expr(F.col(ARTICLE_KEY), ranges))
    return (tagged.repartitionByRange(n, "batch")
            .select(F.col("batch").cast("int").alias("batch"), "id", "reading_time", "publication", "claps"))


def key_batches(df: DataFrame, key: str, n: int) -> DataFrame:
    """Tag every row with its exact equal-count batch of ascending key."""
    ranked, m = exact_rank(df, key, "_r")
    return ranked.withColumn("batch", split_id_expr(F.col("_r"), m, n)).drop("_r")


def publication_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and total claps per exact publication text; NULL is its own group."""
    arts = table(spark, data_dir, "articles")
    return arts.groupBy("publication").agg(F.count(F.lit(1)).alias("article_count"),
                                           F.sum("claps").alias("claps_total"))


def publication_key(c):
    """A publication name folded for comparison: white space collapsed, then trimmed, lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def publication_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the same publication that differ only in case or spacing.

    One row per exact spelling whose folded name has more than one spelling:
    the folded name, the spelling, its article count and the number of
    spellings of that name. A cleaning report; nothing is collected per group.
    """
    arts = table(spark, data_dir, "articles").where(F.col("publication").isNotNull())
    spellings = (arts.groupBy("publication").agg(F.count(F.lit(1)).alias("article_count"))
                 .withColumn("publication_key", publication_key(F.col("publication"))))
    per_key = spellings.groupBy("publication_key").agg(F.count(F.lit(1)).alias("spellings"))
    return (spellings.join(per_key.where(F.col("spellings") > 1), "publication_key")
            .select("publication_key", "publication", "article_count", "spellings"))
