"""Headed CSV files read as all-string tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.schema import ARTICLE_FIELDS, ARTICLE_TEXT_MAX
from vecframe.sources.feed import parse_vector


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files as nullable strings.

    Quotes are honoured (a doubled quote is one quote), nothing is trimmed and
    every empty cell reads as NULL. Files are split by byte ranges across tasks.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])


def csv_vector_ingest(spark: SparkSession, path: str, vector_col: str) -> DataFrame:
    """A CSV whose vector column is text such as ``[0.1, 0.2]``, parsed to ``array<float>``.

    The text is parsed as data; malformed text gives NULL elements rather than
    being evaluated.
    """
    df = csv_scan(spark, path)
    return df.withColumn(vector_col, parse_vector(F.col(vector_col)))


#: Rows in a file of an export. A quoted cell may hold line breaks, so one task reads a whole file.
EXPORT_ROWS = 20_000
_EXACT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for an empty cell while files are read. It is longer than any text of a collection, so none is taken for it.
_NO_CELL = "\0" * (ARTICLE_TEXT_MAX + 1)


def write_export(articles: DataFrame, path: str) -> None:
    """Headed CSV files of an article collection, with vectors as text such as ``[0.1,0.2]``.

    Each number is the shortest text whose nearest float is the stored value. NULL
    becomes an empty cell and empty text a quoted one.
    """
    text = F.concat(F.lit("["), F.array_join(F.col("title_vector").cast("array<string>"), ","), F.lit("]"))
    (articles.withColumn("title_vector", text).write.options(**_EXACT, maxRecordsPerFile=EXPORT_ROWS)
     .csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``write_export`` wrote: every cell as text, with file_name and line_no."""
    columns = ", ".join(f"{f.name} string" for f in ARTICLE_FIELDS)
    return (spark.read.options(**_EXACT, multiLine=True, enforceSchema=False, nullValue=_NO_CELL).schema(columns).csv(path)
            .select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "*"))
