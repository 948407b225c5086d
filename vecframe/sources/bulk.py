"""Bulk import of article rows from column-based and row-based files.

Column-based files carry one array per field (element i of each array is row
i) and all rows' vectors laid end to end. A file whose arrays disagree is
rejected whole. Row-based files are JSON lines, one object per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.operators.splits import exact_rank
from vecframe.schema import ARTICLE_DIM, ARTICLE_FIELDS

# Array columns of a column-based file and the article field each one fills.
COLUMN_ARRAYS = {
    "row_ids": "id", "titles": "title", "links": "link", "reading_times": "reading_time",
    "publications": "publication", "claps": "claps", "responses": "responses",
}
VECTOR_ARRAY = "title_vectors"


def column_file_reason(dim: int = ARTICLE_DIM) -> F.Column:
    """Why a column-based file is rejected (NULL when accepted)."""
    arrays = list(COLUMN_ARRAYS)
    any_null = F.lit(False)
    for a in arrays + [VECTOR_ARRAY]:
        any_null = any_null | F.col(a).isNull()
    m = F.size("row_ids")
    same_len = F.lit(True)
    for a in arrays[1:]:
        same_len = same_len & (F.size(a) == m)
    vec_len = F.size(VECTOR_ARRAY) == m * F.lit(dim)
    null_elem = (F.exists("row_ids", lambda x: x.isNull()) | F.exists(VECTOR_ARRAY, lambda x: x.isNull()))
    return (F.when(any_null, "null_array").when(~same_len, "length_mismatch")
            .when(~vec_len, "vector_length").when(null_elem, "null_element"))


def column_files_checked(files: DataFrame, dim: int = ARTICLE_DIM) -> DataFrame:
    return files.withColumn("reason", column_file_reason(dim))


def rejected_column_files(files: DataFrame, dim: int = ARTICLE_DIM) -> DataFrame:
    """(batch_id, file_name, reason) of every rejected file."""
    return column_files_checked(files, dim).where(F.col("reason").isNotNull()).select("batch_id", "file_name", "reason")


def column_import(files: DataFrame, dim: int = ARTICLE_DIM) -> DataFrame:
    """Article rows of the accepted files: (batch_id, pos, id, title, title_vector, ...)."""
    ok = column_files_checked(files, dim).where(F.col("reason").isNull())
    rows = ok.select("*", F.posexplode("row_ids").alias("pos", "_id"))
    cols = [F.col("batch_id"), F.col("pos").cast("int").alias("pos")]
    for arr, field in COLUMN_ARRAYS.items():
        if field == "id":
            cols.append(F.col("_id").alias("id"))
        else:
            cols.append(F.element_at(arr, F.col("pos") + 1).alias(field))
    cols.append(F.slice(VECTOR_ARRAY, F.col("pos") * dim + 1, dim).alias("title_vector"))
    out = rows.select(*cols)
    order = ["batch_id", "pos", "id", "title", "title_vector", "link", "reading_time", "publication", "claps", "responses"]
    return out.select(*order)


def article_json_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.storage_type(), True) for f in ARTICLE_FIELDS])


def row_file_import(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    file_col: str = "batch_id") -> DataFrame:
    """Rows of JSON-lines files under ``path``, each with its file's id and 0-based line position.

    Files are laid out as ``<path>/<file_col>=<id>/<file>`` and read as text,
    split across tasks like any large file. A line's position is recovered
    exactly from (file, start offset of its split, order within the split):
    the distributed exact rank over that key, minus the rank of the file's
    first line. Lines are parsed with the declared schema (no inference).
    """
    schema = schema or article_json_schema()
    raw = spark.read.text(path)
    lines = raw.select(F.col(file_col).cast("long").alias(file_col), F.input_file_name().alias("_file"),
                       F.input_file_block_start().alias("_block"), F.monotonically_increasing_id().alias("_seq"),
                       F.col("value").alias("line")).where(F.col("line") != "")
    ranked, _ = exact_rank(lines, ["_file", "_block", "_seq"], "_r")
    first = ranked.groupBy("_file").agg(F.min("_r").alias("_r0"))
    parsed = (ranked.join(first, "_file")
              .select(file_col, (F.col("_r") - F.col("_r0")).cast("int").alias("pos"),
                      F.from_json("line", schema).alias("r")))
    return parsed.select(file_col, "pos", *[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])
