"""The article CSV export as read: every cell text, validated and typed.

A line is identified by (file_name, line_no); re-delivered files repeat lines
exactly, so each line counts once. Vector cells are parsed as data with a
regular expression and casts, never evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.schema import ARTICLE_COLUMNS, ARTICLE_DIM, ARTICLE_TEXT_MAX

LINE_KEY = ["file_name", "line_no"]
# Reject reasons, in the order the rules are checked.
REASONS = ["bad_id", "bad_vector", "too_long", "bad_number"]

_INT = r"\A-?[0-9]+\z"
_NUM = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _is_finite(x: Column) -> Column:
    """Decimal text, spaces around it allowed, whose nearest float is finite."""
    return x.rlike(rf"\A *{_NUM} *\z") & (F.abs(F.trim(x).try_cast("float")) < float("inf"))


def is_vector_text(c: Column, dim: int) -> Column:
    """'[' then ``dim`` comma-separated finite decimal numbers then ']', spaces optional.

    Checked element by element after one split: a single pattern repeating a
    group ``dim`` times would recurse once per repetition in the JVM's regex
    engine.
    """
    inner = F.regexp_extract(c, r"^\[(.*)\]$", 1)
    parts = F.split(inner, ",")
    shaped = c.startswith("[") & c.endswith("]") & (F.size(parts) == dim)
    return F.coalesce(shaped & F.forall(parts, _is_finite), F.lit(False))


def _try_long(t: Column) -> Column:
    """Integer text (optional minus, digits) as bigint; NULL when not one or out of range."""
    return F.when(t.rlike(_INT), t.try_cast("long"))


def parse_vector(c: Column) -> Column:
    """Vector text such as ``[0.1, 0.2]`` to ``array<float>`` (nearest float per value).

    Text without the brackets gives NULL and an element that is not a number
    gives a NULL element; nothing is evaluated.
    """
    inner = F.regexp_extract(c, r"^\[(.*)\]$", 1)
    values = F.transform(F.split(inner, ","), lambda x: F.trim(x).try_cast("float"))
    return F.when(c.rlike(r"^\[.*\]$"), values)


def reject_reason(dim: int = ARTICLE_DIM, max_len: int = ARTICLE_TEXT_MAX, check_id: bool = True) -> Column:
    """The first rule a feed line breaks, NULL when the line is accepted."""
    id_ok = F.coalesce(_try_long(F.trim(F.col("id"))).isNotNull(), F.lit(False))
    vec_ok = is_vector_text(F.col("title_vector"), dim)
    too_long = F.lit(False)
    for c in ("title", "link", "publication"):
        too_long = too_long | F.coalesce(F.char_length(c) > max_len, F.lit(False))
    num_ok = F.lit(True)
    for c in ("reading_time", "claps", "responses"):
        num_ok = num_ok & F.coalesce(_try_long(F.trim(F.col(c))).isNotNull(), F.lit(False))
    reason = F.when(~vec_ok, "bad_vector").when(too_long, "too_long").when(~num_ok, "bad_number")
    if check_id:
        reason = F.when(~id_ok, "bad_id").otherwise(reason)
    return reason


def typed_article(feed: DataFrame) -> list[Column]:
    """The article fields of an accepted line, under the load's value rules."""
    def empty_null(c):
        return F.when(F.col(c) != "", F.col(c))
    return [
        F.trim(F.col("id")).cast("long").alias("id"),
        F.col("title").alias("title"),
        parse_vector(F.col("title_vector")).alias("title_vector"),
        empty_null("link").alias("link"),
        F.trim(F.col("reading_time")).cast("long").alias("reading_time"),
        empty_null("publication").alias("publication"),
        F.trim(F.col("claps")).cast("long").alias("claps"),
        F.trim(F.col("responses")).cast("long").alias("responses"),
    ]


def validate_feed(feed: DataFrame, check_id: bool = True) -> DataFrame:
    """Every feed row with its ``reason`` column (NULL when accepted)."""
    return feed.withColumn("reason", reject_reason(check_id=check_id))


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Typed article rows of accepted lines, one per line occurrence, with the line key."""
    v = validate_feed(feed).where(F.col("reason").isNull())
    return v.select(*LINE_KEY, *typed_article(v))


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id: the line with the greatest (file_name, line_no).

    ``max_by`` aggregates partially before the shuffle, so an id repeated on
    many lines costs one row per task, not one group holding every copy.
    """
    packed = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS if c != "id"])
    order = F.struct(*[F.col(c) for c in LINE_KEY])
    return (rows.groupBy("id").agg(F.max_by(packed, order).alias("_row"))
            .select("id", *[F.col(f"_row.{c}").alias(c) for c in ARTICLE_COLUMNS if c != "id"]))


def load_articles(feed: DataFrame) -> DataFrame:
    """The typed article collection of a feed: accepted lines, one row per id."""
    return latest_per_id(accepted_rows(feed))


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Each rejected line once, with the first rule it breaks and its raw cells."""
    v = validate_feed(feed).where(F.col("reason").isNotNull())
    return v.dropDuplicates(LINE_KEY)


def quality_report(feed: DataFrame) -> DataFrame:
    """Per file: distinct lines, extra copies, accepted lines and rejects by reason."""
    per_line = (validate_feed(feed).groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason")))
    aggs = [F.count(F.lit(1)).alias("lines"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted")]
    aggs += [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
    return per_line.groupBy("file_name").agg(*aggs)
