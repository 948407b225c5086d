"""Validation rules of the CSV export, on made-up lines including broken ones."""

from vecframe.operators.write import refuse_self_overwrite
from vecframe.sources import feed as FD

import pytest

VEC = "[" + ", ".join(["0.5"] * 768) + "]"
COLS = "file_name string, line_no long, id string, title string, title_vector string, link string, " \
       "reading_time string, publication string, claps string, responses string"


def _line(n, **kw):
    row = dict(file_name="f.csv", line_no=n, id=str(n), title="t", title_vector=VEC, link="l",
               reading_time="1", publication="p", claps="2", responses="3")
    row.update(kw)
    return row


def test_reasons_follow_rule_order(spark):
    # made-up export lines, each broken in one or more ways
    lines = [
        _line(2),
        _line(3, id=" 7 "),
        _line(4, id="1.7e18"),
        _line(5, id="99999999999999999999"),
        _line(6, title_vector=VEC[:-1]),
        _line(7, title_vector="[" + ",".join(["1"] * 767) + "]"),
        _line(8, title_vector=VEC.replace("0.5", "nan", 1)),
        _line(9, title_vector=""),
        _line(10, title="x" * 501),
        _line(11, claps="n/a"),
        _line(12, claps=" 12 "),
        _line(13, id="", claps="n/a"),
        _line(14, title_vector="[" + ",".join(["-1.25e-3"] * 768) + "]", link=""),
        _line(15, id=None, title_vector=None),
    ]
    df = spark.createDataFrame(lines, COLS)
    got = {r.line_no: r.reason for r in FD.validate_feed(df).collect()}
    assert got == {2: None, 3: None, 4: "bad_id", 5: "bad_id", 6: "bad_vector", 7: "bad_vector",
                   8: "bad_vector", 9: "bad_vector", 10: "too_long", 11: "bad_number", 12: None,
                   13: "bad_id", 14: None, 15: "bad_id"}
    rows = {r.id: r for r in FD.load_articles(df).collect()}
    assert rows[7].claps == 2 and rows[12].claps == 12 and rows[14].link is None
    assert len(rows[14].title_vector) == 768 and abs(rows[14].title_vector[0] + 0.00125) < 1e-9


def test_latest_line_wins_per_id(spark):
    lines = [_line(2, id="1", title="old"), _line(9, id="1", title="new"),
             _line(3, id="1", title="other file", file_name="a.csv")]
    rows = FD.load_articles(spark.createDataFrame(lines, COLS)).collect()
    assert [(r.id, r.title) for r in rows] == [(1, "new")]


def test_refuses_to_overwrite_its_input(spark, sf001):
    df = spark.read.parquet(f"{sf001}/articles.parquet")
    with pytest.raises(ValueError, match="refusing"):
        refuse_self_overwrite(df, f"{sf001}/articles.parquet")
