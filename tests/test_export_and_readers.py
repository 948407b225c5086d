"""CSV files written in the export's form and read back, and recommendations against plain Python."""

import numpy as np
from vecframe.runtime import run_path
from vecframe.schema import ARTICLE_FIELDS, with_schema
from vecframe.sources import csv
from vecframe.sources.feed import accepted_rows, rejected_lines


def test_export_keeps_every_text_and_float(spark, monkeypatch):
    monkeypatch.setattr(csv, "EXPORT_ROWS", 3)
    # made up for this test: text that CSV files easily lose
    texts = ["", " ", "a,b", 'say "x"', '"', "two\nlines", "old\r\nlines\r", " outer ", "\\", '\\"', "#", "é 語😀", "null", "\t", '""', ","]
    rng = np.random.default_rng(6)
    rows = [(i, t, [float(x) for x in rng.integers(0, 1 << 32, 768, dtype=np.uint32).view(np.float32) if np.isfinite(x)], t or None, i, t or None, -i, 2 ** 62)
            for i, t in enumerate(texts)]
    rows = [(*r[:2], (r[2] + [0.1, -0.0, 1e-45] * 100)[:768], *r[3:]) for r in rows]
    df = with_schema(spark.createDataFrame(rows, "id long, title string, title_vector array<double>, link string, reading_time long, "
                                                 "publication string, claps long, responses long"), ARTICLE_FIELDS)
    path = run_path(spark, "export")
    csv.write_export(df, path)
    lines = csv.read_export(spark, path)
    assert rejected_lines(lines).count() == 0
    back = accepted_rows(lines).drop("file_name", "line_no").orderBy("id").collect()
    for found, stored in zip(back, df.orderBy("id").collect(), strict=True):
        assert found[:2] + found[3:] == stored[:2] + stored[3:]
        assert np.array_equal(found[2], stored[2])
