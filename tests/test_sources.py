"""CSV reading and vector-text ingest on small made-up files."""

import os
import tempfile

from vecframe.sources.csv import csv_scan, csv_vector_ingest


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_quotes_empty_cells_and_blank_lines(spark):
    # made-up two-column file: quoted comma, doubled quote, empty first cell,
    # a blank line, a short row and no final newline
    text = 'col1,col2\napple,"red, ripe"\n"say ""hi""",x\n,empty first\n\nshort\nlast,'
    rows = [tuple(r) for r in csv_scan(spark, _write(text)).collect()]
    assert rows == [("apple", "red, ripe"), ('say "hi"', "x"), (None, "empty first"), ("short", None),
                    ("last", None)]


def test_spaces_are_kept(spark):
    rows = [tuple(r) for r in csv_scan(spark, _write("a,b\n  x , y \n")).collect()]
    assert rows == [("  x ", " y ")]


def test_vector_text_is_parsed_not_evaluated(spark):
    text = 'id,v\n1,"[0.5, -1.25,2]"\n2,"__import__(\'os\')"\n'
    rows = {r.id: r.v for r in csv_vector_ingest(spark, _write(text), "v").collect()}
    assert rows["1"] == [0.5, -1.25, 2.0]
    assert rows["2"] is None


def test_row_files_keep_line_order_across_splits(spark):
    import json
    from pyspark.sql import types as T
    from vecframe.sources.bulk import row_file_import

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch, n in ((7, 400), (9, 3)):
        os.makedirs(os.path.join(root, f"batch_id={batch}"))
        with open(os.path.join(root, f"batch_id={batch}", "rows.json"), "w") as fh:
            for i in range(n):
                # made-up record rows: the id encodes the line number
                fh.write(json.dumps({"id": batch * 1000 + i, "title": f"t{i}" * (i % 5)}) + "\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = row_file_import(spark, root, schema)
        assert df.rdd.getNumPartitions() >= 1
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 403
    assert all(r.id == r.batch_id * 1000 + r.pos for r in rows)
