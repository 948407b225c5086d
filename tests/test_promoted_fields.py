"""Frequent JSON fields as typed columns: which fields, and nothing lost on the way."""

from collections import Counter

from vecframe.operators.promote import canonical, column_names, frequent_fields, promote, rebuilt
from vecframe.plans.entities import entity_attrs_to_columns
from vecframe.runtime import saved

# made up for this test: numbers in odd spellings, keys that differ in case, text that is no object
TEXTS = [
    '{"n": 1, "N": 1.5, "s": "a", "in": {"b": true, "x.y": 1, "": 2}}',
    '{"n": 1.0, "N": 2, "s": "\\u00e9\\n", "in": {"b": false}}',
    '{"n": 1e2, "N": 0.10000000000000000555, "s": null, "in": {"b": "no"}}',
    '{"n": 9223372036854775808, "N": 1e400, "s": "\\ud800", "in": []}',
    ' {"n": "7", "N": -0.0, "s": "", "in": {"b": true, "deep": {"b": [1, {"c": 2.50}]}}} ',
    '{"s": "x", "in": {"b": true}, "n": -9223372036854775808, "N": 3e-7}',
    '{"n": 1, "n": 2}', '{"n": NaN}', "[1]", "5", "", "{", None, '{"n": 1} x', '{"a":' * 3000 + "1" + "}" * 3000,
]


def test_fields_get_the_first_type_that_fits_most_objects(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "j string")
    got = {r.field: tuple(r)[1:] for r in frequent_fields(df, "j").collect()}
    assert got == {"n": ("bigint", 4, 2), "N": ("double", 4, 2), "s": ("string", 4, 2), "in.b": ("boolean", 4, 1)}


def test_every_value_survives_the_columns(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, j string")
    fields = [("N", "double"), ("in.b", "boolean"), ("n", "bigint"), ("s", "string")]
    written = saved(promote(df, "j", fields), "promoted")
    assert [written.schema[c].dataType.simpleString() for c in column_names(fields)] == ["double", "boolean", "bigint", "string"]
    assert [r[0] for r in written.orderBy("i").select(column_names(fields)[2]).collect()][:6] == [1, 1, 100, None, None, -2 ** 63]
    back = written.select("i", rebuilt("j", fields).alias("back")).join(df, "i").select("*", canonical("back").alias("a"), canonical("j").alias("b"))
    assert all(r.a == r.b for r in back.collect())
    assert len(Counter(r.b for r in back.collect())) == len(TEXTS)


def test_entity_attributes(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = {r.field: r.column_type for r in entity_attrs_to_columns(spark, f"{data_root}/{folder}").collect()}
        assert got == {"color": "string", "size": "bigint", "dims.w": "double", "dims.h": "double"}
    assert frequent_fields(spark.createDataFrame([], "j string"), "j").count() == 0
