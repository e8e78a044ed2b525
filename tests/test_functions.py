"""Column expressions on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from forgeline.functions import (diff_line_counts, is_java, iso_instant, iso_offset_west,
                                 list_text, local_text, local_text_to_instant, normalize_path,
                                 package_of, parse_issue_date, parse_list_text, parse_tag_date,
                                 repo_relative, split_versions)
from forgeline.functions.csvtext import csv_fields, csv_records
from forgeline.functions.html import cell_by_class, cell_text, decode_entities, row_cells


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


def test_paths(spark):
    assert one(spark, normalize_path("x"), "a\\b\\c.java") == "a/b/c.java"
    assert one(spark, normalize_path("x"), None) is None
    assert one(spark, package_of("x"), "a/b/c.java") == "a/b"
    assert one(spark, package_of("x"), "c.java") == ""
    assert one(spark, package_of("x"), None) is None
    assert one(spark, is_java("x"), "A.JAVA") is True
    assert one(spark, is_java("x"), "X.javax") is False
    df = spark.createDataFrame([("/home/u/proj/src/a", "proj"), ("src/a", "proj")], "p string, n string")
    assert [r.y for r in df.select(repo_relative("p", "n").alias("y")).collect()] == ["src/a", "src/a"]


def test_iso_times(spark):
    assert one(spark, iso_offset_west("x"), "2019-03-05T14:30:00+02:00") == -7200
    assert one(spark, iso_offset_west("x"), "2019-03-05T14:30:00-05:00") == 18000
    assert one(spark, iso_instant("x"), "2019-03-05T14:30:00+02:00") == dt.datetime(2019, 3, 5, 12, 30)
    assert one(spark, iso_instant("x"), "not a date") is None
    assert one(spark, parse_tag_date("x"), "2020-01-02 03:04:05 -0500") == dt.datetime(2020, 1, 2, 8, 4, 5)


def test_issue_dates(spark):
    # two-digit years below 69 are 20yy, the others 19yy
    cases = {"05/Mar/21 14:30": dt.datetime(2021, 3, 5, 14, 30), "05/Mar/21": dt.datetime(2021, 3, 5),
             "01/Jan/99": dt.datetime(1999, 1, 1), "31/Feb/21": None, "": None, "junk": None}
    for text, want in cases.items():
        assert one(spark, parse_issue_date("x"), text) == want, text


def test_local_time_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 5, 12, 30, 7), -7200)], "t timestamp, o int")
    r = df.select(local_text("t", "o").alias("s")).first().s
    assert r == "03/05/2019 14:30:07"
    back = spark.createDataFrame([(r, -7200)], "s string, o int").select(
        local_text_to_instant("s", "o").alias("t")).first().t
    assert back == dt.datetime(2019, 3, 5, 12, 30, 7)


def test_diff_counts(spark):
    diff = "@@ -1 +1 @@\n+added\n+++ not counted\n-removed\n---counter;\n-    --counter;\n context\n"
    df = spark.createDataFrame([(diff,), (None,)], "d string")
    a, r = diff_line_counts("d")
    assert [tuple(x) for x in df.select(a, r).collect()] == [(1, 2), (0, 0)]


def test_versions_and_lists(spark):
    assert one(spark, split_versions("x"), " v1  v2 ") == ["v1", "v2"]
    assert one(spark, split_versions("x"), "") == []
    assert one(spark, split_versions("x"), None) == []
    assert one(spark, parse_list_text("x"), "['a', 'b']") == ["a", "b"]
    assert one(spark, parse_list_text("x"), "[]") == []
    assert one(spark, list_text("x"), ["a", "b"], "x array<string>") == "['a', 'b']"


def test_html_cells(spark):
    row = ('<td class="summary nav"><p>A &amp;lt; b &#233; &#x41;&nbsp;</p>\n<p> x </p></td>'
           '<td class="aggregatetimespent">5</td><td class="timespent"> 7 </td>')
    classes, inner = row_cells("h")
    df = spark.createDataFrame([(row,)], "h string").select(classes.alias("c"), inner.alias("i"))
    frags = df.select(*[cell_by_class("c", "i", k).alias(k) for k in ("summary", "timespent", "duedate")])
    got = frags.select(cell_text("summary").alias("s"), cell_text("timespent").alias("t"),
                       cell_text("duedate").alias("d")).first()
    assert got.s == "A &lt; b é Ax"
    assert got.t == "7"
    assert got.d is None
    assert one(spark, decode_entities("x"), "&quot;q&quot; &unknown; &#39;") == "\"q\" &unknown; '"


def test_csv_records_and_fields(spark):
    text = 'a,b,"c\r\nd",""""\r\n\r\n,x,,\r\nlast,"q,""z""",e\r\n'
    df = spark.createDataFrame([(text,)], "c string")
    got = [r.f for r in df.select(F.explode(csv_records("c", "\r\n")).alias("r"))
           .select(csv_fields("r").alias("f")).collect()]
    assert got == [["a", "b", "c\r\nd", '"'], ["", "x", "", ""], ["last", 'q,"z"', "e"]]
