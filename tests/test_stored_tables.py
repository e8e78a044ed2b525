"""Stored tables hold only their own run; entities and the ANOVA score."""

from __future__ import annotations

import html
from html.entities import entitydefs

from forgeline.functions.html import decode_entities
from forgeline.operators.models import anova_f
from forgeline.plans.tables import read_table, write_and_read, write_table


def test_rewritten_table_has_no_older_projects(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "project_name string, n int")
    assert write_and_read(spark, rows, "replaced").count() == 2
    assert [tuple(r) for r in write_and_read(spark, rows.where("n = 2"), "replaced").collect()] == [("b", 2)]


def test_partial_write_keeps_other_projects(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "project_name string, n int")
    path = str(tmp_path / "partial")
    write_table(rows, path)
    write_table(spark.createDataFrame([("b", 3)], rows.schema), path, whole=False)
    assert sorted(map(tuple, read_table(spark, path, rows).collect())) == [("a", 1), ("b", 3)]


def test_standard_entities_are_decoded(spark):
    texts = [f"x&{name};y" for name in entitydefs] + ["&#233;&#xE9;", "&unknown; &", "&amp;lt;"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities("t")).collect()
    assert [r[0] for r in found] == [html.unescape(t) for t in texts[:-1]] + ["&lt;"]
    odd = spark.createDataFrame([("a&#9999999;b&#xD800;",)], "t string").select(decode_entities("t")).first()
    assert odd[0] == "a�b�"


def test_constant_features_have_no_score(spark):
    data = [("x", 123.456, 1e-7, 1.0), ("x", 123.456, 2e-7, 2.0), ("y", 123.456, 5e-7, 4.0), ("y", 123.456, 7e-7, 7.0)]
    found = {r["feature"]: r["f_value"] for r in anova_f(
        spark.createDataFrame(data, "label string, same double, tiny double, real double"),
        ["same", "tiny", "real"]).collect()}

    def plain(k):
        groups = [[r[k] for r in data if r[0] == g] for g in "xy"]
        mean = [sum(g) / 2 for g in groups]
        between = sum(2 * (m - sum(mean) / 2) ** 2 for m in mean)
        return between / (sum((v - m) ** 2 for g, m in zip(groups, mean, strict=True) for v in g) / 2)

    assert found["same"] is None
    assert abs(found["tiny"] - plain(2)) < 1e-6 and abs(found["real"] - plain(3)) < 1e-6
