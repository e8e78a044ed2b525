"""Source files: lexical metrics, packages, source roots and snapshot changes."""

from forgeline.operators import code
from forgeline.sources.code import scan_source_files
from forgeline.sources.raw import RAW_SCHEMAS
from tests.conftest import rows

JAVA = '''package a;
// public void commented() {
public class Foo extends Bar {
  private static final String S = "void fake() { if (x) }";
  public Foo(int a) { super(a); }
  public int names(int[] x) throws E {
    if (a && b || c) { for (;;) {} }
    return x > 0 ? 1 : 2; /* block
    comment */ int q = 1;
  }
  char c = '"';
}
'''


def _files(spark, items):
    return spark.createDataFrame([(i, "p", v, path, text) for i, (v, path, text) in enumerate(items)],
                                 RAW_SCHEMAS["source_files"])


def test_file_metrics_rule(spark):
    files = _files(spark, [("v1", "a/A.java", JAVA), ("v1", "a/readme.md", "x"),
                           ("v1", "B.JAVA", "class B {}\n\n")])
    got = {r.path: (r.n_loc, r.token_count, r.complexity) for r in code.file_metrics(files).collect()}
    assert set(got) == {"a/A.java", "B.JAVA"}
    assert got["a/A.java"][0] == 11 and got["a/A.java"][2] == 6
    assert got["B.JAVA"] == (1, 4, 1)
    methods = spark.createDataFrame([(JAVA,)], "c string").select(code.method_names("c").alias("m")).first().m
    assert methods == ["Foo", "names"]


def test_roots_and_packages(spark):
    files = _files(spark, [
        ("v", "src/recipes/lock/src/java/org/apache/zookeeper/recipes/lock/A.java", ""),
        ("v", "a/java/org/x/java/org/y/B.java", ""),
        ("v", "a/java/org/C.java", ""),
        ("v", "a/java/D.java", ""),
        ("v", "java/org/z/E.java", ""),
        ("v", "Top.java", ""),
        ("v", "a/java/org/notes.txt", ""),
    ])
    scanned = scan_source_files(files)
    roots = code.source_roots(scanned)
    assert rows(roots, "source_root") == [("a/java/org/x/java/",), ("src/recipes/lock/src/java/",)]
    assigned = {r.path: r.source_root for r in code.assign_source_roots(scanned, roots).collect()}
    assert assigned["a/java/org/C.java"] is None
    assert assigned["a/java/org/x/java/org/y/B.java"] == "a/java/org/x/java/"
    assert assigned["Top.java"] is None
    more = code.source_roots(scan_source_files(_files(spark, [("v", "a/java/org/q/F.java", "")])))
    assigned2 = {r.path: r.source_root for r in
                 code.assign_source_roots(scanned, roots.unionByName(more)).collect()}
    assert assigned2["a/java/org/C.java"] == "a/java/"
    assert assigned2["a/java/D.java"] == "a/java/"
    pk = rows(code.distinct_packages(scanned), "package")
    assert ("",) in pk and ("a/java/org",) in pk and len(pk) == 6


def test_package_metrics_and_changes(spark):
    files = _files(spark, [("v1", "a/A.java", "class A {}\n"), ("v1", "a/B.java", "x\ny\n"),
                           ("v1", "a/sub/C.java", "c"), ("v2", "a/A.java", "class A {}\n"),
                           ("v2", "a/B.java", "changed"), ("v2", "a/N.java", "n"),
                           ("v9", "a/A.java", "untracked version")])
    pm = {r.package: r for r in code.package_static_metrics(code.file_metrics(files))
          .where("version = 'v1'").collect()}
    assert pm["a"].pkg_files == 2 and pm["a"].pkg_loc == 3 and pm["a"].pkg_average_loc == 1.5
    assert pm["a/sub"].pkg_files == 1
    versions = spark.createDataFrame([("p", "v1", 1), ("p", "v2", 2)],
                                     "project_name string, version string, version_seq long")
    got = rows(code.changed_source_files(files, versions), "version", "path", "status")
    assert got == [("v1", "a/A.java", "added"), ("v1", "a/B.java", "added"), ("v1", "a/sub/C.java", "added"),
                   ("v2", "a/A.java", "unchanged"), ("v2", "a/B.java", "modified"),
                   ("v2", "a/N.java", "added"), ("v2", "a/sub/C.java", "deleted")]


def test_read_checkout_tree(spark, tmp_path):
    root = tmp_path / "checkouts"
    for rel, text in (("p/v1/src/a/A.java", "class A {}"), ("p/v1/src/a/B.txt", "x"),
                      ("q/v2/C.java", "class C {}")):
        f = root / rel
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_text(text, encoding="utf-8")
    from forgeline.sources.code import read_checkout_tree
    got = rows(read_checkout_tree(spark, str(root)), "project_name", "version", "path", "content")
    assert got == [("p", "v1", "src/a/A.java", "class A {}"), ("q", "v2", "C.java", "class C {}")]
