"""Raw formats to typed tables: tracker pages, reports, tag lines, staged CSV."""

import datetime as dt

from forgeline.sources.issues import ingest_issues, validate_issue_pages
from forgeline.sources.refactorings import ingest_refactorings
from forgeline.sources.raw import RAW_SCHEMAS
from forgeline.sources.smells import ingest_smells
from forgeline.sources.staged import latest_snapshot, read_staged_csv, stale_snapshots
from forgeline.sources.tags import tag_versions
from tests.conftest import rows


def _row(key, spent, updated, extra=""):
    """A tracker table row made up for the test."""
    return (f'<tr class="issuerow"><td class="issuekey"><a href="/browse/{key}">{key}</a></td>'
            f'<td class="issuetype"><img alt="Bug"/> Bug</td><td class="priority">&nbsp;Major </td>'
            f'<td class="created"><span><time>05/Mar/21 14:30</time></span></td>'
            f'<td class="updated">{updated}</td><td class="duedate">01/Jan/99</td>'
            f'<td class="fixVersions">v1 v2</td><td class="versions"></td>'
            f'<td class="timespent">{spent}</td><td class="aggregatetimespent">99</td>'
            f'<td class="progress">50%</td><td class="watches">3</td>'
            f'<td class="summary nav"><p>Fix &lt;it&gt; &amp; more</p></td>'
            f'<td class="description"><p>line one</p>\n<p>line two</p></td>{extra}</tr>')


def _page(pid, project, fetched, body):
    return (pid, project, 1, fetched, f"<html><table><tbody>{body}</tbody></table>"
            f"<table><tbody><tr><td class=\"issuekey\">NOT-1</td></tr></tbody></table></html>")


def test_ingest_issues_newest_fetch_wins(spark):
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    pages = spark.createDataFrame([
        _page(1, "p", t1, _row("P-2", "600", "10/Jan/23 10:00") + _row("P-1", "", "01/Jan/23 00:00")),
        _page(2, "p", t2, _row("P-2", "1200", "20/Jan/23 10:00")),
        _page(3, "p", t1, _row("P-9", "x", "bad date")),
    ], RAW_SCHEMAS["issue_pages"])
    got = {r.key: r for r in ingest_issues(pages).collect()}
    assert sorted(got) == ["P-1", "P-2", "P-9"]
    p2 = got["P-2"]
    assert p2.time_spent == 1200 and p2.update_date == dt.datetime(2023, 1, 20, 10, 0)
    assert p2.type == "Bug" and p2.priority == "Major" and p2.summary == "Fix <it> & more"
    assert p2.description == "line oneline two"
    assert p2.due_date == dt.datetime(1999, 1, 1) and p2.fix_versions == ["v1", "v2"]
    assert p2.versions == [] and p2.progress_percent == 50.0 and p2.watch_count == 3
    assert p2.aggregated_time_spent == 99 and p2.votes is None
    assert got["P-1"].time_spent is None
    bad = rows(validate_issue_pages(pages), "page_id", "row_no", "field")
    assert bad == [(3, 1, "timespent"), (3, 1, "updated")]


def loc(path):
    return {"filePath": path, "startLine": 1, "endLine": 2, "codeElementType": "x"}


def ref(kind, paths):
    return {"type": kind, "description": kind + " d", "leftSideLocations": [loc(p) for p in paths],
            "rightSideLocations": []}


def test_ingest_refactorings_newest_report(spark):
    reports = spark.createDataFrame([
        (1, "p", dt.datetime(2023, 1, 1), [
            {"repository": "r", "sha1": "a", "url": "u", "refactorings": [ref("Extract Method", ["x/y/A.java"])]},
            {"repository": "r", "sha1": "b", "url": "u", "refactorings": [ref("Old", ["B.java"])]}]),
        (2, "p", dt.datetime(2023, 2, 1), [
            {"repository": "r", "sha1": "b", "url": "u", "refactorings": [
                ref("Rename Class", ["B.java", "C.java"]), ref("Move Class", [])]},
            {"repository": "r", "sha1": "c", "url": "u", "refactorings": []}]),
    ], RAW_SCHEMAS["refactoring_reports"])
    got = rows(ingest_refactorings(reports), "commit_hash", "ref_seq", "refactoring_type",
               "refactoring_path", "package")
    assert got == [("a", 0, "Extract Method", "x/y/A.java", "x/y"),
                   ("b", 0, "Rename Class", "B.java", ""), ("b", 1, "Move Class", None, None)]


def test_ingest_smells(spark):
    # report contents are made up for the test
    design = ("Project Name,Package Name,Type Name,Design Smell,Cause of the Smell\n"
              'p,org.a,T,Feature Envy,"because, ""quoted"""\n\n'
              "p,org.a,T,Feature Envy,again\np,(default package),T,God Class,x\n")
    impl = "Project Name,Package Name,Type Name,Method Name,Implementation Smell,Cause of the Smell\n" \
           "p,org.b,T,m,Long Method,c\n"
    reports = spark.createDataFrame([
        (1, "p", "v1", 0, "mod/src/main/java/", "DesignSmells.csv", design),
        (2, "p", "v1", 0, "mod/src/main/java/", "ImplementationSmells.csv", impl),
        (3, "p", "v1", 0, "mod/src/main/java/", "TypeMetrics.csv", "a,b\n1,2\n"),
        (4, "p", "v1", 0, "mod/src/main/java/", "ArchitectureSmells.csv", "Project Name,Package Name,Architecture Smell,Cause of the Smell\n"),
    ], RAW_SCHEMAS["smell_reports"])
    got = rows(ingest_smells(reports), "file_id", "line_no", "package", "smell", "cause")
    assert got == [(1, 1, "mod/src/main/java/org/a", "Feature Envy", 'because, "quoted"'),
                   (1, 2, "mod/src/main/java/org/a", "Feature Envy", "again"),
                   (1, 3, "mod/src/main/java/(default package)", "God Class", "x"),
                   (2, 1, "mod/src/main/java/org/b", "Long Method", "c")]


def test_tag_versions(spark):
    log = spark.createDataFrame([
        (1, "p", 10, "aaa,2020-01-02 03:04:05 -0500,HEAD -> main, origin/main, tag: rel/1.0, tag: v1"),
        (2, "p", 5, "bbb,2019-01-02 00:00:00 +0100,tag: v0.9"),
        (3, "p", 20, "ccc,2021-01-01 00:00:00 +0000,origin/dev"),
    ], RAW_SCHEMAS["tag_log"])
    got = rows(tag_versions(log), "version_seq", "version", "commit_hash", "previous_version", "author_date")
    assert got == [(1, "v0.9", "bbb", None, dt.datetime(2019, 1, 1, 23, 0)),
                   (2, "rel/1.0", "aaa", "v0.9", dt.datetime(2020, 1, 2, 8, 4, 5))]


def test_staged_names_and_records(spark):
    # extract names and contents (with a NUL and a stray file) are made up for the test
    files = spark.createDataFrame([
        (1, "p_GIT_COMMITS_2021-01-01_00-00-00.csv", 'p,h1,"msg\nline, ""q""",a\r\np,h2,,b\x00\r\n'),
        (2, "p_GIT_COMMITS_2022-01-01_00-00-00.csv", "p,h3,m,c\r\n"),
        (3, "vel-fel_GIT_COMMIT_VERSION_2022-02-30_00-00-00.csv", "x\r\n"),
        (4, "notes.txt", "junk"),
        (5, "p_GIT_COMMIT_VERSION_2020-05-05_01-02-03.csv", "p,h1,05/05/2020 01:02:03,v1\r\n"),
    ], RAW_SCHEMAS["staged_extracts"])
    latest = rows(latest_snapshot(files), "project_name", "table_name", "file_name")
    assert latest == [("p", "GIT_COMMITS", "p_GIT_COMMITS_2022-01-01_00-00-00.csv"),
                      ("p", "GIT_COMMIT_VERSION", "p_GIT_COMMIT_VERSION_2020-05-05_01-02-03.csv")]
    assert rows(stale_snapshots(files), "file_name", "rank") == [("p_GIT_COMMITS_2021-01-01_00-00-00.csv", 2)]
    recs = {(r.file_name, r.record_no): r.fields for r in read_staged_csv(files).collect()}
    first = "p_GIT_COMMITS_2021-01-01_00-00-00.csv"
    assert recs[(first, 1)] == ["p", "h1", 'msg\nline, "q"', "a"]
    assert recs[(first, 2)] == ["p", "h2", None, "b"]
    assert len(recs) == 4
