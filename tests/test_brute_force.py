"""Queries without SQL checked against plain-Python versions on real tables (sf0.01)."""

import datetime as dt
import re

from forgeline.operators import code
from forgeline.operators.releases import interval_versions
from forgeline.plans.workspace import Workspace
from forgeline.sources.raw import read_raw


def test_interval_versions_brute_force(spark, sf001):
    ws = Workspace(spark, sf001)
    commits = ws.commits.collect()
    want = {}
    for p in {c.project_name for c in commits}:
        anchor, n = None, 0
        for c in sorted((c for c in commits if c.project_name == p and c.author_date),
                        key=lambda c: c.commit_seq):
            local = (c.author_date - dt.timedelta(seconds=c.author_timezone)).date()
            if anchor is None or local > anchor + dt.timedelta(days=60):
                anchor, n = local, n + 1
                want[(p, str(n))] = c.commit_hash
    got = {(r.project_name, r.version): r.commit_hash for r in interval_versions(ws.commits).collect()}
    assert got == want


def _blank_comments(text):
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch in "\"'":
            j = i + 1
            while j < n and text[j] != ch and text[j] != "\n":
                j += 2 if text[j] == "\\" else 1
            if j < n and text[j] == ch:
                out.append(text[i:j + 1])
                i = j + 1
                continue
            out.append(ch)
            i += 1
        elif text.startswith("//", i):
            j = text.find("\n", i)
            j = n if j < 0 else j
            out.append(" ")
            i = j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            j = n if j < 0 else j + 2
            out.append(re.sub(r"[^\n]+", " ", text[i:j]))
            i = j
        else:
            out.append(ch)
            i += 1
    return "".join(out)


_LIT = r'"(?:[^"\\\n]|\\.)*"|' + r"'(?:[^'\\\n]|\\.)*'"


def _metrics(text):
    code_text = _blank_comments(text)
    n_loc = sum(1 for line in code_text.split("\n") if line.strip())
    tokens = re.findall(_LIT + r"|[\w$]+|\S", code_text)
    bare = re.sub(_LIT, " ", code_text)
    words = re.findall(r"[\w$]+|&&|\|\||\?", bare)
    cc = 1 + sum(1 for w in words if w in ("if", "for", "while", "case", "catch", "&&", "||", "?"))
    return n_loc, len(tokens), cc


def test_file_metrics_brute_force(spark, sf001):
    files = read_raw(spark, sf001, "source_files")
    got = {(r.project_name, r.version, r.path): (r.n_loc, r.token_count, r.complexity)
           for r in code.file_metrics(files).collect()}
    texts = files.where("lower(path) like '%.java'").collect()
    assert len(got) == len(texts) > 0
    for r in texts:
        assert got[(r.project_name, r.version, r.path)] == _metrics(r.content), r.path
