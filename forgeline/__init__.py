"""forgeline: software-history mining on Spark.

Turns raw exports of Git history, issue-tracker pages, refactoring and
code-smell reports and checked-out source files into typed history tables,
links them, derives per-issue and per-package features, and labels and
models the effort spent on issues.  Every operator is a DataFrame
transformation that handles all projects in one plan.

Layout:

* ``functions``  column expressions (paths, dates, text, HTML, CSV).
* ``sources``    readers that turn raw exports into typed tables.
* ``operators``  joins, aggregations, windows, labels and models.
* ``plans``      end-to-end jobs: read a folder of raw tables, run a
                 composition of operators, optionally write tables.
* ``streaming``  incremental variants of the ingestion jobs.
"""

__version__ = "0.1.0"
