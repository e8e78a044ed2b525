"""Column expressions shared by the jobs.  All run inside the JVM."""

from forgeline.functions.paths import (
    normalize_path, package_of, file_name_of, repo_relative, package_to_path, is_java)
from forgeline.functions.text import (
    feature_name, strip_nul, split_versions, list_text, parse_list_text, typed_long,
    issue_number, blank_to_null, regexp_filter)
from forgeline.functions.times import (
    iso_instant, iso_offset_west, parse_issue_date, parse_tag_date, local_text,
    local_text_to_instant, local_day)
from forgeline.functions.diff import diff_line_counts

__all__ = [
    "normalize_path", "package_of", "file_name_of", "repo_relative", "package_to_path", "is_java",
    "feature_name", "strip_nul", "split_versions", "list_text", "parse_list_text", "typed_long",
    "issue_number", "blank_to_null", "regexp_filter",
    "iso_instant", "iso_offset_west", "parse_issue_date", "parse_tag_date", "local_text",
    "local_text_to_instant", "local_day", "diff_line_counts",
]
