"""CSV held in a text column, split into records and fields inside the JVM.

Quoting follows RFC 4180: a field may be wrapped in double quotes, a doubled
quote inside stands for one quote, and a quoted field may span line ends.
The patterns use possessive quantifiers so that long fields cannot exhaust
the JVM stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'

#: A record whose lines end in ``\r\n``: quoted chunks, or any text except a CRLF.
RECORD_CRLF = r"(?s)(?:" + _QUOTED + r'|[^"\r\n]++|\r(?!\n)|(?<!\r)\n|")++'
#: A record whose lines end in ``\n``.
RECORD_LF = r"(?s)(?:" + _QUOTED + r'|[^"\n]++|")++'
#: One field of a record, with the comma before it (a comma is put before the first).
FIELD = r"(?s),(" + _QUOTED + r"|[^,]*+)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_records(content, line_end: str = "\r\n") -> Column:
    """Records of a CSV text, in order.  Empty lines give no record."""
    pat = RECORD_CRLF if line_end == "\r\n" else RECORD_LF
    return F.regexp_extract_all(_c(content), F.lit(pat), 0)


def unquote(field) -> Column:
    """Remove a field's surrounding quotes and undouble the quotes inside."""
    f = _c(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(quoted, F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))) \
        .otherwise(f)


def csv_fields(record) -> Column:
    """Fields of one record, unquoted, in order."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), _c(record)), F.lit(FIELD), 1), unquote)


def csv_field(c) -> Column:
    """A value as a CSV field: quoted (quotes doubled) only when it holds a comma,
    quote or line break; NULL is an empty field."""
    x = _c(c).cast("string")
    needs = x.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(x), F.lit(""))


def csv_line(*cols) -> Column:
    """One CSV record (without its line end) from the given columns."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
