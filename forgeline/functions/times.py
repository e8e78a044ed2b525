"""Date and time expressions.

Commit times arrive as ISO 8601 text with an offset; they are stored as UTC
instants plus the offset in seconds *west* of UTC (so ``+02:00`` is
``-7200``).  Issue-tracker dates are day/month-name/two-digit-year text
without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO date-time with a numeric offset or ``Z``, e.g. ``2019-03-05T14:30:00+02:00``.
ISO_WITH_OFFSET = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                   r"(Z|[+-][0-9]{2}:?[0-9]{2})$")

#: English month abbreviations as they appear in tracker dates.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c) -> Column:
    """The UTC instant of ISO text with an offset; NULL when not of that form."""
    x = _c(c)
    return F.when(x.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(x))


def iso_offset_west(c) -> Column:
    """Offset of ISO text in seconds west of UTC (``+02:00`` gives -7200)."""
    x = _c(c)
    m = F.regexp_extract(x, r"([+-])([0-9]{2}):?([0-9]{2})$", 0)
    sign = F.when(F.substring(m, 1, 1) == "+", F.lit(-1)).otherwise(F.lit(1))
    secs = (F.regexp_extract(x, r"([+-])([0-9]{2}):?([0-9]{2})$", 2).try_cast("int") * 3600
            + F.regexp_extract(x, r"([+-])([0-9]{2}):?([0-9]{2})$", 3).try_cast("int") * 60)
    return (F.when(~x.rlike(ISO_WITH_OFFSET), F.lit(None).cast("int"))
            .when(x.endswith("Z"), F.lit(0))
            .otherwise((sign * secs).cast("int")))


def parse_issue_date(c) -> Column:
    """Tracker date ``dd/Mon/yy HH:mm``, else ``dd/Mon/yy`` at midnight.

    Two-digit years below 69 are 20yy, the others 19yy.  Unparsable or blank
    text gives NULL.  The result has no time zone.
    """
    x = F.trim(_c(c))
    pat = r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{2})(?:\s+([0-9]{1,2}):([0-9]{2}))?$"
    day = F.regexp_extract(x, pat, 1).try_cast("int")
    mon_name = F.lower(F.regexp_extract(x, pat, 2))
    months = F.create_map(*[v for i, m in enumerate(MONTHS) for v in (F.lit(m), F.lit(i + 1))])
    mon = F.element_at(months, mon_name)
    yy = F.regexp_extract(x, pat, 3).try_cast("int")
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    hour = F.coalesce(F.nullif(F.regexp_extract(x, pat, 4), F.lit("")).try_cast("int"), F.lit(0))
    minute = F.coalesce(F.nullif(F.regexp_extract(x, pat, 5), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(x.rlike(pat) & mon.isNotNull(),
                  F.try_make_timestamp_ntz(year, mon, day, hour, minute, F.lit(0)))


def parse_tag_date(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss ±hhmm`` to its UTC instant."""
    return F.try_to_timestamp(F.trim(_c(c)), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def local_text(instant, offset_west) -> Column:
    """Local wall time ``MM/dd/yyyy HH:mm:ss`` of an instant with an offset west.

    Computed from whole seconds, so the session time zone does not matter.
    """
    secs = F.unix_seconds(_c(instant)) - _c(offset_west)
    day = F.floor(secs / 86400).cast("int")
    tod = (secs - day.cast("long") * 86400).cast("int")
    return F.format_string("%s %02d:%02d:%02d",
                           F.date_format(F.date_from_unix_date(day), "MM/dd/yyyy"),
                           F.floor(tod / 3600).cast("int"),
                           F.floor((tod % 3600) / 60).cast("int"), tod % 60)


_LOCAL = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def local_text_to_instant(text, offset_west) -> Column:
    """Inverse of :func:`local_text`: the instant is local time plus the offset.

    Unparsable text or a NULL offset gives NULL.
    """
    x = _c(text)
    parts = [F.regexp_extract(x, _LOCAL, i).try_cast("int") for i in range(1, 7)]
    as_utc = F.try_make_timestamp(parts[2], parts[0], parts[1], parts[3], parts[4],
                                  parts[5], F.lit("UTC"))
    return F.when(x.rlike(_LOCAL),
                  F.timestamp_seconds(F.unix_seconds(as_utc) + _c(offset_west)))


def local_day(instant, offset_west) -> Column:
    """Day number (days since 1970-01-01) of the local calendar date."""
    return F.floor((F.unix_seconds(_c(instant)) - _c(offset_west)) / 86400).cast("long")
