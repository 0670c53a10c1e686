"""Parsing of the payload's event-time text.

Only ISO-8601 date-times with a zone are accepted: ``2026-05-04T10:00Z`` or
``2026-05-04T10:00:00.5+0200``. They become the UTC instant, with fractional seconds cut
(not rounded) to microseconds. Any other text gives NULL, so a bare date or a local time is
never read in the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time, seconds and their fraction optional, with Z or an offset (+hh:mm, +hhmm or +hh).
_DATE_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2})?(\.\d+)?"
ISO_ZONED = _DATE_TIME + r"(Z|[+-]\d{2}(:?\d{2})?)\z"
ISO_UTC = _DATE_TIME + r"(Z|\+00(:?00)?)\z"


def to_utc_timestamp(text: Column) -> Column:
    """UTC timestamp of zoned ISO-8601 text; NULL for any other text, empty text or NULL."""
    timed = F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    zoned = F.regexp_replace(F.regexp_replace(timed, r"([+-]\d{2})(\d{2})$", "$1:$2"), r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    return F.when(text.rlike(ISO_ZONED), F.try_to_timestamp(zoned))


def event_time_outcome(text: Column) -> Column:
    """'missing', 'utc', 'offset' or 'unparsed' for a payload event time."""
    ts = to_utc_timestamp(text)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(ts.isNull(), F.lit("unparsed"))
        .when(text.rlike(ISO_UTC), F.lit("utc"))
        .otherwise(F.lit("offset"))
    )


def utc_sql(expr: str) -> str:
    """DuckDB SQL for :func:`to_utc_timestamp` of the text expression ``expr`` (used by SQL restatements)."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN TRY_CAST(regexp_replace({expr}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END"
    )
