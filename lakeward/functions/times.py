"""Time parsing and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time followed by Z, +hhmm or +hh:mm (the article dateline format).
ISO_OFFSET_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(Z|\+\d{2}:?\d{2})$"


def parse_iso_offset(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``Z``, ``+hhmm`` or ``+hh:mm`` as an absolute timestamp.

    Anything else, including impossible dates, gives null instead of an error.  The offset is
    rewritten to ``+hh:mm`` so that one zone-aware pattern parses every accepted form.
    """
    ok = text.rlike(ISO_OFFSET_PATTERN)
    local = F.regexp_extract(text, ISO_OFFSET_PATTERN, 1)
    offset = F.regexp_extract(text, ISO_OFFSET_PATTERN, 2)
    offset = F.when(offset == "Z", F.lit("+00:00")).otherwise(
        F.regexp_replace(offset, r"^(\+\d{2}):?(\d{2})$", "$1:$2")
    )
    return F.when(ok, F.try_to_timestamp(F.concat(local, offset), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def parse_utc_wall_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``, read as UTC; anything else is null."""
    plain = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})$"
    zulu = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$"
    iso = (
        F.when(text.rlike(plain), F.concat(F.regexp_extract(text, plain, 1), F.lit("T"),
                                           F.regexp_extract(text, plain, 2), F.lit("+00:00")))
        .when(text.rlike(zulu), F.concat(F.regexp_extract(text, zulu, 1), F.lit("T"),
                                         F.regexp_extract(text, zulu, 2), F.lit("+00:00")))
    )
    return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` of the UTC date of a timestamp; null for null."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC clock hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def parse_day_bound(text) -> _dt.datetime:
    """A ``YYYY-MM-DD`` query bound as midnight UTC.  A missing or malformed bound raises."""
    if text is None:
        raise ValueError("a date bound is required, as YYYY-MM-DD")
    if not isinstance(text, str) or len(text) != 10:
        raise ValueError(f"malformed date bound {text!r}; expected YYYY-MM-DD")
    try:
        day = _dt.datetime.strptime(text, "%Y-%m-%d")
    except ValueError as err:
        raise ValueError(f"malformed date bound {text!r}; expected YYYY-MM-DD") from err
    return day.replace(tzinfo=_dt.timezone.utc)
