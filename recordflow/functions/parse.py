"""Strict parsers for integers, dates and instants held as text.

A value that does not parse gives null, so that jobs can route the row to a
quarantine instead of failing. The checks do not depend on session settings
(ANSI mode, time zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional minus sign, then ASCII digits only.
INT_PATTERN = r"^-?[0-9]+\z"

# English month abbreviations, in calendar order, as accepted in catalog dates.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Catalog release date: one- or two-digit day, month abbreviation, four-digit year.
DMY_PATTERN = r"^([0-9]{1,2})-(" + "|".join(MONTHS) + r")-([0-9]{4})\z"

# Session start: 'YYYY-MM-DDTHH:MM:SS' and 'Z' or a '+HH:MM' / '-HH:MM' offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Largest magnitude of Unix seconds that a Spark timestamp can hold.
_MAX_UNIX_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str, bits: int = 64) -> Column:
    """True when the text is a decimal integer that fits a signed 32- or 64-bit value."""
    target = "bigint" if bits == 64 else "int"
    c = _col(c)
    return F.coalesce(c.rlike(INT_PATTERN) & c.try_cast(target).isNotNull(), F.lit(False))


def to_bigint(c: Column | str) -> Column:
    """Signed 64-bit integer from strict decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Signed 32-bit integer from strict decimal text, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def unix_seconds_to_timestamp(seconds: Column) -> Column:
    """Timestamp for Unix seconds; null when out of the representable range."""
    return F.timestamp_seconds(F.when(seconds.between(-_MAX_UNIX_SECONDS, _MAX_UNIX_SECONDS), seconds))


def day_month_year_date(c: Column | str) -> Column:
    """Parse 'd-MMM-yyyy' with exact month spelling; null when it does not match.

    A day from 29 to 31 past the end of its month is clamped to the last day
    of the month (31-Feb-1990 is 1990-02-28). Days 0 and above 31 do not parse.
    """
    c = _col(c)
    # Inputs are guarded, not outputs: optimizers may evaluate shared
    # sub-expressions ahead of a CASE, so every piece must be safe on its own.
    matched = c.rlike(DMY_PATTERN)
    day = F.when(matched, F.regexp_extract(c, DMY_PATTERN, 1)).try_cast("int")
    month_name = F.when(matched, F.regexp_extract(c, DMY_PATTERN, 2))
    month = F.nullif(F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name), F.lit(0)).cast("int")
    year = F.when(matched, F.regexp_extract(c, DMY_PATTERN, 3)).try_cast("int")
    ok_day = F.when((day >= 1) & (day <= 31), day)
    first = F.make_date(F.when(ok_day.isNotNull(), year), month, F.lit(1))
    return F.least(F.date_add(first, ok_day - 1), F.last_day(first))


def iso_instant(c: Column | str) -> Column:
    """Instant from 'YYYY-MM-DDTHH:MM:SS' plus 'Z' or an offset; null when invalid."""
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def hour_window(ts: Column | str) -> tuple[Column, Column]:
    """Start and end of the UTC clock hour of a timestamp.

    The first and last hour that a timestamp can lie in end with the range of
    timestamps.
    """
    seconds = F.unix_seconds(_col(ts))
    start = seconds - F.pmod(seconds, F.lit(3600))
    clamp = lambda s: F.timestamp_seconds(F.greatest(F.least(s, F.lit(_MAX_UNIX_SECONDS)), F.lit(-_MAX_UNIX_SECONDS)))
    return clamp(start), clamp(start + 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
