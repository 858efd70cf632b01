"""Instant parsing and calendar arithmetic that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from closepass.functions.text import strip_ws

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time with a required offset ('Z' or +hh:mm), 'T' separator, optional fraction.
_STRICT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Lenient form: 'T' or a space, optional fraction, optional 'Z' or +hh:mm offset.
_LENIENT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """Timestamp of ISO-8601 text that carries an offset ('Z' or +hh:mm); null otherwise."""
    return F.when(text.rlike(_STRICT), text.try_cast("timestamp"))


def parse_lenient_instant(text: Column) -> Column:
    """Timestamp of ISO-8601 date-time text; text without an offset is read as UTC."""
    s = strip_ws(text)
    t = F.when(s.rlike(_HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_LENIENT), t.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_run_label(label: Column) -> Column:
    """Date of a ``dd-MM-yyyy`` run label; null when it does not parse."""
    s = strip_ws(label)
    ok = s.rlike(r"^\d{2}-\d{2}-\d{4}$")
    return _label_date(s, ok)


def _label_date(s: Column, ok: Column) -> Column:
    day = F.substring(s, 1, 2).cast("int")
    month = F.substring(s, 4, 2).cast("int")
    year = F.substring(s, 7, 4).cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, text.try_cast("date"))


def run_label_of(date: dt.date) -> str:
    """The ``dd-MM-yyyy`` label of a run date."""
    return date.strftime("%d-%m-%Y")


def run_label_col(date: Column) -> Column:
    """The ``dd-MM-yyyy`` label of a date column."""
    return F.format_string("%02d-%02d-%04d", F.dayofmonth(date), F.month(date), F.year(date))


def epoch_micros(start: dt.datetime) -> int:
    """Epoch microseconds of an instant (naive means UTC), exact."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    delta = start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def iso_text(ts: Column) -> Column:
    """An instant as UTC ISO text with six fraction digits and '+00:00', e.g.
    ``2026-03-02T06:17:41.512093+00:00``; computed by arithmetic, so the session zone is unused."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    tod = micros - days * F.lit(MICROS_PER_DAY)
    date_text = F.date_from_unix_date(days.cast("int")).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00", date_text,
        F.floor(tod / F.lit(3_600_000_000)),
        F.floor(tod / F.lit(MICROS_PER_MINUTE)) % 60,
        F.floor(tod / F.lit(MICROS_PER_SECOND)) % 60,
        tod % F.lit(MICROS_PER_SECOND))
