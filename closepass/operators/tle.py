"""Two-Line Element feeds as DataFrames: line scan, record grouping, field decoding, catalog.

A feed is a text file of records: a name line, line 1 (``1 `` ...) and line 2 (``2 `` ...). Lines
arrive one row each with a position ``line_no``. Each line looks at its two neighbours on either
side (see :mod:`closepass.operators.sequence`) to decide its role, so grouping, decoding and
quarantine all happen in one pass with no join between records and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.functions.text import classify_name, strip_ws
from closepass.functions.times import MICROS_PER_DAY
from closepass.operators.sequence import with_neighbours

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_CATNUM = r"^([0-9]{5}|[A-HJ-NP-Z][0-9]{4})$"
_BSTAR = r"^[+-]?[0-9]{5}[+-][0-9]$"


# ---------------------------------------------------------------- scan

def feed_scan(tle_lines: DataFrame, feed_hints: DataFrame) -> DataFrame:
    """Lines of the listed feeds with their hint, stripped, blank lines dropped.

    Columns: feed, hint, line_no, text. Lines of feeds missing from ``feed_hints`` are left out.
    """
    lines = tle_lines.select("feed", "line_no", strip_ws(F.col("text")).alias("text"))
    hints = feed_hints.select("feed", "hint")
    return (lines.filter(F.length("text") > 0).join(hints, "feed", "inner")
            .select("feed", "hint", "line_no", "text"))


# ---------------------------------------------------------------- fields

def _field(line: Column, start: int, end: int) -> Column:
    """Columns ``start``..``end`` (1-based, inclusive), spaces around the field removed."""
    return F.trim(F.substring(line, start, end - start + 1))


def _alpha5(field: Column) -> Column:
    """Catalog number of five digits, or an Alpha-5 letter (A=10 ... Z=33 without I and O)
    followed by four digits."""
    first = F.substring(field, 1, 1)
    code = F.ascii(first)
    letter = code - F.lit(55) - F.when(code > 73, 1).otherwise(0) - F.when(code > 79, 1).otherwise(0)
    lead = F.when(first.rlike("^[0-9]$"), first.try_cast("long")).otherwise(letter.cast("long"))
    return lead * F.lit(10000) + F.substring(field, 2, 4).try_cast("long")


def _ok(field: Column, pattern: str) -> Column:
    return F.coalesce(field.rlike(pattern), F.lit(False))


def decodable(line1: Column, line2: Column) -> Column:
    """True when every field SGP4 needs decodes from its columns; checksums are not tested."""
    checks = [
        _ok(_field(line1, 3, 7), _CATNUM),
        _ok(_field(line1, 19, 20), r"^[0-9]{2}$"),
        _ok(_field(line1, 21, 32), _DECIMAL),
        _ok(_field(line1, 54, 61), _BSTAR),
        _ok(_field(line2, 3, 7), _CATNUM),
        _ok(_field(line2, 9, 16), _DECIMAL),
        _ok(_field(line2, 18, 25), _DECIMAL),
        _ok(_field(line2, 27, 33), r"^[0-9]+$"),
        _ok(_field(line2, 35, 42), _DECIMAL),
        _ok(_field(line2, 44, 51), _DECIMAL),
        _ok(_field(line2, 53, 63), _DECIMAL),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def satnum_of(line: Column) -> Column:
    """Catalog number of a line (columns 3-7), Alpha-5 decoded."""
    return _alpha5(_field(line, 3, 7))


def epoch_micros_of(line1: Column) -> Column:
    """Element epoch of line 1 in epoch microseconds, exact to the microsecond.

    Year: columns 19-20, 57-99 meaning 19yy and 00-56 meaning 20yy. Day: columns 21-32, day
    1.0 being 1 January 00:00 UTC. Decimal arithmetic keeps every digit of the day.
    """
    yy = _field(line1, 19, 20).try_cast("int")
    year = F.when(yy >= 57, yy + 1900).otherwise(yy + 2000)
    jan1 = F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("long")
    day = _field(line1, 21, 32).try_cast("decimal(24,12)")
    frac = F.round((day - F.lit(1)) * F.lit(MICROS_PER_DAY), 0).cast("long")
    return jan1 * F.lit(MICROS_PER_DAY) + frac


def bstar_of(line1: Column) -> Column:
    """B* drag term, columns 54-61: sign, 0.ddddd and a power of ten (' 27603-4' is 0.27603e-4)."""
    f = _field(line1, 54, 61)
    n = F.length(f)
    signed = F.substring(f, 1, 1).isin("+", "-")
    sign = F.when(signed & (F.substring(f, 1, 1) == "-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.when(signed, F.substring(f, 2, 5)).otherwise(F.substring(f, 1, 5))
    exp = F.substring(f, n - 1, 2)
    return F.concat(sign, F.lit("0."), digits, F.lit("e"), exp).try_cast("double")


def elements(catalog: DataFrame) -> DataFrame:
    """Typed epoch and mean elements of each catalog record (repeats kept).

    Adds: epoch (timestamp), epoch_us (long), bstar, inclination_deg, raan_deg, eccentricity,
    arg_perigee_deg, mean_anomaly_deg, mean_motion_rev_day, period_min.
    """
    l1, l2 = F.col("line1"), F.col("line2")
    us = epoch_micros_of(l1)

    def dec(c, a, b):
        return _field(c, a, b).try_cast("double")

    return catalog.select(
        "*",
        us.alias("epoch_us"),
        F.timestamp_micros(us).alias("epoch"),
        bstar_of(l1).alias("bstar"),
        dec(l2, 9, 16).alias("inclination_deg"),
        dec(l2, 18, 25).alias("raan_deg"),
        F.concat(F.lit("0."), _field(l2, 27, 33)).try_cast("double").alias("eccentricity"),
        dec(l2, 35, 42).alias("arg_perigee_deg"),
        dec(l2, 44, 51).alias("mean_anomaly_deg"),
        dec(l2, 53, 63).alias("mean_motion_rev_day"),
    ).withColumn("period_min", F.lit(1440.0) / F.col("mean_motion_rev_day"))


# ---------------------------------------------------------------- roles

def line_roles(scanned: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Each scanned line with its role in the feed and, for lines outside kept records, a reason.

    Added columns: ``anchor`` (a named line 1 whose next line starts with '2 '), ``rec_name``,
    ``rec_name_line_no``, ``rec_line1``, ``rec_line2`` (the record on anchor rows), ``kept``
    (the line belongs to a record that decodes) and ``reason`` (null for kept lines, else
    'undecodable', 'nameless', 'no_line2' or 'junk').
    """
    nb = with_neighbours(scanned, "feed", "line_no", ["text", "line_no"], reach=2,
                         bucket_width=bucket_width)
    t = F.col("text")

    def s1(c):
        return F.coalesce(c.startswith("1 "), F.lit(False))

    def s2(c):
        return F.coalesce(c.startswith("2 "), F.lit(False))

    def plain(c):
        return c.isNotNull() & ~s1(c) & ~s2(c)

    p1, p2 = F.col("prev1_text"), F.col("prev2_text")
    n1, n2 = F.col("next1_text"), F.col("next2_text")

    is_name = plain(t) & s1(n1) & s2(n2)
    is_anchor = s1(t) & s2(n1)
    is_line2 = s2(t) & s1(p1)
    anchor_named = plain(p1)
    line2_named = plain(p2)
    no_line2 = s1(t) & ~s2(n1)
    before_no_line2 = plain(t) & s1(n1) & ~s2(n2)

    rec_l1 = F.when(is_name, n1).when(is_anchor, t).when(is_line2, p1)
    rec_l2 = F.when(is_name, n2).when(is_anchor, n1).when(is_line2, t)
    in_named = is_name | (is_anchor & anchor_named) | (is_line2 & line2_named)
    ok = in_named & decodable(rec_l1, rec_l2)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(in_named, F.lit("undecodable"))
              .when(is_anchor | is_line2, F.lit("nameless"))
              .when(no_line2 | before_no_line2, F.lit("no_line2"))
              .otherwise(F.lit("junk")))
    anchor = is_anchor & anchor_named
    return nb.select(
        "feed", "hint", "line_no", "text",
        anchor.alias("anchor"),
        F.when(anchor, p1).alias("rec_name"),
        F.when(anchor, F.col("prev1_line_no")).alias("rec_name_line_no"),
        F.when(anchor, t).alias("rec_line1"),
        F.when(anchor, n1).alias("rec_line2"),
        ok.alias("kept"),
        reason.alias("reason"),
    )


def tle_records(roles: DataFrame) -> DataFrame:
    """One row per named record: feed, hint, name_line_no, name, line1, line2; nothing decoded."""
    return roles.filter("anchor").select(
        "feed", "hint", F.col("rec_name_line_no").alias("name_line_no"), F.col("rec_name").alias("name"),
        F.col("rec_line1").alias("line1"), F.col("rec_line2").alias("line2"))


def catalog_from_records(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept records as catalog rows: the ``carry`` columns, then name, satnum, object_type, line1, line2; repeats kept."""
    return records.filter(decodable(F.col("line1"), F.col("line2"))).select(
        *carry, "name", satnum_of(F.col("line1")).alias("satnum"),
        classify_name(F.col("name"), F.col("hint")).alias("object_type"), "line1", "line2")


def object_types(records: DataFrame) -> DataFrame:
    """Each distinct (name, hint) with its class by name and the stored type."""
    pairs = records.select("name", "hint").distinct()
    return pairs.select("name", "hint", classify_name(F.col("name")).alias("name_class"),
                        classify_name(F.col("name"), F.col("hint")).alias("object_type"))


def rejected_lines(roles: DataFrame) -> DataFrame:
    """Lines outside kept records with their reason: feed, line_no, text, reason."""
    return roles.filter(F.col("reason").isNotNull()).select("feed", "line_no", "text", "reason")


def ingest_audit(roles: DataFrame, feed_hints: DataFrame) -> DataFrame:
    """Per listed feed: lines_read, records_kept, records_undecodable, lines_rejected (0 for a
    listed feed with no lines)."""
    per_feed = roles.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("anchor") & F.col("kept")).alias("records_kept"),
        F.count_if(F.col("anchor") & ~F.col("kept")).alias("records_undecodable"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"))
    counts = ["lines_read", "records_kept", "records_undecodable", "lines_rejected"]
    return (feed_hints.select("feed", "hint").join(per_feed, "feed", "left")
            .select("feed", "hint", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def newest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Of the records that share ``keys``, the one with the latest epoch, whole.

    Of records with the same epoch, that of the later landing goes first, then the one whose name line comes later.
    ``records`` holds catalog rows with ``landing`` and ``name_line_no``, decoded by :func:`elements`.
    """
    rest = [c for c in records.columns if c not in keys]
    newest = F.max_by(F.struct(*rest), F.struct("epoch_us", "landing", "name_line_no"))
    return records.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, "_newest.*")


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Catalog numbers with two or more records: records, sorted distinct names and types."""
    return (catalog.groupBy("satnum").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("object_type")).alias("object_types"))
        .filter(F.col("records") >= 2))
