"""Catalog queries and the catalog job: landed element-set feeds to the stored object catalog."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.functions.times import MICROS_PER_DAY, epoch_micros
from closepass.operators import tle
from closepass.operators.coverage import DEFAULT_GRID_START
from closepass.sources import snapshots
from closepass.sources.tables import read_table


def _roles(spark: SparkSession, root: str) -> DataFrame:
    scanned = tle.feed_scan(read_table(spark, root, "tle_lines"), read_table(spark, root, "feed_hints"))
    return tle.line_roles(scanned)


def build_catalog(tle_lines: DataFrame, feed_hints: DataFrame) -> DataFrame:
    """The object catalog of the listed feeds: name, satnum, object_type, line1, line2."""
    roles = tle.line_roles(tle.feed_scan(tle_lines, feed_hints))
    return tle.catalog_from_records(tle.tle_records(roles))


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of both landings with feed, name_line_no and landing (0 for the first, 1 for the later one).

    Each landing is read on its own, so no record spans the two; repeats are kept.
    """
    hints = read_table(spark, root, "feed_hints")
    landings = [records_of(read_table(spark, root, name), hints).withColumn("landing", F.lit(i))
                for i, name in enumerate(("tle_lines", "late_lines"))]
    return landings[0].unionByName(landings[1])


def newest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of each object over both landings, as catalog rows."""
    return tle.newest_records(tle.elements(landed_records(spark, root)), "satnum").select("satnum", "name", "object_type", "line1", "line2")


def records_of(tle_lines: DataFrame, feed_hints: DataFrame) -> DataFrame:
    """Catalog rows with the feed and the number of the name line that each comes from."""
    roles = tle.line_roles(tle.feed_scan(tle_lines, feed_hints))
    return tle.catalog_from_records(tle.tle_records(roles), carry=("feed", "name_line_no"))


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    return build_catalog(read_table(spark, root, "tle_lines"), read_table(spark, root, "feed_hints"))


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Listed feeds as ordered, stripped, non-blank lines with their type hint."""
    return tle.feed_scan(read_table(spark, root, "tle_lines"), read_table(spark, root, "feed_hints"))


def tle_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines grouped into name, line 1, line 2 records (not decoded)."""
    return tle.tle_records(_roles(spark, root))


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, classified catalog records."""
    return catalog_of(spark, root)


def catalog_elements(spark: SparkSession, root: str) -> DataFrame:
    """Epoch and mean elements of each catalog record as typed columns."""
    return tle.elements(catalog_of(spark, root)).select(
        "satnum", "name", "epoch", "bstar", "inclination_deg", "raan_deg", "eccentricity",
        "arg_perigee_deg", "mean_anomaly_deg", "mean_motion_rev_day", "period_min")


def object_types(spark: SparkSession, root: str) -> DataFrame:
    """Class by name and stored type of each distinct (record name, feed hint)."""
    return tle.object_types(tle.tle_records(_roles(spark, root)))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per listed feed: lines read, records kept, records undecodable, lines rejected."""
    return tle.ingest_audit(_roles(spark, root), read_table(spark, root, "feed_hints"))


def write_rejected_lines(roles: DataFrame, path: str) -> DataFrame:
    """Write the quarantined lines with their reasons to ``path`` and read them back."""
    tle.rejected_lines(roles).write.mode("overwrite").parquet(path)
    return roles.sparkSession.read.parquet(path)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of feed lines outside kept records, with reasons, written and read back."""
    return write_rejected_lines(_roles(spark, root), fresh_dir(spark, "rejected-lines"))


def catalog_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog numbers carried by more than one kept record."""
    return tle.catalog_duplicates(catalog_of(spark, root))


def element_age(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_GRID_START) -> DataFrame:
    """Age in days of each record's element set at the grid start (negative when newer)."""
    el = tle.elements(catalog_of(spark, root))
    age = (F.lit(epoch_micros(at)) - F.col("epoch_us")) / F.lit(float(MICROS_PER_DAY))
    return el.select("satnum", "name", "epoch", age.alias("age_days"))


# ---------------------------------------------------------------- job

class EmptyCatalog(RuntimeError):
    """No record of any listed feed could be kept; nothing is written."""


@dataclass
class CatalogRun:
    catalog: DataFrame
    feed_counts: DataFrame
    rows_written: int
    path: str


def run_catalog_job(tle_lines: DataFrame, feed_hints: DataFrame, path: str) -> CatalogRun:
    """Build the catalog, fail before writing it when it is empty, replace the stored table at
    ``path`` and check the written row count against the rows built. The counts per feed are stored too."""
    spark = tle_lines.sparkSession
    roles = tle.line_roles(tle.feed_scan(tle_lines, feed_hints))
    catalog = tle.catalog_from_records(tle.tle_records(roles))
    counts_path = fresh_dir(spark, "feed-counts")
    tle.ingest_audit(roles, feed_hints).coalesce(1).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    totals = counts.agg(F.sum("records_kept").alias("kept")).collect()[0]
    expected = int(totals["kept"] or 0)
    if expected == 0:
        raise EmptyCatalog("no element set of any listed feed could be decoded")
    catalog.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    written = stored.count()
    if written != expected:
        raise RuntimeError(f"catalog write check failed: {written} rows stored, {expected} built")
    return CatalogRun(stored, counts, written, path)


def catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalog job into a fresh folder and return the stored catalog."""
    run = run_catalog_job(read_table(spark, root, "tle_lines"), read_table(spark, root, "feed_hints"),
                          fresh_dir(spark, "catalog"))
    return run.catalog


REFRESHED = ["satnum", "name", "object_type", "epoch", "line1", "line2"]


def refresh_catalog(spark: SparkSession, store: str, records: DataFrame) -> DataFrame:
    """Bring the catalog stored in ``store`` up to date with newly landed ``records`` and return it.

    Each object keeps its newest element set, so an older one that lands late changes nothing, and landing
    the same records again leaves the catalog as it is. ``records`` are catalog rows with feed, name_line_no and landing.
    The refreshed catalog is written as a new version; readers see the one before until it is complete.
    """
    versions = spark.createDataFrame([], "version long") if not snapshots.exists(spark, f"{store}/versions") else \
        spark.read.schema("version long").parquet(f"{store}/versions")
    current = versions.agg(F.max("version")).first()[0]
    landed = tle.elements(records).select(*REFRESHED, "epoch_us", "landing", "name_line_no")
    if current is not None:
        landed = landed.unionByName(spark.read.schema(landed.schema).parquet(f"{store}/catalog-{current}"))
    # A write that was broken off leaves a folder that no version names, hence a new number by time.
    version = max(time.time_ns(), (current or 0) + 1)
    tle.newest_records(landed, "satnum").write.parquet(f"{store}/catalog-{version}")
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return spark.read.schema(landed.schema).parquet(f"{store}/catalog-{version}").select(*REFRESHED)


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of the first landing, stored and then refreshed with the second one."""
    store, hints = fresh_dir(spark, "catalog-store"), read_table(spark, root, "feed_hints")
    refresh_catalog(spark, store, records_of(read_table(spark, root, "tle_lines"), hints).withColumn("landing", F.lit(0)))
    return refresh_catalog(spark, store, records_of(read_table(spark, root, "late_lines"), hints).withColumn("landing", F.lit(1)))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain window functions over each whole feed, independent of the bucketed neighbour lookup.

_WS_CLASS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# Listed feeds as stripped, non-blank lines.
FEED_SCAN_SQL = r"""
SELECT l.feed, h.hint, l.line_no, t.text
FROM tle_lines l
JOIN feed_hints h ON h.feed = l.feed,
LATERAL (SELECT regexp_replace(l.text, '^""" + _WS_CLASS + r"""+|""" + _WS_CLASS + r"""+$', '', 'g') AS text) t
WHERE length(t.text) > 0
"""

_NEIGHBOURS = r"""
scan AS (""" + FEED_SCAN_SQL + r"""),
nb AS (
  SELECT *,
    lag(text, 1) OVER w AS p1, lag(text, 2) OVER w AS p2, lag(line_no, 1) OVER w AS p1_no,
    lead(text, 1) OVER w AS n1, lead(text, 2) OVER w AS n2
  FROM scan WINDOW w AS (PARTITION BY feed ORDER BY line_no)),
rec AS (
  SELECT feed, hint, p1_no AS name_line_no, p1 AS name, text AS line1, n1 AS line2
  FROM nb
  WHERE starts_with(text, '1 ') AND coalesce(starts_with(n1, '2 '), false)
    AND p1 IS NOT NULL AND NOT starts_with(p1, '1 ') AND NOT starts_with(p1, '2 '))
"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _decodable_sql(l1: str, l2: str) -> str:
    def f(line, a, b):
        return f"trim(substring({line}, {a}, {b - a + 1}))"
    checks = [
        (f(l1, 3, 7), r"'^([0-9]{5}|[A-HJ-NP-Z][0-9]{4})$'"),
        (f(l1, 19, 20), r"'^[0-9]{2}$'"),
        (f(l1, 21, 32), _DECIMAL),
        (f(l1, 54, 61), r"'^[+-]?[0-9]{5}[+-][0-9]$'"),
        (f(l2, 3, 7), r"'^([0-9]{5}|[A-HJ-NP-Z][0-9]{4})$'"),
        (f(l2, 9, 16), _DECIMAL), (f(l2, 18, 25), _DECIMAL),
        (f(l2, 27, 33), r"'^[0-9]+$'"),
        (f(l2, 35, 42), _DECIMAL), (f(l2, 44, 51), _DECIMAL), (f(l2, 53, 63), _DECIMAL),
    ]
    return " AND ".join(f"coalesce(regexp_matches({e}, {p}), false)" for e, p in checks)


_CLASS = r"""CASE
  WHEN contains(upper({n}), 'DEB') THEN 'DEBRIS'
  WHEN contains(upper({n}), 'R/B') OR contains(upper({n}), 'ROCKET') THEN 'ROCKET_BODY'
  WHEN contains(upper({n}), 'SAT') OR contains(upper({n}), 'COM') OR contains(upper({n}), 'NOAA')
    OR contains(upper({n}), 'ISS') OR contains(upper({n}), 'HUBBLE') THEN 'SATELLITE'
  ELSE {fallback} END"""

_SATNUM = r"""(CASE WHEN regexp_matches(substring(trim(substring(line1, 3, 5)), 1, 1), '^[0-9]$')
       THEN CAST(substring(trim(substring(line1, 3, 5)), 1, 1) AS BIGINT)
       ELSE ascii(substring(trim(substring(line1, 3, 5)), 1, 1)) - 55
            - CAST(ascii(substring(trim(substring(line1, 3, 5)), 1, 1)) > 73 AS INTEGER)
            - CAST(ascii(substring(trim(substring(line1, 3, 5)), 1, 1)) > 79 AS INTEGER) END) * 10000
  + CAST(substring(trim(substring(line1, 3, 5)), 2, 4) AS BIGINT)"""

# Feed records of a name line, line 1 and line 2.
TLE_RECORDS_SQL = "WITH " + _NEIGHBOURS + "SELECT * FROM rec"

# The decoded, classified catalog.
CATALOG_BUILD_SQL = ("WITH " + _NEIGHBOURS + "SELECT name, " + _SATNUM + " AS satnum, "
                     + _CLASS.format(n="name", fallback="hint") + " AS object_type, line1, line2 FROM rec WHERE "
                     + _decodable_sql("line1", "line2"))

_EPOCH = r"""(make_timestamp(CASE WHEN CAST(trim(substring(line1, 19, 2)) AS INTEGER) >= 57
                            THEN 1900 ELSE 2000 END + CAST(trim(substring(line1, 19, 2)) AS INTEGER), 1, 1, 0, 0, 0)
  + to_microseconds(CAST(round((CAST(trim(substring(line1, 21, 12)) AS DECIMAL(24, 12)) - 1) * 86400000000) AS BIGINT)))"""

# Epoch and mean elements of each catalog record.
CATALOG_ELEMENTS_SQL = r"""
WITH c AS (""" + CATALOG_BUILD_SQL + r""")
SELECT satnum, name, """ + _EPOCH + r""" AS epoch,
  CAST((CASE WHEN substring(trim(substring(line1, 54, 8)), 1, 1) = '-' THEN '-' ELSE '' END) || '0.'
       || (CASE WHEN substring(trim(substring(line1, 54, 8)), 1, 1) IN ('+', '-')
                THEN substring(trim(substring(line1, 54, 8)), 2, 5)
                ELSE substring(trim(substring(line1, 54, 8)), 1, 5) END)
       || 'e' || right(trim(substring(line1, 54, 8)), 2) AS DOUBLE) AS bstar,
  CAST(trim(substring(line2, 9, 8)) AS DOUBLE) AS inclination_deg,
  CAST(trim(substring(line2, 18, 8)) AS DOUBLE) AS raan_deg,
  CAST('0.' || trim(substring(line2, 27, 7)) AS DOUBLE) AS eccentricity,
  CAST(trim(substring(line2, 35, 8)) AS DOUBLE) AS arg_perigee_deg,
  CAST(trim(substring(line2, 44, 8)) AS DOUBLE) AS mean_anomaly_deg,
  CAST(trim(substring(line2, 53, 11)) AS DOUBLE) AS mean_motion_rev_day,
  1440.0 / CAST(trim(substring(line2, 53, 11)) AS DOUBLE) AS period_min
FROM c
"""

# Catalog records of both landings with their epochs.
LANDED_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT *, {_EPOCH} AS epoch, {landing} AS landing FROM ("
    + CATALOG_BUILD_SQL.replace("SELECT name, ", "SELECT feed, name_line_no, name, ").replace("FROM tle_lines", f"FROM {table}") + ")"
    for landing, table in enumerate(("tle_lines", "late_lines")))

# The newest element set of each object over both landings.
CATALOG_REFRESH_SQL = "SELECT satnum, name, object_type, epoch, line1, line2 FROM (" + LANDED_RECORDS_SQL + r""")
QUALIFY row_number() OVER (PARTITION BY satnum ORDER BY epoch DESC, landing DESC, name_line_no DESC) = 1
"""

# Element-set age in days at the grid start.
ELEMENT_AGE_SQL = r"""
WITH c AS (""" + CATALOG_BUILD_SQL + r""")
SELECT satnum, name, """ + _EPOCH + r""" AS epoch,
  (epoch_us(TIMESTAMP '2026-03-02 06:17:41.512093') - epoch_us(""" + _EPOCH + r""")) / 86400000000.0 AS age_days
FROM c
"""

# Class by name and stored type per distinct (name, hint).
OBJECT_TYPES_SQL = ("WITH " + _NEIGHBOURS + "SELECT DISTINCT name, hint, "
                    + _CLASS.format(n="name", fallback="'UNKNOWN'") + " AS name_class, "
                    + _CLASS.format(n="name", fallback="hint") + " AS object_type FROM rec")

_ROLES = _NEIGHBOURS + r""",
roles AS (
  SELECT feed, hint, line_no, text,
    (NOT starts_with(text, '1 ') AND NOT starts_with(text, '2 ')
       AND coalesce(starts_with(n1, '1 '), false) AND coalesce(starts_with(n2, '2 '), false)) AS is_name,
    (starts_with(text, '1 ') AND coalesce(starts_with(n1, '2 '), false)) AS is_anchor,
    (starts_with(text, '2 ') AND coalesce(starts_with(p1, '1 '), false)) AS is_line2,
    (p1 IS NOT NULL AND NOT starts_with(p1, '1 ') AND NOT starts_with(p1, '2 ')) AS anchor_named,
    (p2 IS NOT NULL AND NOT starts_with(p2, '1 ') AND NOT starts_with(p2, '2 ')) AS line2_named,
    (starts_with(text, '1 ') AND NOT coalesce(starts_with(n1, '2 '), false)) AS no_line2,
    (NOT starts_with(text, '1 ') AND NOT starts_with(text, '2 ')
       AND coalesce(starts_with(n1, '1 '), false) AND NOT coalesce(starts_with(n2, '2 '), false)) AS before_no_line2,
    p1, n1, n2
  FROM nb),
rr AS (
  SELECT *, CASE WHEN is_name THEN n1 WHEN is_anchor THEN text WHEN is_line2 THEN p1 END AS l1,
            CASE WHEN is_name THEN n2 WHEN is_anchor THEN n1 WHEN is_line2 THEN text END AS l2,
            (is_name OR (is_anchor AND anchor_named) OR (is_line2 AND line2_named)) AS in_named
  FROM roles),
judged AS (
  SELECT *, in_named AND """ + _decodable_sql("l1", "l2") + r""" AS kept FROM rr),
reasons AS (
  SELECT *, CASE WHEN kept THEN NULL WHEN in_named THEN 'undecodable'
                 WHEN is_anchor OR is_line2 THEN 'nameless'
                 WHEN no_line2 OR before_no_line2 THEN 'no_line2' ELSE 'junk' END AS reason
  FROM judged)
"""

# Quarantined feed lines with reasons.
REJECTED_LINES_SQL = "WITH " + _ROLES + "SELECT feed, line_no, text, reason FROM reasons WHERE reason IS NOT NULL"

# Per listed feed counts.
INGEST_AUDIT_SQL = "WITH " + _ROLES + r"""
SELECT h.feed, h.hint, coalesce(count(r.line_no), 0) AS lines_read,
       coalesce(count(*) FILTER (WHERE r.is_anchor AND r.anchor_named AND r.kept), 0) AS records_kept,
       coalesce(count(*) FILTER (WHERE r.is_anchor AND r.anchor_named AND NOT r.kept), 0) AS records_undecodable,
       coalesce(count(*) FILTER (WHERE r.reason IS NOT NULL), 0) AS lines_rejected
FROM feed_hints h LEFT JOIN reasons r ON r.feed = h.feed
GROUP BY h.feed, h.hint
"""

# Catalog numbers with more than one kept record.
CATALOG_DUPLICATES_SQL = r"""
WITH c AS (""" + CATALOG_BUILD_SQL + r""")
SELECT satnum, count(*) AS records, list_sort(list(DISTINCT name)) AS names,
       list_sort(list(DISTINCT object_type)) AS object_types
FROM c GROUP BY satnum HAVING count(*) >= 2
"""
