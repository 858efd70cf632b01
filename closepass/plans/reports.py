"""Dashboard queries over the published events: view, facets, bounds, filters, table, figures."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closepass.config import fresh_dir
from closepass.operators import reports as R
from closepass.schemas import CONJUNCTIONS
from closepass.sources.files import read_csv
from closepass.sources.snapshots import latest_events
from closepass.sources.tables import read_table

DEFAULT_NOW = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
DISTANCE_BIN_KM = 0.5
SPEED_BIN_KM_S = 1.0


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Events to report on, from a Parquet file or folder or from a CSV file whose name ends in .csv.

    CSV columns are taken by name, stored names and dashboard labels alike. A folder without Parquet raises an error.
    """
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, CONJUNCTIONS, {label: name for name, label in R.DISPLAY_LABELS.items()})
    return spark.read.parquet(path)


def _view(spark: SparkSession, root: str) -> DataFrame:
    return R.report_view(read_table(spark, root, "conjunctions"))


def report_view(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed and scored events of all runs."""
    return _view(spark, root)


def report_facets(spark: SparkSession, root: str) -> DataFrame:
    """Filter choices: distinct types and non-blank countries with their ordinal."""
    return R.facets(_view(spark, root))


def report_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Filter bounds: first and last date, greatest distance, speed and rank."""
    return R.bounds(_view(spark, root))


def filter_types(spark: SparkSession, root: str, types: tuple[str, ...] = ("ROCKET_BODY",)) -> DataFrame:
    """Events with a selected type on either side."""
    return R.filter_types(_view(spark, root), list(types))


def filter_search(spark: SparkSession, root: str, text: str = "  VESTA 7|r/b ") -> DataFrame:
    """Events whose either name matches the text as a case-insensitive pattern."""
    return R.filter_search(_view(spark, root), text)


def filter_dates(spark: SparkSession, root: str, start: dt.date = dt.date(2026, 2, 10),
                 end: dt.date = dt.date(2026, 2, 16)) -> DataFrame:
    """Events on UTC dates from start to end inclusive."""
    return R.filter_dates(_view(spark, root), start, end)


def filter_caps(spark: SparkSession, root: str, max_km: float = 2.5, max_km_s: float = 10.0,
                max_rank: int = 30) -> DataFrame:
    """Events within inclusive caps on distance, speed and rank."""
    return R.filter_caps(_view(spark, root), max_km, max_km_s, max_rank)


def filter_countries(spark: SparkSession, root: str, countries: tuple[str, ...] = ("ALV", "CYR")) -> DataFrame:
    """Events with a selected owner country on either side."""
    return R.filter_countries(_view(spark, root), list(countries))


def upcoming_24h(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Events from now to now + 24 h inclusive."""
    return R.upcoming(_view(spark, root), now)


def _table(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return R.result_table(_view(spark, root), R.ReportFilters(limit=limit))


def report_table(spark: SparkSession, root: str) -> DataFrame:
    """Default-filtered, ordered result table without the risk score."""
    return _table(spark, root)


def report_top10(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 rows of the default result table."""
    return _table(spark, root, 10)


def _scored_table(view: DataFrame, f: R.ReportFilters | None = None) -> DataFrame:
    """The rows of the result table with their risk score, in no order: figures over them need no sort."""
    rows = R.apply_filters(view, f or R.ReportFilters())
    if f is not None and f.limit is not None:
        rows = rows.orderBy(*R.ORDER, *[c for c in R.VIEW_COLUMNS if c not in R.ORDER]).limit(f.limit)
    return rows


def report_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Distance against speed points of the default result table, with risk score."""
    return R.scatter(_scored_table(_view(spark, root)))


def report_kpis(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Headline figures of the default result table."""
    return R.kpis(_scored_table(_view(spark, root)), now)


def distance_histogram(spark: SparkSession, root: str, width: float = DISTANCE_BIN_KM) -> DataFrame:
    """Least-distance histogram by combined type."""
    return R.histogram(_scored_table(_view(spark, root)), "min_distance_km", width)


def speed_histogram(spark: SparkSession, root: str, width: float = SPEED_BIN_KM_S) -> DataFrame:
    """Greatest-speed histogram by combined type."""
    return R.histogram(_scored_table(_view(spark, root)), "max_relative_velocity_km_s", width)


def object_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per object name over both sides of the default result table."""
    return R.object_counts(_scored_table(_view(spark, root)))


def top_objects(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most involved names."""
    return R.top_objects(R.object_counts(_scored_table(_view(spark, root))), k)


def unique_satellites_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct satellite names across all runs."""
    return R.unique_satellites_approx(_view(spark, root))


# ---------------------------------------------------------------- job

@dataclass
class Report:
    """Everything the dashboard shows for one selection."""
    table: DataFrame
    scatter: DataFrame
    kpis: DataFrame
    distance_histogram: DataFrame
    speed_histogram: DataFrame
    top_objects: DataFrame


def build_report(events: DataFrame, f: R.ReportFilters | None = None, now: dt.datetime = DEFAULT_NOW,
                 distance_bin: float = DISTANCE_BIN_KM, speed_bin: float = SPEED_BIN_KM_S) -> Report:
    """Clean and score ``events``, apply the filters, and derive every side output from exactly
    the rows of the (possibly limited) result table."""
    f = f or R.ReportFilters()
    view = R.report_view(events)
    scored = _scored_table(view, f)
    return Report(
        table=R.result_table(view, f),
        scatter=R.scatter(scored),
        kpis=R.kpis(scored, now),
        distance_histogram=R.histogram(scored, "min_distance_km", distance_bin),
        speed_histogram=R.histogram(scored, "max_relative_velocity_km_s", speed_bin),
        top_objects=R.top_objects(R.object_counts(scored)),
    )


def write_report(rep: Report, path: str) -> None:
    """Store every output of a report below ``path``, one Parquet table each."""
    for name in ("table", "scatter", "kpis", "distance_histogram", "speed_histogram", "top_objects"):
        getattr(rep, name).write.mode("overwrite").parquet(f"{path}/{name}")


def report_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard on the latest snapshot with default filters. All outputs are stored in a fresh
    folder; the ordered result table (with combined type) is returned."""
    latest = latest_events(read_table(spark, root, "conjunctions"), read_table(spark, root, "publish_markers"))
    path = fresh_dir(spark, "report")
    write_report(build_report(latest), path)
    return spark.read.parquet(f"{path}/table").orderBy(*R.ORDER)



# ---------------------------------------------------------------- reference SQL (DuckDB)

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


_TIME = _strip("closest_approach_time")

# Cleaned, typed and scored events of all runs.
REPORT_VIEW_SQL = r"""
WITH c AS (
  SELECT run_label, obj1, obj1_name, upper(""" + _strip("coalesce(obj1_type, 'NONE')") + r""") AS obj1_type,
         obj2, obj2_name, upper(""" + _strip("coalesce(obj2_type, 'NONE')") + r""") AS obj2_type,
         CASE WHEN regexp_full_match(""" + _TIME + r""",
                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN CAST(try_cast(CASE WHEN regexp_matches(""" + _TIME + r""", '(Z|[+-]\d{2}:\d{2})$')
                                      THEN """ + _TIME + r""" ELSE """ + _TIME + r""" || 'Z' END AS TIMESTAMPTZ)
                        AS TIMESTAMP) END AS closest_approach_time,
         min_distance_km, max_relative_velocity_km_s, severity_rank,
         upper(""" + _strip("coalesce(obj1_country, '')") + r""") AS obj1_country,
         upper(""" + _strip("coalesce(obj2_country, '')") + r""") AS obj2_country
  FROM conjunctions),
k AS (
  SELECT *, least(obj1_type, obj2_type) || ' & ' || greatest(obj1_type, obj2_type) AS combined_type
  FROM c
  WHERE closest_approach_time IS NOT NULL AND min_distance_km IS NOT NULL AND NOT isnan(min_distance_km)
    AND max_relative_velocity_km_s IS NOT NULL AND NOT isnan(max_relative_velocity_km_s))
SELECT *, CAST((SELECT max(severity_rank) FROM k) + 1 - severity_rank AS INTEGER) AS risk_score FROM k
"""

_V = "WITH v AS (" + REPORT_VIEW_SQL + ")\n"

REPORT_FACETS_SQL = _V + r"""
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT 'type' AS facet, obj1_type AS value FROM v UNION SELECT 'type', obj2_type FROM v
      UNION SELECT 'country', obj1_country FROM v WHERE obj1_country <> ''
      UNION SELECT 'country', obj2_country FROM v WHERE obj2_country <> '')
"""

REPORT_BOUNDS_SQL = _V + r"""
SELECT CAST(min(closest_approach_time) AS DATE) AS first_date, CAST(max(closest_approach_time) AS DATE) AS last_date,
       max(min_distance_km) AS max_distance_km, max(max_relative_velocity_km_s) AS max_speed_km_s,
       max(severity_rank) AS max_rank
FROM v
"""

FILTER_TYPES_SQL = _V + "SELECT * FROM v WHERE obj1_type IN ('ROCKET_BODY') OR obj2_type IN ('ROCKET_BODY')"

FILTER_SEARCH_SQL = _V + r"""
SELECT * FROM v
WHERE coalesce(regexp_matches(lower(obj1_name), 'vesta 7|r/b'), false)
   OR coalesce(regexp_matches(lower(obj2_name), 'vesta 7|r/b'), false)
"""

FILTER_DATES_SQL = _V + r"""
SELECT * FROM v WHERE CAST(closest_approach_time AS DATE) BETWEEN DATE '2026-02-10' AND DATE '2026-02-16'
"""

FILTER_CAPS_SQL = _V + r"""
SELECT * FROM v WHERE min_distance_km <= 2.5 AND max_relative_velocity_km_s <= 10.0 AND severity_rank <= 30
"""

FILTER_COUNTRIES_SQL = _V + r"""
SELECT * FROM v WHERE obj1_country IN ('ALV', 'CYR') OR obj2_country IN ('ALV', 'CYR')
"""

UPCOMING_24H_SQL = _V + r"""
SELECT * FROM v WHERE closest_approach_time BETWEEN TIMESTAMP '2026-03-02 12:00:00' AND TIMESTAMP '2026-03-03 12:00:00'
"""

_DEFAULT = r"""
SELECT * FROM v
WHERE min_distance_km <= (SELECT max(min_distance_km) FROM v)
  AND max_relative_velocity_km_s <= (SELECT max(max_relative_velocity_km_s) FROM v)
  AND severity_rank <= (SELECT max(severity_rank) FROM v)
  AND (obj1_country <> '' OR obj2_country <> '')
"""

_TABLE_COLS = ("run_label, obj1, obj1_name, obj1_type, obj2, obj2_name, obj2_type, closest_approach_time, "
               "min_distance_km, max_relative_velocity_km_s, severity_rank, obj1_country, obj2_country, combined_type")

REPORT_TABLE_SQL = _V + ", d AS (" + _DEFAULT + ")\nSELECT " + _TABLE_COLS + " FROM d"

REPORT_TOP10_SQL = (_V + ", d AS (" + _DEFAULT + ")\nSELECT " + _TABLE_COLS + " FROM d ORDER BY severity_rank, "
                    "min_distance_km, obj1, obj2, closest_approach_time, run_label, obj1_name, obj1_type, obj2_name, "
                    "obj2_type, max_relative_velocity_km_s, obj1_country, obj2_country, combined_type LIMIT 10")

REPORT_SCATTER_SQL = _V + ", d AS (" + _DEFAULT + r""")
SELECT min_distance_km, max_relative_velocity_km_s, combined_type, risk_score, obj1_name, obj2_name,
       closest_approach_time, severity_rank FROM d"""

_T = _V + ", t AS (" + _DEFAULT + ")\n"

REPORT_KPIS_SQL = _T + r"""
SELECT count(*) AS events, avg(min_distance_km) AS mean_distance_km, avg(max_relative_velocity_km_s) AS mean_speed_km_s,
       min(min_distance_km) AS min_distance_km,
       count(*) FILTER (WHERE closest_approach_time BETWEEN TIMESTAMP '2026-03-02 12:00:00'
                                                      AND TIMESTAMP '2026-03-03 12:00:00') AS upcoming_24h,
       (SELECT count(DISTINCT n) FROM (SELECT obj1_name AS n FROM t WHERE obj1_type = 'SATELLITE'
                                       UNION ALL SELECT obj2_name FROM t WHERE obj2_type = 'SATELLITE')) AS unique_satellites,
       CASE WHEN count(*) = 0 THEN 'N/A' ELSE printf('%.3f km', avg(min_distance_km)) END AS mean_distance_text,
       CASE WHEN count(*) = 0 THEN 'N/A' ELSE printf('%.3f km/s', avg(max_relative_velocity_km_s)) END AS mean_speed_text,
       CASE WHEN count(*) = 0 THEN 'N/A' ELSE printf('%.3f km', min(min_distance_km)) END AS min_distance_text
FROM t
"""

DISTANCE_HISTOGRAM_SQL = _T + r"""
SELECT combined_type, CAST(floor(min_distance_km / 0.5) AS BIGINT) AS bin,
       CAST(floor(min_distance_km / 0.5) AS BIGINT) * 0.5 AS bin_start, count(*) AS n
FROM t GROUP BY ALL
"""

SPEED_HISTOGRAM_SQL = _T + r"""
SELECT combined_type, CAST(floor(max_relative_velocity_km_s / 1.0) AS BIGINT) AS bin,
       CAST(floor(max_relative_velocity_km_s / 1.0) AS BIGINT) * 1.0 AS bin_start, count(*) AS n
FROM t GROUP BY ALL
"""

OBJECT_COUNTS_SQL = _T + r"""
SELECT name, count(*) AS events
FROM (SELECT obj1_name AS name FROM t UNION ALL SELECT obj2_name FROM t) WHERE name IS NOT NULL GROUP BY name
"""

TOP_OBJECTS_SQL = _T + r"""
SELECT name, count(*) AS events
FROM (SELECT obj1_name AS name FROM t UNION ALL SELECT obj2_name FROM t) WHERE name IS NOT NULL GROUP BY name
ORDER BY events DESC, name LIMIT 20
"""
