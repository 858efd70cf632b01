"""Screening: ephemeris to ranked, named and owned encounter events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.functions.times import utc_date
from closepass.operators import enrichment, passes, proximity, ranking, sessions, states
from closepass.operators.reports import combined_type
from closepass.plans.catalog import CATALOG_BUILD_SQL, catalog_of
from closepass.plans.ephemeris import VALID_STATES_SQL
from closepass.schemas import EVENT_COLUMNS
from closepass.sources.tables import read_table

CLOSEST_ORDER = ["min_distance_km", "obj1", "obj2", "closest_approach_time", "obj1_name", "obj2_name",
                 "obj1_type", "obj2_type"]


@dataclass
class Thresholds:
    """Screening parameters: distance (strict upper bound), relative speed (strict lower bound),
    session gap in minutes (a gap over it starts a new session) and grid cell edge."""
    max_km: float = proximity.MAX_DISTANCE_KM
    min_speed_km_s: float = proximity.MIN_RELATIVE_SPEED_KM_S
    gap_minutes: float = sessions.SESSION_GAP_MINUTES
    cell_km: float | None = None


def detect(valid: DataFrame, th: Thresholds | None = None) -> DataFrame:
    th = th or Thresholds()
    return proximity.detections(valid, th.max_km, th.min_speed_km_s, th.cell_km)


def events_of(valid: DataFrame, th: Thresholds | None = None) -> DataFrame:
    th = th or Thresholds()
    return sessions.encounter_events(sessions.detection_sessions(detect(valid, th), th.gap_minutes))


def rank_events(named: DataFrame) -> DataFrame:
    """Dense rank of least distance over all named events, 1 the closest."""
    return ranking.dense_rank_by(named, "min_distance_km", "severity_rank")


def screen(valid: DataFrame, catalog: DataFrame, satcat: DataFrame, th: Thresholds | None = None) -> DataFrame:
    """Detections, sessions, events, names, rank and owners, in stored column order."""
    named = enrichment.attach_names(events_of(valid, th), catalog)
    ranked = rank_events(named)
    return enrichment.attach_owners(ranked, satcat).select(*EVENT_COLUMNS)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return states.valid_states(read_table(spark, root, "states"))


def close_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs under 5 km at one instant, not both debris."""
    return proximity.close_pairs(_valid(spark, root))


def detections(spark: SparkSession, root: str) -> DataFrame:
    """Close pairs faster than 0.1 km/s relative to each other."""
    return detect(_valid(spark, root))


def detection_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Detections numbered into per-pair sessions."""
    return sessions.detection_sessions(detect(_valid(spark, root)))


def encounter_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per pair, session and type pair."""
    return events_of(_valid(spark, root))


def event_names(spark: SparkSession, root: str) -> DataFrame:
    """Events with catalog names on both sides."""
    return enrichment.attach_names(events_of(_valid(spark, root)), catalog_of(spark, root))


def severity_rank(spark: SparkSession, root: str) -> DataFrame:
    """Named events with their dense severity rank."""
    return rank_events(event_names(spark, root))


def closest_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` closest named, ranked events, ties broken by ids, time, names and types."""
    # All events at a smaller distance are among the first k, so these have the same ranks as in the whole result.
    first = event_names(spark, root).orderBy(*CLOSEST_ORDER).limit(k)
    return first.withColumn("severity_rank", F.dense_rank().over(Window.orderBy("min_distance_km"))).orderBy(*CLOSEST_ORDER)


def pair_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: sessions, detection instants, least distance, first and last detection."""
    s = sessions.detection_sessions(detect(_valid(spark, root)))
    return s.groupBy("sat1", "sat2").agg(
        F.count_distinct("session").alias("sessions"),
        F.count_distinct("timestamp").alias("detections"),
        F.min("distance_km").alias("min_distance_km"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def screening_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC day of closest approach and combined type."""
    ev = events_of(_valid(spark, root))
    return (ev.withColumn("day", utc_date(F.col("closest_approach_time")))
            .withColumn("combined_type", combined_type(F.col("sat1_object_type"), F.col("sat2_object_type")))
            .groupBy("day", "combined_type").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("sat1", "sat2").alias("pairs"),
                F.min("min_distance_km").alias("min_distance_km"),
                F.avg("max_relative_velocity_km_s").alias("mean_speed_km_s")))


def close_passes(spark: SparkSession, root: str) -> DataFrame:
    """Every close pass of the week at its true moment, between grid instants too."""
    return passes.close_passes(_valid(spark, root))


# ---------------------------------------------------------------- job

@dataclass
class ScreeningRun:
    events: DataFrame
    event_count: int
    closest: list
    path: str


def run_screening_job(valid: DataFrame, catalog: DataFrame, satcat: DataFrame, path: str,
                      th: Thresholds | None = None, top: int = 20) -> ScreeningRun:
    """Screen, replace the events table at ``path``, then report the count and the closest events
    from the stored table (so the screening runs once)."""
    spark = valid.sparkSession
    screen(valid, catalog, satcat, th).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    n = stored.count()
    closest = stored.orderBy(*CLOSEST_ORDER).limit(top).collect()
    return ScreeningRun(stored, n, closest, path)


def screening_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the screening job into a fresh folder and return the stored events."""
    run = run_screening_job(_valid(spark, root), catalog_of(spark, root), read_table(spark, root, "satcat"),
                            fresh_dir(spark, "events"))
    return run.events


# ---------------------------------------------------------------- reference SQL (DuckDB)
# All-pairs forms: every pair at an instant is compared, independent of the grid join.

# Distinct pairs under 5 km at one instant, not both debris.
CLOSE_PAIRS_SQL = r"""
WITH v AS (""" + VALID_STATES_SQL + r""")
SELECT DISTINCT a.satnum AS sat1, b.satnum AS sat2, a."timestamp" AS "timestamp",
       a.object_type AS sat1_object_type, b.object_type AS sat2_object_type,
       sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
            + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km
FROM v a JOIN v b ON a."timestamp" = b."timestamp" AND a.satnum < b.satnum
WHERE NOT (contains(a.object_type, 'DEB') AND contains(b.object_type, 'DEB'))
  AND sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
           + (a.z_km - b.z_km) * (a.z_km - b.z_km)) < 5
"""

# Close pairs faster than 0.1 km/s.
DETECTIONS_SQL = r"""
WITH v AS (""" + VALID_STATES_SQL + r"""),
p AS (
  SELECT a.satnum AS sat1, b.satnum AS sat2, a."timestamp" AS "timestamp",
         sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
              + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km,
         sqrt((a.vx_km_s - b.vx_km_s) * (a.vx_km_s - b.vx_km_s) + (a.vy_km_s - b.vy_km_s) * (a.vy_km_s - b.vy_km_s)
              + (a.vz_km_s - b.vz_km_s) * (a.vz_km_s - b.vz_km_s)) AS rel_velocity_km_s,
         a.object_type AS sat1_object_type, b.object_type AS sat2_object_type
  FROM v a JOIN v b ON a."timestamp" = b."timestamp" AND a.satnum < b.satnum
  WHERE NOT (contains(a.object_type, 'DEB') AND contains(b.object_type, 'DEB')))
SELECT DISTINCT * FROM p WHERE distance_km < 5 AND rel_velocity_km_s > 0.1
"""

# Detections with the gap to the pair's previous distinct instant and the session number.
DETECTION_SESSIONS_SQL = r"""
WITH d AS (""" + DETECTIONS_SQL + r"""),
i AS (SELECT DISTINCT sat1, sat2, "timestamp" FROM d),
g AS (SELECT *, lag("timestamp") OVER (PARTITION BY sat1, sat2 ORDER BY "timestamp") AS prev FROM i),
s AS (SELECT sat1, sat2, "timestamp",
             CASE WHEN prev IS NULL THEN 0.0
                  ELSE (floor(epoch("timestamp")) - floor(epoch(prev))) / 60.0 END AS gap_minutes
      FROM g),
n AS (SELECT *, CAST(sum(CASE WHEN gap_minutes > 60 OR prev_null THEN 1 ELSE 0 END)
                     OVER (PARTITION BY sat1, sat2 ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session
      FROM (SELECT *, row_number() OVER (PARTITION BY sat1, sat2 ORDER BY "timestamp") = 1 AS prev_null FROM s))
SELECT d.sat1, d.sat2, d."timestamp", d.distance_km, d.rel_velocity_km_s, d.sat1_object_type,
       d.sat2_object_type, n.gap_minutes, n.session
FROM d JOIN n USING (sat1, sat2, "timestamp")
"""

# One event per pair, session and type pair.
ENCOUNTER_EVENTS_SQL = r"""
WITH s AS (""" + DETECTION_SESSIONS_SQL + r""")
SELECT sat1, sat2, session, sat1_object_type, sat2_object_type,
       first("timestamp" ORDER BY distance_km, "timestamp") AS closest_approach_time,
       min(distance_km) AS min_distance_km, max(rel_velocity_km_s) AS max_relative_velocity_km_s
FROM s GROUP BY sat1, sat2, session, sat1_object_type, sat2_object_type
"""

# Per pair: sessions, detection instants, least distance, first and last detection.
PAIR_EVENT_COUNTS_SQL = r"""
WITH s AS (""" + DETECTION_SESSIONS_SQL + r""")
SELECT sat1, sat2, count(DISTINCT session) AS sessions, count(DISTINCT "timestamp") AS detections,
       min(distance_km) AS min_distance_km, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM s GROUP BY sat1, sat2
"""

# Events per UTC day of closest approach and combined type.
SCREENING_DAILY_SUMMARY_SQL = r"""
WITH e AS (""" + ENCOUNTER_EVENTS_SQL + r""")
SELECT CAST(closest_approach_time AS DATE) AS "day",
       least(sat1_object_type, sat2_object_type) || ' & ' || greatest(sat1_object_type, sat2_object_type) AS combined_type,
       count(*) AS events, count(DISTINCT (sat1, sat2)) AS pairs, min(min_distance_km) AS min_distance_km,
       avg(max_relative_velocity_km_s) AS mean_speed_km_s
FROM e GROUP BY ALL
"""

# Events with catalog names on both sides.
EVENT_NAMES_SQL = r"""
WITH e AS (""" + ENCOUNTER_EVENTS_SQL + r"""),
c AS (""" + CATALOG_BUILD_SQL + r"""),
n AS (SELECT DISTINCT satnum, name FROM c)
SELECT e.sat1 AS obj1, n1.name AS obj1_name, e.sat1_object_type AS obj1_type,
       e.sat2 AS obj2, n2.name AS obj2_name, e.sat2_object_type AS obj2_type,
       e.closest_approach_time, e.min_distance_km, e.max_relative_velocity_km_s
FROM e JOIN n n1 ON n1.satnum = e.sat1 JOIN n n2 ON n2.satnum = e.sat2
"""

# Named events with the dense rank of least distance over all of them.
SEVERITY_RANK_SQL = r"""
WITH n AS (""" + EVENT_NAMES_SQL + r""")
SELECT *, CAST(dense_rank() OVER (ORDER BY min_distance_km) AS INTEGER) AS severity_rank FROM n
"""

# The 20 closest ranked events.
CLOSEST_EVENTS_SQL = SEVERITY_RANK_SQL + r"""
ORDER BY min_distance_km, obj1, obj2, closest_approach_time, obj1_name, obj2_name, obj1_type, obj2_type LIMIT 20
"""

# Ranked events with owners from the registry.
SCREENING_JOB_SQL = r"""
WITH r AS (""" + SEVERITY_RANK_SQL + r""")
SELECT r.obj1, r.obj1_name, r.obj1_type, r.obj2, r.obj2_name, r.obj2_type, r.closest_approach_time,
       r.min_distance_km, r.max_relative_velocity_km_s, r.severity_rank,
       o1.owner AS obj1_country, o2.owner AS obj2_country
FROM r LEFT JOIN satcat o1 ON o1.norad_cat_id = r.obj1 LEFT JOIN satcat o2 ON o2.norad_cat_id = r.obj2
"""
