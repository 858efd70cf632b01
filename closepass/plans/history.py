"""Queries over the published history, the latest snapshot and the owner registry."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.functions.times import iso_text, parse_run_label, run_label_of
from closepass.operators import enrichment, names, rolling
from closepass.operators import history as H
from closepass.operators import reports as R
from closepass.operators.states import valid_states
from closepass.plans.catalog import catalog_of, landed_records
from closepass.plans.reports import REPORT_VIEW_SQL
from closepass.plans.screening import SCREENING_JOB_SQL, screen
from closepass.schemas import CONJUNCTIONS
from closepass.sources import files, snapshots
from closepass.sources.tables import read_table

PUBLISH_DATE = dt.date(2026, 3, 2)
log = logging.getLogger(__name__)


def _view(spark: SparkSession, root: str) -> DataFrame:
    return R.report_view(read_table(spark, root, "conjunctions"))


def events_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Counts and figures per published run, in date order."""
    return H.events_per_run(_view(spark, root))


def recurring_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs seen in two or more runs."""
    return H.recurring_pairs(_view(spark, root))


def owner_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Events and least distance per owner country."""
    return H.owner_exposure(_view(spark, root))


def owner_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per unordered pair of owner countries."""
    return H.owner_pair_counts(_view(spark, root))


def type_pair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events and figures per combined type."""
    return H.type_pair_summary(_view(spark, root))


def object_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Encounter exposure per object id."""
    return H.object_risk_profile(_view(spark, root))


def encounter_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """How often each encounter was forecast by the daily runs and how its distance changed."""
    return H.encounter_forecasts(_view(spark, root))


def owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids listed more than once and whether their owners disagree."""
    return H.owner_conflicts(read_table(spark, root, "satcat"))


def event_owners(spark: SparkSession, root: str) -> DataFrame:
    """Published events with owner countries refreshed from the registry."""
    events = read_table(spark, root, "conjunctions")
    return enrichment.attach_owners(events, read_table(spark, root, "satcat")).select(*events.columns)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Events of the run named by the newest pointer write."""
    return snapshots.latest_events(read_table(spark, root, "conjunctions"),
                                   read_table(spark, root, "publish_markers"))


def new_pairs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of the latest snapshot that the run before it did not have."""
    events = read_table(spark, root, "conjunctions")
    latest = snapshots.latest_events(events, read_table(spark, root, "publish_markers"))
    label = snapshots.latest_label(read_table(spark, root, "publish_markers"))
    run_date = parse_run_label(F.col("run_label"))
    latest_date = parse_run_label(F.lit(label))
    earlier = events.withColumn("_d", run_date).filter(F.col("_d") < latest_date)
    prev_date = earlier.select(F.max("_d")).scalar()
    previous = earlier.filter(F.col("_d") == prev_date).drop("_d")
    return H.new_pairs(latest, previous)


def write_csv(events: DataFrame, path: str) -> None:
    """Write events as a CSV folder with a header; quotes double inside quoted texts, so commas,
    quotes and line breaks survive, and doubles keep their shortest exact digits."""
    (events.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def events_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot written as a CSV folder and read back."""
    path = fresh_dir(spark, "events-csv")
    write_csv(latest_snapshot(spark, root), path)
    return files.read_csv(spark, path, CONJUNCTIONS)


def publish_screening(events: DataFrame, store: str, run_date: dt.date,
                      written_at: dt.datetime | None = None) -> DataFrame:
    """Publish screening events (typed times) as one run of the store; times are written as
    UTC ISO text with six fraction digits."""
    label = run_label_of(run_date)
    rows = events.withColumn("closest_approach_time", iso_text(F.col("closest_approach_time")))
    return snapshots.publish(rows, store, label, written_at)


def publish_snapshot(spark: SparkSession, root: str, run_date: dt.date = PUBLISH_DATE) -> DataFrame:
    """Lay the published history out as a store, screen the ephemeris, replace the run date's
    snapshot with the result and publish it; returns the whole store."""
    store = fresh_dir(spark, "snapshots")
    snapshots.import_history(read_table(spark, root, "conjunctions"), read_table(spark, root, "publish_markers"),
                             store)
    events = screen(valid_states(read_table(spark, root, "states")), catalog_of(spark, root),
                    read_table(spark, root, "satcat"))
    publish_screening(events, store, run_date)
    return snapshots.store_events(spark, store).select(*CONJUNCTIONS.fieldNames())


def rolling_figures(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7-day and 30-day figures for every run date, from stored summaries."""
    summaries = rolling.summarise(_view(spark, root))
    return rolling.rolling_figures(rolling.store_summaries(summaries, fresh_dir(spark, "summaries")))


def owners_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Registry owners of all names in published events and landed catalogs. Logs how right the matches are where ids are known."""
    events, satcat = read_table(spark, root, "conjunctions"), read_table(spark, root, "satcat")
    found = events.select("obj1_name").union(events.select("obj2_name")).union(landed_records(spark, root).select("name")).toDF("name")
    path = fresh_dir(spark, "owners-by-name")
    names.match_names(found, satcat).write.parquet(path)
    matches = spark.read.parquet(path)
    log.info("owners by name: %s", names.match_quality(matches, events, satcat).first().asDict())
    return matches


# ---------------------------------------------------------------- reference SQL (DuckDB)

_V = "WITH v AS (" + REPORT_VIEW_SQL + ")\n"
_RUN_DATE = "CAST(strptime(run_label, '%d-%m-%Y') AS DATE)"

# How the forecast of each encounter changed from run to run.
ENCOUNTER_FORECASTS_SQL = _V + r""",
r AS (SELECT least(obj1, obj2) AS id_a, greatest(obj1, obj2) AS id_b, closest_approach_time AS t, min_distance_km AS km,
             CAST(try_strptime(run_label, '%d-%m-%Y') AS DATE) AS run
      FROM v WHERE regexp_full_match(run_label, '\d{2}-\d{2}-\d{4}')),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY id_a, id_b ORDER BY t) > INTERVAL 60 MINUTES AS later FROM r WHERE run IS NOT NULL),
e AS (SELECT *, 1 + count(*) FILTER (WHERE later) OVER (PARTITION BY id_a, id_b ORDER BY t) AS encounter FROM g),
s AS (SELECT id_a, id_b, encounter, count(DISTINCT run) AS runs, min(run) AS first_run, max(run) AS last_run,
             first(km ORDER BY run, km) AS first_km, first(km ORDER BY run DESC, km) AS last_km,
             first(t ORDER BY run DESC, km, t) AS last_time
      FROM e GROUP BY id_a, id_b, encounter)
SELECT id_a, id_b, CAST(encounter AS INTEGER) AS encounter, runs, first_run, last_run, first_km AS first_distance_km,
       last_km AS last_distance_km, last_km - first_km AS change_km, last_time
FROM s
"""

EVENTS_PER_RUN_SQL = _V + f"""
SELECT {_RUN_DATE} AS run_date, count(*) AS events, count(DISTINCT (least(obj1, obj2), greatest(obj1, obj2))) AS pairs,
       min(min_distance_km) AS min_distance_km, avg(max_relative_velocity_km_s) AS mean_speed_km_s,
       count(*) FILTER (WHERE min_distance_km < 1) AS close_events
FROM v GROUP BY 1
"""

RECURRING_PAIRS_SQL = _V + f"""
SELECT least(obj1, obj2) AS id_a, greatest(obj1, obj2) AS id_b, count(DISTINCT run_label) AS runs,
       min({_RUN_DATE}) AS first_run, max({_RUN_DATE}) AS last_run, min(min_distance_km) AS min_distance_km,
       count(DISTINCT closest_approach_time) AS distinct_times
FROM v GROUP BY 1, 2 HAVING count(DISTINCT run_label) >= 2
"""

OWNER_EXPOSURE_SQL = _V + """
SELECT country, count(*) AS events,
       count(*) FILTER (WHERE obj1_country = country AND obj2_country = country) AS own_pairs,
       min(min_distance_km) AS min_distance_km
FROM (SELECT *, unnest(list_distinct([obj1_country, obj2_country])) AS country FROM v)
WHERE country <> '' GROUP BY country
"""

OWNER_PAIR_COUNTS_SQL = _V + """
SELECT least(obj1_country, obj2_country) AS country_a, greatest(obj1_country, obj2_country) AS country_b,
       count(*) AS events, min(min_distance_km) AS min_distance_km
FROM v GROUP BY 1, 2
"""

TYPE_PAIR_SUMMARY_SQL = _V + """
SELECT combined_type, count(*) AS events, min(min_distance_km) AS min_distance_km,
       avg(min_distance_km) AS mean_distance_km, max(max_relative_velocity_km_s) AS max_speed_km_s
FROM v GROUP BY combined_type
"""

OBJECT_RISK_PROFILE_SQL = _V + """
, s AS (
  SELECT obj1 AS satnum, obj1_name AS name, obj2 AS partner, true AS counts, run_label, min_distance_km,
         max_relative_velocity_km_s FROM v
  UNION ALL
  SELECT obj2, obj2_name, obj1, obj1 <> obj2, run_label, min_distance_km, max_relative_velocity_km_s FROM v)
SELECT satnum, min(name) AS name, count(*) FILTER (WHERE counts) AS events,
       count(DISTINCT CASE WHEN partner <> satnum THEN partner END) AS partners, count(DISTINCT run_label) AS runs,
       min(min_distance_km) AS min_distance_km, max(max_relative_velocity_km_s) AS max_speed_km_s
FROM s GROUP BY satnum
"""

_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"

OWNER_CONFLICTS_SQL = f"""
SELECT norad_cat_id, count(*) AS listings,
       coalesce(list_sort(list(DISTINCT upper(regexp_replace(owner, '^{_WS}+|{_WS}+$', '', 'g')))
                          FILTER (WHERE owner IS NOT NULL)), []) AS owners,
       len(coalesce(list(DISTINCT owner_u) FILTER (WHERE owner_u IS NOT NULL), [])) >= 2 AS conflicting
FROM (SELECT *, upper(regexp_replace(owner, '^{_WS}+|{_WS}+$', '', 'g')) AS owner_u FROM satcat)
GROUP BY norad_cat_id HAVING count(*) >= 2
"""

_LATEST_LABEL = """(SELECT regexp_extract(trim(arg_max(marker, written_at), ' \t\n\r'), '([0-9]{2}-[0-9]{2}-[0-9]{4})$', 1)
                   FROM publish_markers)"""

LATEST_SNAPSHOT_SQL = f"SELECT * FROM conjunctions WHERE run_label = {_LATEST_LABEL}"

EVENTS_CSV_EXPORT_SQL = LATEST_SNAPSHOT_SQL

EVENT_OWNERS_SQL = """
SELECT c.run_label, c.obj1, c.obj1_name, c.obj1_type, c.obj2, c.obj2_name, c.obj2_type, c.closest_approach_time,
       c.min_distance_km, c.max_relative_velocity_km_s, c.severity_rank, o1.owner AS obj1_country,
       o2.owner AS obj2_country
FROM conjunctions c
LEFT JOIN satcat o1 ON o1.norad_cat_id = c.obj1
LEFT JOIN satcat o2 ON o2.norad_cat_id = c.obj2
"""

NEW_PAIRS_LATEST_SQL = f"""
WITH l AS (SELECT * FROM conjunctions WHERE run_label = {_LATEST_LABEL}),
p AS (SELECT max(CAST(strptime(run_label, '%d-%m-%Y') AS DATE)) AS d FROM conjunctions
      WHERE CAST(strptime(run_label, '%d-%m-%Y') AS DATE) < CAST(strptime({_LATEST_LABEL}, '%d-%m-%Y') AS DATE)),
prev AS (SELECT DISTINCT least(obj1, obj2) AS id_a, greatest(obj1, obj2) AS id_b FROM conjunctions
         WHERE CAST(strptime(run_label, '%d-%m-%Y') AS DATE) = (SELECT d FROM p))
SELECT q.id_a, q.id_b, count(*) AS events,
       min(CASE WHEN NOT isnan(min_distance_km) THEN min_distance_km END) AS min_distance_km
FROM (SELECT *, least(obj1, obj2) AS id_a, greatest(obj1, obj2) AS id_b FROM l) q
ANTI JOIN prev ON prev.id_a = q.id_a AND prev.id_b = q.id_b
GROUP BY 1, 2
"""

# The store after publishing 02-03-2026: other runs unchanged plus the fresh screening result.
PUBLISH_SNAPSHOT_SQL = """
SELECT * FROM conjunctions WHERE run_label <> '02-03-2026'
UNION ALL
SELECT '02-03-2026' AS run_label, obj1, obj1_name, obj1_type, obj2, obj2_name, obj2_type,
       strftime(closest_approach_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS closest_approach_time,
       min_distance_km, max_relative_velocity_km_s, severity_rank, obj1_country, obj2_country
FROM (""" + SCREENING_JOB_SQL + """)
"""
