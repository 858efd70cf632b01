"""Ephemeris queries: validation, quarantine, coverage and volume statistics."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.functions.geometry import norm3
from closepass.functions.times import MICROS_PER_DAY, epoch_micros
from closepass.operators import coverage, propagation, states, tle, validity
from closepass.plans.catalog import catalog_of, landed_records, newest_catalog
from closepass.sources.tables import read_table


def valid_states(spark: SparkSession, root: str) -> DataFrame:
    """Ephemeris rows that can be screened, timestamp typed."""
    return states.valid_states(read_table(spark, root, "states"))


def write_invalid_states(raw: DataFrame, path: str) -> DataFrame:
    """Write the quarantined ephemeris rows with their reasons to ``path`` and read them back."""
    states.invalid_states(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def invalid_states(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of ephemeris rows that cannot be screened, written and read back."""
    return write_invalid_states(read_table(spark, root, "states"), fresh_dir(spark, "invalid-states"))


def ephemeris_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per object: grid instants covered, missing, first and last, gaps."""
    return coverage.ephemeris_coverage(states.valid_states(read_table(spark, root, "states")))


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row statistics of the ephemeris."""
    return coverage.run_stats(read_table(spark, root, "states"))


def state_instants(spark: SparkSession, root: str) -> DataFrame:
    """Rows, objects and text forms per parsed instant."""
    return coverage.state_instants(read_table(spark, root, "states"))


def propagate_near_earth(spark: SparkSession, root: str) -> DataFrame:
    """States of near-Earth catalog records (period under 225 minutes) over the default grid."""
    return propagation.propagate(catalog_of(spark, root), carry=("satnum",), orbits="near")


def propagate_deep_space(spark: SparkSession, root: str) -> DataFrame:
    """States of deep-space catalog records (period of 225 minutes or more) over the default grid."""
    return propagation.propagate(catalog_of(spark, root), carry=("satnum",), orbits="deep")


@dataclass
class EphemerisRun:
    ephemeris: DataFrame
    stats: dict
    path: str


def run_ephemeris_job(catalog: DataFrame, path: str, **grid) -> EphemerisRun:
    """Propagate every catalog row over the grid and replace the ephemeris table at ``path``,
    clustered by object (each file holds a narrow range of objects, sorted by satnum and time). Reports objects,
    instants, expected and actual samples from the stored table."""
    spark = catalog.sparkSession
    states_out = propagation.propagate(catalog, by_object=True, **grid)
    states_out.sortWithinPartitions("satnum", "timestamp").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    size = coverage.grid_size(grid.get("days", coverage.DEFAULT_DAYS),
                              grid.get("step_minutes", coverage.DEFAULT_STEP_MINUTES))
    objects = catalog.select("satnum").distinct().count()
    row = stored.agg(F.count_distinct("timestamp").alias("instants"), F.count(F.lit(1)).alias("actual")).collect()[0]
    stats = {"objects": objects, "instants": row["instants"], "expected_samples": objects * size,
             "actual_samples": row["actual"]}
    return EphemerisRun(stored, stats, path)


def ephemeris_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ephemeris job into a fresh folder and return the stored ephemeris."""
    return run_ephemeris_job(catalog_of(spark, root), fresh_dir(spark, "ephemeris")).ephemeris


def orbit_class() -> Column:
    """``deep_space`` or ``near_earth``, as the propagation splits the records."""
    return F.when(F.col("deep"), F.lit("deep_space")).otherwise(F.lit("near_earth"))


def class_counts(records: DataFrame, feed_hints: DataFrame, start: dt.datetime = coverage.DEFAULT_GRID_START,
                 days: float = coverage.DEFAULT_DAYS, step_minutes: float = coverage.DEFAULT_STEP_MINUTES) -> DataFrame:
    """Per listed feed and orbit class: records propagated over the grid, samples kept, and samples dropped by reason.

    ``records`` are catalog rows with their feed. Feeds and classes without records count 0.
    """
    parts = propagation.samples(records, propagation.grid_instants(start, days, step_minutes),
                                coverage.grid_size(days, step_minutes), carry=("feed",))
    fates = {"samples_kept": "kept", "dropped_model_error": "model_error", "dropped_decayed": "decayed",
             "dropped_not_finite": "not_finite"}
    counted = [part.groupBy("feed", orbit_class().alias("orbit_class")).agg(
        F.count_if(F.col("ts_us") == epoch_micros(start)).alias("records"),
        *[F.count_if(F.col("fate") == fate).alias(name) for name, fate in fates.items()]) for part in parts]
    found = counted[0] if len(counted) == 1 else counted[0].unionByName(counted[1])
    classes = feed_hints.select("feed", F.explode(F.array(F.lit("near_earth"), F.lit("deep_space"))).alias("orbit_class"))
    return classes.join(found, ["feed", "orbit_class"], "left").na.fill(0, ["records", *fates])


def ephemeris_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the propagation of both landings: what was kept and dropped per feed and orbit class."""
    return class_counts(landed_records(spark, root), read_table(spark, root, "feed_hints"))


def drift(records: DataFrame) -> DataFrame:
    """How far each element set is off when the object's next one takes over.

    Of records with the same satnum and epoch one counts (see :func:`closepass.operators.tle.newest_records`). Each is
    propagated to its own epoch and to the next one; the two samples that meet at an instant are compared there.
    ``drift_km`` is null if either is not a usable state.
    """
    sets = tle.newest_records(tle.elements(records), "satnum", "epoch")
    in_order = Window.partitionBy("satnum").orderBy("epoch_us")
    sets = sets.select("satnum", "line1", "line2", F.lead("epoch_us").over(in_order).alias("next_us"))
    instants = F.array_compact(F.array("epoch_us", "next_us"))
    parts = propagation.samples(sets, instants, 2, carry=("satnum", "next_us"))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    older = F.col("ts_us") > F.col("epoch_us")
    place = F.when(F.col("fate") == "kept", F.struct("x_km", "y_km", "z_km"))
    met = both.groupBy("satnum", "ts_us").agg(
        F.max(F.when(older, F.col("epoch_us"))).alias("epoch_us"), F.max(F.when(older, orbit_class())).alias("orbit_class"),
        F.max(F.when(older, place)).alias("a"), F.max(F.when(~older, place)).alias("b"))
    return met.where(F.col("epoch_us").isNotNull()).select(
        "satnum", F.timestamp_micros("epoch_us").alias("epoch"), F.timestamp_micros("ts_us").alias("next_epoch"),
        ((F.col("ts_us") - F.col("epoch_us")) / F.lit(float(MICROS_PER_DAY))).alias("gap_days"), "orbit_class",
        norm3(*[F.col(f"a.{c}") - F.col(f"b.{c}") for c in ("x_km", "y_km", "z_km")]).alias("drift_km"))


def element_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each object's element sets over both landings."""
    return drift(landed_records(spark, root))


def ephemeris_replay(spark: SparkSession, root: str, start: dt.datetime = coverage.DEFAULT_GRID_START - dt.timedelta(days=7)) -> DataFrame:
    """The week before the default grid, each instant from the element set that was the newest then."""
    return validity.replay(landed_records(spark, root), start)


def decay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Catalog objects that fall within 30 days, and when."""
    return validity.falls(newest_catalog(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Ephemeris rows that can be screened, in DuckDB over the stored tables.
VALID_STATES_SQL = r"""
SELECT satnum, name, object_type,
       CAST(try_cast("timestamp" AS TIMESTAMPTZ) AS TIMESTAMP) AS "timestamp",
       x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s
FROM states
WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
  AND try_cast("timestamp" AS TIMESTAMPTZ) IS NOT NULL
  AND isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km)
  AND isfinite(vx_km_s) AND isfinite(vy_km_s) AND isfinite(vz_km_s)
  AND sqrt(x_km * x_km + y_km * y_km + z_km * z_km) >= 6371
"""

# Quarantined ephemeris rows with the first failing reason.
INVALID_STATES_SQL = r"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})'), false)
         OR try_cast("timestamp" AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
    WHEN NOT (isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km)
              AND isfinite(vx_km_s) AND isfinite(vy_km_s) AND isfinite(vz_km_s)) THEN 'not_finite'
    WHEN sqrt(x_km * x_km + y_km * y_km + z_km * z_km) < 6371 THEN 'below_surface'
  END AS reason
  FROM states) s
WHERE reason IS NOT NULL
"""

# Per-object coverage of the default grid (1,009 instants from 2026-03-02T06:17:41.512093Z).
EPHEMERIS_COVERAGE_SQL = r"""
WITH v AS (""" + VALID_STATES_SQL + r"""),
k AS (
  SELECT DISTINCT satnum, "timestamp",
         (epoch_us("timestamp") - epoch_us(TIMESTAMP '2026-03-02 06:17:41.512093')) // 600000000 AS k,
         (epoch_us("timestamp") - epoch_us(TIMESTAMP '2026-03-02 06:17:41.512093')) % 600000000 AS r
  FROM v),
g AS (SELECT satnum, "timestamp", k, k - lag(k) OVER (PARTITION BY satnum ORDER BY k) AS jump
      FROM k WHERE r = 0 AND k BETWEEN 0 AND 1008)
SELECT satnum, count(*) AS samples, 1009 - count(*) AS missing, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, count(*) FILTER (WHERE jump > 1) AS gaps
FROM g GROUP BY satnum
"""

# One-row statistics of the ephemeris.
RUN_STATS_SQL = r"""
WITH v AS (""" + VALID_STATES_SQL + r""")
SELECT (SELECT count(DISTINCT satnum) FROM states) AS objects,
       (SELECT count(DISTINCT "timestamp") FROM v) AS instants,
       (SELECT count(DISTINCT satnum) FROM states) * 1009 AS expected_samples,
       (SELECT count(*) FROM v) AS actual_samples,
       (SELECT count(*) FROM (SELECT DISTINCT satnum, "timestamp" FROM v)) AS distinct_samples,
       (SELECT count(*) FROM v) / (SELECT count(DISTINCT satnum) FROM states) AS samples_per_object,
       (SELECT count(*) FROM states) - (SELECT count(*) FROM v) AS invalid_rows
"""

# Rows, objects and text forms per parsed instant.
STATE_INSTANTS_SQL = r"""
WITH v AS (
  SELECT s.*, CAST(try_cast(s."timestamp" AS TIMESTAMPTZ) AS TIMESTAMP) AS ts FROM states s
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
    AND isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km)
    AND isfinite(vx_km_s) AND isfinite(vy_km_s) AND isfinite(vz_km_s)
    AND sqrt(x_km * x_km + y_km * y_km + z_km * z_km) >= 6371)
SELECT ts, count(*) AS "rows", count(DISTINCT satnum) AS objects, count(DISTINCT "timestamp") AS text_forms
FROM v GROUP BY ts
"""
