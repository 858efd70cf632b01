"""Encounter sessions: a pair's detections split where the time between them exceeds a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 60


def detection_sessions(det: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Add ``gap_minutes`` and ``session`` to each detection.

    Per pair (sat1, sat2), in time order: ``gap_minutes`` is the difference in whole epoch
    seconds between this instant and the pair's previous distinct instant, over 60 (0 for the
    first). ``session`` starts at 1 and grows by one at each instant whose gap is over
    ``gap_minutes``; rows sharing an instant share its gap and session.

    All windows share one partitioning (the pair) and one order (the instant), so the plan has a
    single shuffle and a single sort. A pair holds at most one row per grid instant and type.
    """
    micros = F.unix_micros(F.col("timestamp"))
    pair = Window.partitionBy("sat1", "sat2").orderBy("_us")
    before = pair.rangeBetween(Window.unboundedPreceding, -1)
    upto = pair.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def secs(c):
        return F.floor(c / F.lit(1_000_000))

    with_gap = (det.withColumn("_us", micros)
                .withColumn("_prev", F.max("_us").over(before))
                .withColumn("_prev_row", F.lag("_us").over(pair))
                .withColumn("gap_minutes", F.when(F.col("_prev").isNull(), F.lit(0.0))
                            .otherwise((secs(F.col("_us")) - secs(F.col("_prev"))) / F.lit(60.0))))
    first_of_instant = F.col("_prev_row").isNull() | (F.col("_prev_row") != F.col("_us"))
    flag = (first_of_instant & (F.col("gap_minutes") > F.lit(float(gap_minutes)))).cast("int")
    return (with_gap.withColumn("_new", flag)
            .withColumn("session", (F.lit(1) + F.sum("_new").over(upto)).cast("int"))
            .drop("_us", "_prev", "_prev_row", "_new"))


def encounter_events(sessions: DataFrame) -> DataFrame:
    """One event per pair, session and type pair: time of least distance (earliest on a tie),
    least distance, greatest relative speed (which may come from another sample).

    Distances are those of the grid samples; no closer point between samples is sought.
    """
    keys = ["sat1", "sat2", "session", "sat1_object_type", "sat2_object_type"]
    closest = F.min(F.struct(F.col("distance_km"), F.col("timestamp")))
    return sessions.groupBy(*keys).agg(
        closest.getField("timestamp").alias("closest_approach_time"),
        closest.getField("distance_km").alias("min_distance_km"),
        F.max("rel_velocity_km_s").alias("max_relative_velocity_km_s"),
    )
