"""Coverage and volume statistics of an ephemeris against its time grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.functions.times import MICROS_PER_MINUTE, epoch_micros
from closepass.operators.states import with_reason

DEFAULT_GRID_START = dt.datetime(2026, 3, 2, 6, 17, 41, 512093, tzinfo=dt.timezone.utc)
DEFAULT_DAYS = 7
DEFAULT_STEP_MINUTES = 10


def grid_size(days: float = DEFAULT_DAYS, step_minutes: float = DEFAULT_STEP_MINUTES) -> int:
    """Instants from start to start + days, both ends included (1,009 for 7 days at 10 minutes)."""
    if step_minutes <= 0:
        raise ValueError("step_minutes must be positive")
    return int((days * 1440) // step_minutes) + 1


def grid_index(ts, start: dt.datetime = DEFAULT_GRID_START, step_minutes: float = DEFAULT_STEP_MINUTES,
               size: int | None = None):
    """Grid position k of an instant, or null when it is not a grid instant."""
    size = size or grid_size(step_minutes=step_minutes)
    step = int(round(step_minutes * MICROS_PER_MINUTE))
    off = F.unix_micros(ts) - F.lit(epoch_micros(start))
    k = F.floor(off / F.lit(step))
    return F.when((off % F.lit(step) == 0) & (k >= 0) & (k < size), k)


def ephemeris_coverage(valid: DataFrame, start: dt.datetime = DEFAULT_GRID_START,
                       days: float = DEFAULT_DAYS, step_minutes: float = DEFAULT_STEP_MINUTES) -> DataFrame:
    """Per object: grid instants present (``samples``), ``missing``, first and last instant and
    ``gaps``, the maximal runs of absent grid instants strictly between them. Instants off the grid
    count for the first and last instant only, so an object with no others has 0 samples."""
    size = grid_size(days, step_minutes)
    step, origin = int(round(step_minutes * MICROS_PER_MINUTE)), epoch_micros(start)
    k = grid_index(F.col("timestamp"), start, step_minutes, size)
    present = valid.select("satnum", "timestamp", k.alias("k")).distinct()
    w = Window.partitionBy("satnum").orderBy(F.col("k").asc_nulls_first())
    steps = present.withColumn("_jump", F.col("k") - F.lag("k").over(w))
    found = steps.groupBy("satnum").agg(
        F.count("k").alias("samples"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("_jump") > 1).alias("_inner"), F.min("k").alias("_low"), F.max("k").alias("_high"))
    first = F.greatest(F.lit(0), F.ceil((F.unix_micros("first_ts") - origin) / step))
    last = F.least(F.lit(size - 1), F.floor((F.unix_micros("last_ts") - origin) / step))
    outer = (F.col("_low") > first).cast("long") + (F.col("_high") < last).cast("long")
    return found.select(
        "satnum", "samples", (F.lit(size) - F.col("samples")).cast("long").alias("missing"), "first_ts", "last_ts",
        (F.col("_inner") + F.coalesce(outer, (first <= last).cast("long"))).alias("gaps"))


def run_stats(states: DataFrame, days: float = DEFAULT_DAYS,
              step_minutes: float = DEFAULT_STEP_MINUTES) -> DataFrame:
    """One row: objects, instants, expected_samples, actual_samples, distinct_samples,
    samples_per_object and invalid_rows, in one scan of the ephemeris.

    Rows are first counted per object and instant, so they are shuffled once; the distinct counts then
    need only the few objects and instants of each task."""
    size = grid_size(days, step_minutes)
    checked = with_reason(states)
    good = F.col("reason").isNull()
    found = checked.groupBy("satnum", F.when(good, F.unix_micros("ts")).alias("us")).agg(F.count(F.lit(1)).alias("rows"))
    valid = F.col("us").isNotNull()
    stats = found.agg(
        F.count_distinct("satnum").alias("objects"),
        F.count_distinct("us").alias("instants"),
        F.coalesce(F.sum(F.when(valid, F.col("rows"))), F.lit(0)).alias("actual_samples"),
        F.count_if(valid).alias("distinct_samples"),
        F.coalesce(F.sum(F.when(~valid, F.col("rows"))), F.lit(0)).alias("invalid_rows"))
    return stats.select(
        "objects", "instants", (F.col("objects") * F.lit(size)).alias("expected_samples"),
        "actual_samples", "distinct_samples",
        F.try_divide(F.col("actual_samples").cast("double"), F.col("objects")).alias("samples_per_object"),
        "invalid_rows")


def state_instants(states: DataFrame) -> DataFrame:
    """Per parsed instant of valid rows: rows, distinct objects, distinct texts of the instant."""
    checked = with_reason(states).filter(F.col("reason").isNull())
    return checked.groupBy(F.col("ts").alias("ts")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("satnum").alias("objects"),
        F.count_distinct("timestamp").alias("text_forms"))
