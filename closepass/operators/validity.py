"""Element sets in time: which one was the newest at an instant, and how long an orbit lasts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.config import shared_dir
from closepass.functions.geometry import norm3
from closepass.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, epoch_micros
from closepass.operators import propagation, tle
from closepass.operators.coverage import DEFAULT_DAYS, DEFAULT_GRID_START, DEFAULT_STEP_MINUTES, grid_size
from closepass.operators.sequence import with_neighbours


def replay(records: DataFrame, start: dt.datetime, days: float = DEFAULT_DAYS, step_minutes: float = DEFAULT_STEP_MINUTES) -> DataFrame:
    """States over a past grid, each from the object's element set that was the newest at that instant.

    ``records`` are catalog rows with ``landing`` and ``name_line_no``; of those equal in satnum and epoch one counts. Every record is
    propagated over the part of the grid from its own epoch to the object's next one, so no instant is joined to records, and an
    object with very many records is spread over tasks. Before its first epoch an object has no rows, and a sample that the model
    drops is not filled in from another record.
    """
    size, step, first = grid_size(days, step_minutes), int(round(step_minutes * MICROS_PER_MINUTE)), epoch_micros(start)
    sets = tle.newest_records(tle.elements(records), "satnum", "epoch_us")
    sets = with_neighbours(sets, "satnum", "epoch_us", ["epoch_us"], reach=1, bucket_width=90 * MICROS_PER_DAY)

    def reached(us):
        """Position of the first grid instant at or after ``us``."""
        return F.ceil((us - F.lit(first)) / F.lit(step)).cast("int")

    since = F.greatest(F.lit(0), reached(F.col("epoch_us")))
    until = F.least(F.lit(size), F.coalesce(reached(F.col("next1_epoch_us")), F.lit(size)))
    valid = sets.select("satnum", "name", "object_type", "line1", "line2", since.alias("since"), until.alias("until")).where("since < until")
    ends = [(F.lit(first) + k.cast("long") * F.lit(step)).alias(name) for name, k in (("from_us", F.col("since")), ("to_us", F.col("until") - 1))]
    shared_dir(records.sparkSession)
    valid = valid.select("satnum", "name", "object_type", "line1", "line2", *ends).checkpoint()
    parts = propagation.samples(valid, F.sequence("from_us", "to_us", F.lit(step)), size, carry=("satnum", "name", "object_type", "from_us", "to_us"),
                                span=(F.col("from_us"), F.col("to_us")))
    return propagation.kept_states(parts, {"satnum": F.col("satnum"), "timestamp": F.timestamp_micros("ts_us"), "name": F.col("name"),
                                           "object_type": F.col("object_type"), "epoch": F.timestamp_micros("epoch_us")})


def falls(catalog: DataFrame, start: dt.datetime = DEFAULT_GRID_START, days: int = 30) -> DataFrame:
    """Objects that fall within some days, by hourly samples: one row per satnum, for a catalog with one record each.

    ``fall_time`` is the first instant whose sample the model or the Earth's surface rules out; later ones don't matter. ``last_radius_km`` is
    the distance from the Earth's centre an hour before, null if the object has fallen at the start.
    """
    hour = 60 * MICROS_PER_MINUTE
    carry = ("satnum", "name", "object_type")
    parts = propagation.samples(catalog, propagation.grid_instants(start, days, 60), grid_size(days, 60), carry)
    radius = F.when(F.col("fate") == "kept", norm3(F.col("x_km"), F.col("y_km"), F.col("z_km")))
    # At most one entry per hour and object.
    course = reduce(DataFrame.unionByName, parts).groupBy(*carry, "epoch_us").agg(
        F.min(F.when(radius.isNull(), F.col("ts_us"))).alias("fall_us"), F.collect_list(F.struct("ts_us", radius.alias("radius"))).alias("course"))
    before = F.filter("course", lambda sample: sample.ts_us == F.col("fall_us") - hour)
    return course.where("fall_us is not null").select(
        *carry, F.timestamp_micros("epoch_us").alias("epoch"), F.timestamp_micros("fall_us").alias("fall_time"), F.get(before.getField("radius"), F.lit(0)).alias("last_radius_km"))
