"""Proximity self-join of an ephemeris: every pair of objects closer than a threshold at one instant.

A plain self-join on the instant compares every pair of objects at that instant, which is
quadratic in the catalog size. Instead each row is given a cubic grid cell of edge ``cell_km``
(twenty times the threshold by default) and the join is an equi-join on (instant, cell):

* the *home* side keeps each row in its own cell, ``floor(coordinate / cell_km)`` per axis;
* the *reach* side copies each row into every cell its box of half-width ``max_km`` touches
  (one or two cells per axis, about 1.33 copies per row on average at the default size).

Two objects closer than ``max_km`` differ by less than ``max_km`` on every axis, so the reach
copy of one lands in the home cell of the other and no pair is missed; a home row has exactly
one cell, so no pair is found twice through copies.

Pairs of two debris objects are never wanted, so only non-debris rows are copied to the reach
side. A crowded debris cloud then meets only the few non-debris objects near it instead of
itself, and the reach side does not grow with the cloud. A non-debris pair is met from both
sides and kept once by the id order; a debris row meets a non-debris row from its home side
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.functions.geometry import separation

MAX_DISTANCE_KM = 5.0
MIN_RELATIVE_SPEED_KM_S = 0.1


def _is_debris(object_type):
    # Case-sensitive, as the stored types are; ROCKET_BODY is not debris.
    return F.coalesce(object_type.contains("DEB"), F.lit(False))


def candidate_pairs(valid: DataFrame, max_km: float = MAX_DISTANCE_KM,
                    cell_km: float | None = None, new: Column | None = None) -> DataFrame:
    """Pairs at one instant with ``sat1 < sat2``, not both debris, strictly closer than ``max_km``.

    With ``new``, a condition on the rows, only pairs of which at least one row meets it.

    Input: validated ephemeris rows (``timestamp`` a timestamp). Output columns: sat1, sat2,
    timestamp, sat1_object_type, sat2_object_type, distance_km and both velocity vectors
    (``v1x`` ... ``v2z``). Repeated input rows give repeated output rows.
    """
    if max_km <= 0:
        raise ValueError("max_km must be positive")
    cell = float(cell_km) if cell_km else 20.0 * max_km
    if cell < 2 * max_km:
        raise ValueError("cell_km must be at least twice max_km")
    base = valid.select(
        "satnum", "object_type", "timestamp", "x_km", "y_km", "z_km",
        "vx_km_s", "vy_km_s", "vz_km_s", _is_debris(F.col("object_type")).alias("deb"),
        (F.lit(True) if new is None else new).alias("new"))

    def home_cell(c):
        return F.floor(F.col(c) / F.lit(cell))

    def reach_cells(c):
        lo = F.floor((F.col(c) - F.lit(max_km)) / F.lit(cell))
        hi = F.floor((F.col(c) + F.lit(max_km)) / F.lit(cell))
        return F.explode(F.sequence(lo, hi))

    home = base.select("*", home_cell("x_km").alias("cx"), home_cell("y_km").alias("cy"),
                       home_cell("z_km").alias("cz"))
    reach = (base.filter(~F.col("deb"))
             .select("*", reach_cells("x_km").alias("cx"))
             .select("*", reach_cells("y_km").alias("cy"))
             .select("*", reach_cells("z_km").alias("cz")))

    h = home.alias("h")
    r = reach.alias("r")
    hc, rc = (lambda n: F.col(f"h.{n}")), (lambda n: F.col(f"r.{n}"))
    cond = ((hc("timestamp") == rc("timestamp")) & (hc("cx") == rc("cx"))
            & (hc("cy") == rc("cy")) & (hc("cz") == rc("cz"))
            & ((hc("deb") & (hc("satnum") != rc("satnum")))
               | (~hc("deb") & (hc("satnum") < rc("satnum")))))
    if new is not None:
        cond &= hc("new") | rc("new")
    dist = separation((hc("x_km"), hc("y_km"), hc("z_km")), (rc("x_km"), rc("y_km"), rc("z_km")))
    joined = h.join(r, cond, "inner").select(
        hc("satnum").alias("hs"), rc("satnum").alias("rs"), hc("timestamp").alias("timestamp"),
        hc("object_type").alias("ht"), rc("object_type").alias("rt"), dist.alias("distance_km"),
        hc("vx_km_s").alias("hvx"), hc("vy_km_s").alias("hvy"), hc("vz_km_s").alias("hvz"),
        rc("vx_km_s").alias("rvx"), rc("vy_km_s").alias("rvy"), rc("vz_km_s").alias("rvz"),
    ).filter(F.col("distance_km") < F.lit(max_km))

    home_first = F.col("hs") < F.col("rs")

    def pick(a, b):
        return F.when(home_first, F.col(a)).otherwise(F.col(b))

    return joined.select(
        pick("hs", "rs").alias("sat1"), pick("rs", "hs").alias("sat2"), "timestamp",
        pick("ht", "rt").alias("sat1_object_type"), pick("rt", "ht").alias("sat2_object_type"),
        "distance_km",
        pick("hvx", "rvx").alias("v1x"), pick("hvy", "rvy").alias("v1y"), pick("hvz", "rvz").alias("v1z"),
        pick("rvx", "hvx").alias("v2x"), pick("rvy", "hvy").alias("v2y"), pick("rvz", "hvz").alias("v2z"),
    )


def close_pairs(valid: DataFrame, max_km: float = MAX_DISTANCE_KM,
                cell_km: float | None = None) -> DataFrame:
    """Distinct close pairs: sat1, sat2, timestamp, sat1_object_type, sat2_object_type, distance_km."""
    return candidate_pairs(valid, max_km, cell_km).select(
        "sat1", "sat2", "timestamp", "sat1_object_type", "sat2_object_type", "distance_km",
    ).distinct()


def detections(valid: DataFrame, max_km: float = MAX_DISTANCE_KM,
               min_speed_km_s: float = MIN_RELATIVE_SPEED_KM_S,
               cell_km: float | None = None, new: Column | None = None) -> DataFrame:
    """Distinct close pairs whose relative speed is strictly over ``min_speed_km_s``.

    The speed is computed only for pairs that passed the distance test. A slow sample is removed
    here, before sessions form, so it can never join two encounters into one.
    """
    pairs = candidate_pairs(valid, max_km, cell_km, new)
    speed = separation((F.col("v1x"), F.col("v1y"), F.col("v1z")),
                       (F.col("v2x"), F.col("v2y"), F.col("v2z")))
    return (pairs.withColumn("rel_velocity_km_s", speed)
            .filter(F.col("rel_velocity_km_s") > F.lit(min_speed_km_s))
            .select("sat1", "sat2", "timestamp", "distance_km", "rel_velocity_km_s",
                    "sat1_object_type", "sat2_object_type")
            .distinct())
