"""Validation of ephemeris rows before screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.functions.geometry import finite, norm3
from closepass.functions.times import parse_instant

EARTH_RADIUS_KM = 6371.0
STATE_COLUMNS = ["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s"]


def _instant(df: DataFrame):
    """The row's instant: text is parsed strictly, a native timestamp is taken as it is."""
    field = df.schema["timestamp"].dataType.typeName()
    if field == "string":
        return parse_instant(F.col("timestamp"))
    if field == "timestamp_ntz":
        return F.col("timestamp").cast("string").try_cast("timestamp")
    return F.col("timestamp")


def with_reason(df: DataFrame, min_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``ts`` (parsed instant) and ``reason``: the first failing test, or null for a good row.

    Tests, in order: ``bad_time`` (no parseable ISO instant with an offset), ``not_finite`` (a
    NaN, infinite or null component), ``below_surface`` (distance from the Earth's centre under
    ``min_radius_km``; exactly that radius is kept).
    """
    ts = _instant(df)
    all_finite = None
    for c in STATE_COLUMNS:
        ok = finite(F.col(c))
        all_finite = ok if all_finite is None else (all_finite & ok)
    radius = norm3(F.col("x_km"), F.col("y_km"), F.col("z_km"))
    return df.withColumn("ts", ts).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(~all_finite, F.lit("not_finite"))
        .when(radius < F.lit(min_radius_km), F.lit("below_surface")))


def valid_states(states: DataFrame, min_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Rows that can be screened, with ``timestamp`` as a timestamp; repeats stay."""
    checked = with_reason(states, min_radius_km)
    return (checked.filter(F.col("reason").isNull())
            .select("satnum", "name", "object_type", F.col("ts").alias("timestamp"), *STATE_COLUMNS))


def invalid_states(states: DataFrame, min_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Rows that cannot be screened, as given, with the first failing ``reason``."""
    checked = with_reason(states, min_radius_km)
    return checked.filter(F.col("reason").isNotNull()).select(*states.columns, "reason")
