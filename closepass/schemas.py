"""Declared schemas of the stored tables; nothing is inferred."""

from pyspark.sql import types as T

TLE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("text", T.StringType()),
])

FEED_HINTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("hint", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("satnum", T.LongType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("line1", T.StringType()),
    T.StructField("line2", T.StringType()),
])

_STATE_VALUES = [
    T.StructField("x_km", T.DoubleType()),
    T.StructField("y_km", T.DoubleType()),
    T.StructField("z_km", T.DoubleType()),
    T.StructField("vx_km_s", T.DoubleType()),
    T.StructField("vy_km_s", T.DoubleType()),
    T.StructField("vz_km_s", T.DoubleType()),
]

STATES = T.StructType([
    T.StructField("satnum", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    *_STATE_VALUES,
])

EPHEMERIS = T.StructType([
    T.StructField("satnum", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    *_STATE_VALUES,
])

SATCAT = T.StructType([
    T.StructField("norad_cat_id", T.LongType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("object_type", T.StringType()),
    T.StructField("ops_status_code", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("launch_date", T.StringType()),
    T.StructField("decay_date", T.StringType()),
])

CONJUNCTIONS = T.StructType([
    T.StructField("run_label", T.StringType()),
    T.StructField("obj1", T.LongType()),
    T.StructField("obj1_name", T.StringType()),
    T.StructField("obj1_type", T.StringType()),
    T.StructField("obj2", T.LongType()),
    T.StructField("obj2_name", T.StringType()),
    T.StructField("obj2_type", T.StringType()),
    T.StructField("closest_approach_time", T.StringType()),
    T.StructField("min_distance_km", T.DoubleType()),
    T.StructField("max_relative_velocity_km_s", T.DoubleType()),
    T.StructField("severity_rank", T.IntegerType()),
    T.StructField("obj1_country", T.StringType()),
    T.StructField("obj2_country", T.StringType()),
])

PUBLISH_MARKERS = T.StructType([
    T.StructField("written_at", T.TimestampType()),
    T.StructField("marker", T.StringType()),
])

TABLES = {
    "tle_lines": TLE_LINES,
    "late_lines": TLE_LINES,
    "feed_hints": FEED_HINTS,
    "states": STATES,
    "satcat": SATCAT,
    "conjunctions": CONJUNCTIONS,
    "publish_markers": PUBLISH_MARKERS,
}

# Columns of a stored encounter event, in stored order.
EVENT_COLUMNS = [
    "obj1", "obj1_name", "obj1_type", "obj2", "obj2_name", "obj2_type",
    "closest_approach_time", "min_distance_km", "max_relative_velocity_km_s",
    "severity_rank", "obj1_country", "obj2_country",
]
