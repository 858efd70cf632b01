"""Names and owners attached to encounter events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMED_EVENT_COLUMNS = [
    "obj1", "obj1_name", "obj1_type", "obj2", "obj2_name", "obj2_type",
    "closest_approach_time", "min_distance_km", "max_relative_velocity_km_s",
]


def attach_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each side of an event to the distinct (satnum, name) pairs of the catalog (inner).

    An id with two names doubles its events; an id missing from the catalog drops out. The join
    runs after events are formed, so it meets a few rows per pair instead of every detection.
    """
    names = catalog.select("satnum", "name").distinct()
    n1 = names.select(F.col("satnum").alias("sat1"), F.col("name").alias("obj1_name"))
    n2 = names.select(F.col("satnum").alias("sat2"), F.col("name").alias("obj2_name"))
    return (events.join(n1, "sat1", "inner").join(n2, "sat2", "inner")
            .select(F.col("sat1").alias("obj1"), "obj1_name", F.col("sat1_object_type").alias("obj1_type"),
                    F.col("sat2").alias("obj2"), "obj2_name", F.col("sat2_object_type").alias("obj2_type"),
                    "closest_approach_time", "min_distance_km", "max_relative_velocity_km_s"))


def owners(satcat: DataFrame) -> DataFrame:
    """(satnum, owner) listings of the registry, owner as stored; repeats stay."""
    return satcat.select(F.col("norad_cat_id").alias("satnum"), F.col("owner"))


def attach_owners(events: DataFrame, satcat: DataFrame) -> DataFrame:
    """Set obj1_country and obj2_country from the registry with two left joins.

    A missing id gives null; an id listed k times gives k rows. The registry is a dimension
    table; adaptive execution broadcasts it once its real size is known to be small.
    """
    own = owners(satcat)
    o1 = own.select(F.col("satnum").alias("_o1"), F.col("owner").alias("obj1_country"))
    o2 = own.select(F.col("satnum").alias("_o2"), F.col("owner").alias("obj2_country"))
    base = events.drop("obj1_country", "obj2_country")
    cols = base.columns
    out = (base.join(o1, base["obj1"] == o1["_o1"], "left")
           .join(o2, base["obj2"] == o2["_o2"], "left"))
    return out.select(*cols, "obj1_country", "obj2_country")
