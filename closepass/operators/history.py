"""Analyses of the published event history (all daily runs) and of the owner registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.functions.text import strip_ws
from closepass.functions.times import MICROS_PER_MINUTE, parse_run_label


def _pair(df: DataFrame) -> DataFrame:
    return df.withColumn("id_a", F.least("obj1", "obj2")).withColumn("id_b", F.greatest("obj1", "obj2"))


def events_per_run(view: DataFrame) -> DataFrame:
    """Per run date (label read as dd-MM-yyyy): events, distinct unordered pairs, least distance,
    mean speed and events under 1 km."""
    return (_pair(view).withColumn("run_date", parse_run_label(F.col("run_label")))
            .groupBy("run_date").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("id_a", "id_b").alias("pairs"),
                F.min("min_distance_km").alias("min_distance_km"),
                F.avg("max_relative_velocity_km_s").alias("mean_speed_km_s"),
                F.count_if(F.col("min_distance_km") < 1.0).alias("close_events"))
            .orderBy("run_date"))


def recurring_pairs(view: DataFrame) -> DataFrame:
    """Unordered pairs seen in two or more runs: runs, first and last run date, least distance,
    distinct closest-approach times."""
    d = parse_run_label(F.col("run_label"))
    return (_pair(view).groupBy("id_a", "id_b").agg(
        F.count_distinct("run_label").alias("runs"),
        F.min(d).alias("first_run"),
        F.max(d).alias("last_run"),
        F.min("min_distance_km").alias("min_distance_km"),
        F.count_distinct("closest_approach_time").alias("distinct_times"))
        .filter(F.col("runs") >= 2))


def owner_exposure(view: DataFrame) -> DataFrame:
    """Per non-blank country: events involving it (once per row), events with it on both sides,
    and the least distance."""
    exploded = view.select(
        "obj1_country", "obj2_country", "min_distance_km",
        F.explode(F.array_distinct(F.array("obj1_country", "obj2_country"))).alias("country"))
    return (exploded.filter(F.col("country") != "").groupBy("country").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((F.col("obj1_country") == F.col("country"))
                   & (F.col("obj2_country") == F.col("country"))).alias("own_pairs"),
        F.min("min_distance_km").alias("min_distance_km")))


def owner_pair_counts(view: DataFrame) -> DataFrame:
    """Per unordered pair of cleaned countries ('' for unknown, sorting first): events, least distance."""
    return (view.select(F.least("obj1_country", "obj2_country").alias("country_a"),
                        F.greatest("obj1_country", "obj2_country").alias("country_b"), "min_distance_km")
            .groupBy("country_a", "country_b").agg(
                F.count(F.lit(1)).alias("events"), F.min("min_distance_km").alias("min_distance_km")))


def type_pair_summary(view: DataFrame) -> DataFrame:
    """Per combined type: events, least and mean distance, greatest speed."""
    return view.groupBy("combined_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("min_distance_km").alias("min_distance_km"),
        F.avg("min_distance_km").alias("mean_distance_km"),
        F.max("max_relative_velocity_km_s").alias("max_speed_km_s"))


def object_risk_profile(view: DataFrame) -> DataFrame:
    """Per object id: least name seen on its side, events, distinct partners, runs, least distance,
    greatest speed. A row counts for each of its two ids, once when they are equal."""
    sides = view.select(
        "run_label", "min_distance_km", "max_relative_velocity_km_s",
        F.inline(F.array(
            F.struct(F.col("obj1").alias("satnum"), F.col("obj1_name").alias("name"),
                     F.col("obj2").alias("partner"), F.lit(True).alias("counts")),
            F.struct(F.col("obj2").alias("satnum"), F.col("obj2_name").alias("name"),
                     F.col("obj1").alias("partner"), (F.col("obj1") != F.col("obj2")).alias("counts")))))
    return sides.groupBy("satnum").agg(
        F.min("name").alias("name"),
        F.count_if("counts").alias("events"),
        F.count_distinct(F.when(F.col("partner") != F.col("satnum"), F.col("partner"))).alias("partners"),
        F.count_distinct("run_label").alias("runs"),
        F.min("min_distance_km").alias("min_distance_km"),
        F.max("max_relative_velocity_km_s").alias("max_speed_km_s"))


def owner_conflicts(satcat: DataFrame) -> DataFrame:
    """Registry ids listed more than once: listings, distinct cleaned owners, and whether they
    disagree. Case and surrounding spaces never make a conflict."""
    owner = F.upper(strip_ws(F.col("owner")))
    return (satcat.groupBy("norad_cat_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set(owner)).alias("owners"))
        .filter(F.col("listings") >= 2)
        .withColumn("conflicting", F.size("owners") >= 2))


def encounter_forecasts(view: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """How the forecast of each encounter changed from run to run.

    The rows of an unordered pair, all runs together, fall into encounters where more than ``gap_minutes`` lie between
    neighbouring times. Per encounter: distinct run dates, the first and last of them with the least
    distance that each forecast, the change between the two, and the time of the last run's least distance (the earliest
    on a tie). Rows without a run date are left out; repeated rows change nothing.
    """
    rows = (_pair(view).select("id_a", "id_b", F.unix_micros("closest_approach_time").alias("us"),
                               parse_run_label(F.col("run_label")).alias("run"), "min_distance_km")
            .where(F.col("run").isNotNull())
            .groupBy("id_a", "id_b", "us", "run").agg(F.min("min_distance_km").alias("km")))
    in_time = Window.partitionBy("id_a", "id_b").orderBy("us")
    new = F.coalesce(F.col("us") - F.lag("us").over(in_time) > int(gap_minutes * MICROS_PER_MINUTE), F.lit(True))
    numbered = rows.withColumn("new", new.cast("int")).withColumn(
        "encounter", F.sum("new").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    first, last = F.min(F.struct("run", "km")), F.max(F.struct("run", (-F.col("km")).alias("km"), (-F.col("us")).alias("us")))
    found = numbered.groupBy("id_a", "id_b", "encounter").agg(
        F.count_distinct("run").alias("runs"), first.alias("first"), last.alias("last"))
    first_km, last_km = F.col("first.km"), -F.col("last.km")
    return found.select(
        "id_a", "id_b", "encounter", "runs", F.col("first.run").alias("first_run"), F.col("last.run").alias("last_run"),
        first_km.alias("first_distance_km"), last_km.alias("last_distance_km"), (last_km - first_km).alias("change_km"),
        F.timestamp_micros(-F.col("last.us")).alias("last_time"))


def new_pairs(latest_rows: DataFrame, previous_rows: DataFrame) -> DataFrame:
    """Unordered pairs of ``latest_rows`` absent from ``previous_rows``: events (repeats
    counted) and the least non-null, non-NaN distance."""
    prev = _pair(previous_rows).select("id_a", "id_b").distinct()
    dist = F.when(~F.isnan("min_distance_km"), F.col("min_distance_km"))
    return (_pair(latest_rows).join(prev, ["id_a", "id_b"], "left_anti")
            .groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("events"), F.min(dist).alias("min_distance_km")))
