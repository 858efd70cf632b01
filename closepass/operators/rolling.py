"""Trailing figures of published events from one small summary per run date.

A summary holds a count and three sketches that Spark can merge: of distances by rank, of different names, and of the most frequent ones. Any range of
dates is made from its summaries, so the events themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.functions.times import parse_run_label

#: Sketch sizes: ranks are off by 0.4% at most in 99 of 100 cases, numbers of names by some 1%, counts of names by far less than 1%.
RANKS, NAMES, TOP = 800, 14, 10_000


def summarise(view: DataFrame) -> DataFrame:
    """One summary per run date of :func:`closepass.operators.reports.report_view` rows; those without a run date are left out."""
    dated = view.withColumn("run_date", parse_run_label(F.col("run_label"))).where("run_date is not null")
    events = dated.groupBy("run_date").agg(F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_double("min_distance_km", RANKS).alias("distances"))
    names = dated.select("run_date", F.explode(F.array("obj1_name", "obj2_name")).alias("name")).where("name is not null")
    names = names.groupBy("run_date").agg(F.hll_sketch_agg("name", NAMES).alias("names"), F.expr(f"approx_top_k_accumulate(name, {TOP})").alias("top"))
    return events.join(names, "run_date", "left")


def store_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Store summaries by run date and read all stored ones back. Dates that come again are replaced, others stay."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


def rolling_figures(summaries: DataFrame, ranges: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Figures of the days up to each run date, for every length in ``ranges``."""
    dates = summaries.select("run_date")
    # Each summary goes to the run dates whose range it lies in.
    spread = (summaries.withColumn("days", F.explode(F.array(*map(F.lit, ranges)))).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
              .withColumn("run_date", F.date_add("run_date", F.col("ahead"))).join(dates, "run_date"))
    merged = spread.groupBy("run_date", "days").agg(
        F.sum("events").alias("events"), F.hll_union_agg("names").alias("names"), F.kll_merge_agg_double("distances").alias("distances"),
        F.expr(f"approx_top_k_combine(top, {TOP}) filter (where top is not null)").alias("top"))
    return merged.select(
        "run_date", "days", "events", F.coalesce(F.hll_sketch_estimate("names"), F.lit(0)).alias("names"),
        *[F.kll_sketch_get_quantile_double("distances", F.lit(rank)).alias(name) for name, rank in (("median_km", 0.5), ("p95_km", 0.95))],
        F.expr("get(approx_top_k_estimate(top, 1), 0).item").alias("top_name"))
