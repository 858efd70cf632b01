"""The daily run from files as they land, run again when more feeds of the same day arrive.

Each landing is a folder of feed files. Its catalog and ephemeris are stages of their own, so a later run only parses and propagates what is
new, and then screens all objects together. A record of the landings and the registry that a published day was made from is kept beside the
snapshots: a run that finds nothing new publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.operators.coverage import DEFAULT_DAYS, DEFAULT_STEP_MINUTES
from closepass.operators.states import valid_states
from closepass.plans.catalog import EmptyCatalog
from closepass.plans.daily import RUN_DATE, DailyRun, catalog_key, grid_start_of, log, propagated, published
from closepass.plans.history import publish_screening
from closepass.plans.screening import Thresholds, screen
from closepass.schemas import SATCAT
from closepass.sources import snapshots
from closepass.sources.files import read_csv, read_feeds

USED = "run_label string, inputs string, used_at timestamp"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Owner registry from a CSV file or folder: columns by name in any order and case, text as it is, empty text null."""
    rows = read_csv(spark, path, SATCAT)
    return rows.withColumn("owner", F.when(F.col("owner") != "", F.col("owner")))


def _used(spark: SparkSession, root: str, label: str) -> str | None:
    """What the run date's published snapshot was made from."""
    if not snapshots.exists(spark, f"{root}/used"):
        return None
    rows = spark.read.schema(USED).parquet(f"{root}/used").where(F.col("run_label") == label)
    return rows.agg(F.max_by("inputs", "used_at")).first()[0]


def run_landed(spark: SparkSession, landings: list[str], feed_hints: DataFrame, registry: str, root: str, run_date: dt.date = RUN_DATE,
               days: float = DEFAULT_DAYS, step_minutes: float = DEFAULT_STEP_MINUTES, thresholds: Thresholds | None = None) -> DataFrame:
    """Run the day on all ``landings`` (folders with one text file per feed) and return its published events with ``run_date``.

    Listed feeds without a file are skipped and unlisted files ignored; no record spans two landings. The published snapshot of the run
    date is replaced once the new one is complete, and a failure before that leaves it as it is. A landing without any usable record is skipped, but
    at least one must have some.
    """
    run, start, parts = DailyRun(root, run_date), grid_start_of(run_date), []
    feeds, satcat = [read_feeds(spark, folder) for folder in landings], read_registry(spark, registry)
    inputs = " ".join([catalog_key(satcat, feed_hints), *sorted(catalog_key(lines.select("feed", "text", "line_no"), feed_hints) for lines in feeds)])
    inputs += f" {start.isoformat()} {float(days)} {float(step_minutes)} {thresholds or Thresholds()}"
    if _used(spark, root, run.label) == inputs:
        log.info("run %s: nothing new has landed", run.label)
        return published(spark, run.store, run_date)
    for folder, lines in zip(landings, feeds, strict=True):
        try:
            parts.append(propagated(lines, feed_hints, run, start, days, step_minutes, resume=True))
        except EmptyCatalog:
            log.warning("run %s: no usable record in %s", run.label, folder)
    if not parts:
        raise EmptyCatalog(f"no element set could be decoded in {landings}")
    catalog, ephemeris = (reduce(DataFrame.unionByName, tables) for tables in zip(*parts, strict=True))
    publish_screening(screen(valid_states(ephemeris), catalog, satcat, thresholds), run.store, run_date)
    row = spark.createDataFrame([(run.label, inputs)], "run_label string, inputs string").withColumn("used_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(f"{root}/used")
    log.info("run %s published from %d landings; reused stages: %s", run.label, len(parts), run.reused or "none")
    return published(spark, run.store, run_date)
