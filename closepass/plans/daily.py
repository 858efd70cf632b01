"""The daily run: landed feeds to a published snapshot, restartable stage by stage.

Stages, in order: catalog, ephemeris, screening, the run date's snapshot write, then the latest
pointer. Each stage writes to a folder named by the run date and by a key of all that the stage depends on: the
content of its inputs and its parameters. Spark's job commit leaves a ``_SUCCESS`` file only when a write
completed, so a restart reuses exactly the stages whose output is complete and still right, and redoes the
rest; a corrected feed or another grid has another key. The run's snapshot is always rewritten, and the pointer row is appended only after that write succeeded,
so a failed stage stops the run before anything is published.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.functions.times import parse_instant, run_label_of
from closepass.operators.coverage import DEFAULT_DAYS, DEFAULT_STEP_MINUTES
from closepass.operators.states import valid_states
from closepass.plans.catalog import run_catalog_job
from closepass.plans.ephemeris import run_ephemeris_job
from closepass.plans.history import publish_screening
from closepass.plans.screening import Thresholds, screen
from closepass.schemas import EVENT_COLUMNS
from closepass.sources import snapshots
from closepass.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_DATE = dt.date(2026, 3, 2)
GRID_START_TIME = dt.time(6, 17, 41, 512093)


@dataclass
class DailyRun:
    """Where one run date's stages live below ``root``."""
    root: str
    run_date: dt.date
    reused: list[str] = field(default_factory=list)

    def stage_path(self, stage: str, key: str) -> str:
        return f"{self.root}/{stage}/run_date={self.run_date.isoformat()}/{key}"

    @property
    def store(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def label(self) -> str:
        return run_label_of(self.run_date)


def catalog_key(tle_lines: DataFrame, feed_hints: DataFrame) -> str:
    """Key of the catalog stage: the rows of its inputs, in any order."""
    parts = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (tle_lines, feed_hints)]
    return hashlib.sha256(str([tuple(map(str, part)) for part in parts]).encode()).hexdigest()[:16]


def ephemeris_key(catalog: str, start: dt.datetime, days: float, step_minutes: float) -> str:
    """Key of the ephemeris stage: that of its catalog and the time grid."""
    return hashlib.sha256(f"{catalog} {start.isoformat()} {float(days)} {float(step_minutes)}".encode()).hexdigest()[:16]


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def propagated(lines: DataFrame, feed_hints: DataFrame, run: DailyRun, start: dt.datetime, days: float, step_minutes: float,
               resume: bool) -> tuple[DataFrame, DataFrame]:
    """The stored catalog of some feed lines and its stored ephemeris. With ``resume``, complete outputs for the same inputs are reused."""
    spark, feeds = lines.sparkSession, catalog_key(lines, feed_hints)
    cat_path = run.stage_path("catalog", feeds)
    if resume and _complete(spark, cat_path):
        run.reused.append("catalog")
    else:
        run_catalog_job(lines, feed_hints, cat_path)
    catalog = spark.read.parquet(cat_path)
    eph_path = run.stage_path("ephemeris", ephemeris_key(feeds, start, days, step_minutes))
    if resume and _complete(spark, eph_path):
        run.reused.append("ephemeris")
    else:
        run_ephemeris_job(catalog, eph_path, start=start, days=days, step_minutes=step_minutes)
    return catalog, spark.read.parquet(eph_path)


def grid_start_of(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date, GRID_START_TIME, tzinfo=dt.timezone.utc)


def run_daily(tle_lines: DataFrame, feed_hints: DataFrame, satcat: DataFrame, root: str,
              run_date: dt.date = RUN_DATE, grid_start: dt.datetime | None = None,
              days: float = DEFAULT_DAYS, step_minutes: float = DEFAULT_STEP_MINUTES,
              thresholds: Thresholds | None = None, resume: bool = True,
              published_at: dt.datetime | None = None) -> DataFrame:
    """Run (or resume) the daily run for ``run_date`` and return its published events with
    ``run_date``. With ``resume``, a stage is reused if its complete output for the same inputs and parameters is stored."""
    run = DailyRun(root, run_date)
    catalog, ephemeris = propagated(tle_lines, feed_hints, run, grid_start or grid_start_of(run_date), days, step_minutes, resume)
    events = screen(valid_states(ephemeris), catalog, satcat, thresholds)
    publish_screening(events, run.store, run_date, published_at)
    log.info("daily run %s published; reused stages: %s", run.label, run.reused or "none")
    return published(tle_lines.sparkSession, run.store, run_date)


def published(spark: SparkSession, store: str, run_date: dt.date) -> DataFrame:
    """A run date's stored events with typed times and the run date."""
    rows = snapshots.store_events(spark, store).filter(F.col("run_label") == run_label_of(run_date))
    return rows.withColumn("closest_approach_time", parse_instant(F.col("closest_approach_time"))) \
        .select(*EVENT_COLUMNS, F.lit(run_date).alias("run_date"))


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for 2026-03-02 from the landed tables into a fresh store."""
    return run_daily(read_table(spark, root, "tle_lines"), read_table(spark, root, "feed_hints"),
                     read_table(spark, root, "satcat"), fresh_dir(spark, "daily"))
