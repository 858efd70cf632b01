"""The snapshot store: one set of published events per run label, and the latest pointer.

Events are stored as Parquet partitioned by ``run_label`` (``dd-MM-yyyy``) and version. Every write of a
run makes a new version, and a row in the version table switches to it once it is complete: a write
that fails leaves the run's stored events as they were. Publishing then appends a pointer row (``written_at``, ``marker``) to the marker
table; the latest snapshot is the one named by the newest pointer row.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closepass.schemas import CONJUNCTIONS, PUBLISH_MARKERS

_LABEL = r"^\d{2}-\d{2}-\d{4}$"


class SnapshotError(RuntimeError):
    """The latest pointer is blank or names a run with no stored events."""


def latest_label(markers: DataFrame) -> str:
    """Run label named by the newest pointer write; blank or malformed pointers fail."""
    row = markers.agg(F.max_by("marker", "written_at").alias("m")).collect()[0]
    marker = (row["m"] or "").strip()
    label = marker.rsplit("/", 1)[-1] if marker else ""
    if not re.match(_LABEL, label):
        raise SnapshotError(f"the newest pointer does not name a run: {row['m']!r}")
    return label


def latest_events(events: DataFrame, markers: DataFrame) -> DataFrame:
    """Every stored event of the run named by the newest pointer, unchanged, repeats kept.

    Fails when that run has no rows; it never falls back to an older pointer."""
    label = latest_label(markers)
    out = events.filter(F.col("run_label") == F.lit(label))
    if out.isEmpty():
        raise SnapshotError(f"the newest pointer names run {label}, which has no events")
    return out


VERSIONS = "run_label string, version string, switched_at timestamp"


def store_events(spark: SparkSession, store: str) -> DataFrame:
    """The current version of all runs of a snapshot store, with the stored event columns."""
    current = (spark.read.schema(VERSIONS).parquet(f"{store}/versions")
               .groupBy("run_label").agg(F.max_by("version", "switched_at").alias("version")))
    rows = spark.read.schema(StructType([*CONJUNCTIONS.fields, StructField("version", StringType())]))
    return rows.parquet(f"{store}/events").join(current, ["run_label", "version"], "left_semi").select(*CONJUNCTIONS.fieldNames())


def store_markers(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(PUBLISH_MARKERS).parquet(f"{store}/markers")


def import_history(events: DataFrame, markers: DataFrame, store: str) -> None:
    """Lay out published history as a snapshot store (events by run label, pointer rows)."""
    (events.select(*CONJUNCTIONS.fieldNames(), F.lit("imported").alias("version")).write.mode("overwrite")
     .partitionBy("run_label", "version").parquet(f"{store}/events"))
    (events.select("run_label", F.lit("imported").alias("version"), F.lit(dt.datetime.fromtimestamp(0, dt.timezone.utc)).alias("switched_at"))
     .distinct().write.mode("overwrite").parquet(f"{store}/versions"))
    markers.select(*PUBLISH_MARKERS.fieldNames()).write.mode("overwrite").parquet(f"{store}/markers")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _next_time(spark: SparkSession, path: str, column: str, schema) -> dt.datetime:
    """Now, or just after the newest time stored in ``path`` if a clock was ahead."""
    now = dt.datetime.now(dt.timezone.utc)
    if not exists(spark, path):
        return now
    newest = spark.read.schema(schema).parquet(path).agg(F.unix_micros(F.max(column))).first()[0]
    after = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=(newest or 0) + 1)
    return max(now, after)


def write_run(events: DataFrame, store: str, run_label: str) -> None:
    """Replace one run's events with ``events`` (an empty result still replaces them); other
    runs are not touched. Readers see the old events until the new ones are complete."""
    spark, version = events.sparkSession, uuid.uuid4().hex
    cols = [c for c in CONJUNCTIONS.fieldNames() if c != "run_label"]
    events.select(*cols).write.parquet(f"{store}/events/run_label={run_label}/version={version}")
    row = (run_label, version, _next_time(spark, f"{store}/versions", "switched_at", VERSIONS))
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")


def append_marker(spark: SparkSession, store: str, run_label: str,
                  written_at: dt.datetime | None = None) -> None:
    """Append one pointer row naming ``run_label``, after its events write has succeeded."""
    when = written_at or _next_time(spark, f"{store}/markers", "written_at", PUBLISH_MARKERS)
    row = spark.createDataFrame([(when, f"{store}/events/{run_label}\n")], PUBLISH_MARKERS)
    row.coalesce(1).write.mode("append").parquet(f"{store}/markers")


def publish(events: DataFrame, store: str, run_label: str, written_at: dt.datetime | None = None) -> DataFrame:
    """Replace ``run_label``'s events with ``events`` and point the latest pointer at it."""
    spark = events.sparkSession
    write_run(events, store, run_label)
    append_marker(spark, store, run_label, written_at)
    return store_events(spark, store)

