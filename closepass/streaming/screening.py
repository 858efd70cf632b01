"""Streaming detections and encounter events.

Each batch of arriving rows is stored, and the batch grid join of :mod:`closepass.operators.proximity` then finds the pairs
of which at least one row is new. Rows may arrive in any order and at any lateness. Only stored rows within the time span of
the batch are read, so a feed in order of time meets few of them. Progress and rows live in the checkpoint folder. All that a batch
writes is keyed by its id, so a batch that is run again after a stop replaces its own output and neither loses nor repeats a detection.

``run_event_stream`` keeps encounter events current: the events of every pair bucket with new detections are recomputed from all
stored detections of that bucket and replace that bucket's events (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.config import shuffles_freed
from closepass.operators import proximity
from closepass.operators.sessions import SESSION_GAP_MINUTES, detection_sessions, encounter_events
from closepass.operators.states import STATE_COLUMNS, valid_states
from closepass.schemas import STATES

DETECTION_COLUMNS = ["sat1", "sat2", "timestamp", "distance_km", "rel_velocity_km_s",
                     "sat1_object_type", "sat2_object_type"]
EVENT_COLUMNS = ["sat1", "sat2", "session", "sat1_object_type", "sat2_object_type",
                 "closest_approach_time", "min_distance_km", "max_relative_velocity_km_s"]


def read_states_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Ephemeris rows landing as Parquet files below ``source``, as a stream."""
    return (spark.readStream.schema(STATES).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(source))


def _schemas(spark: SparkSession) -> tuple[T.StructType, T.StructType, T.StructType]:
    """Schemas of the stored rows and detections (with batch) and events (with bucket), derived from the same functions over
    an empty input; nothing is run."""
    valid = valid_states(spark.createDataFrame([], STATES))
    none = proximity.detections(valid).select(*DETECTION_COLUMNS)
    events = encounter_events(detection_sessions(none)).select(*EVENT_COLUMNS)
    batch, bucket = T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())
    return T.StructType(_stored(valid).schema.fields + [batch]), T.StructType(none.schema.fields + [batch]), T.StructType(events.schema.fields + [bucket])


def _stored(valid: DataFrame) -> DataFrame:
    # Parquet keeps the bounds of whole numbers for each file, which lets a batch skip files of other times.
    return valid.select("satnum", "object_type", F.unix_micros("timestamp").alias("us"), *STATE_COLUMNS)


def _create(spark: SparkSession, path: str, schema: T.StructType, part: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").partitionBy(part).parquet(path)


def _run(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int, after: Callable[[int], None] | None = None,
         max_km: float = proximity.MAX_DISTANCE_KM, min_speed_km_s: float = proximity.MIN_RELATIVE_SPEED_KM_S, cell_km: float | None = None) -> None:
    """Append the detections of all landed files to ``out``, calling ``after`` with the id of each batch."""
    rows_path = f"{checkpoint}/rows"
    row_schema, det_schema, _ = _schemas(spark)
    _create(spark, rows_path, row_schema, "batch")
    _create(spark, out, det_schema, "batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Rows repeated in one batch are stored once.
        _stored(valid_states(batch)).distinct().write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        rows = spark.read.schema(row_schema).parquet(rows_path).where(F.col("batch") <= batch_id)
        first, last = rows.where(F.col("batch") == batch_id).agg(F.min("us"), F.max("us")).first()
        rows = rows.where(F.col("us").between(first, last)).withColumn("timestamp", F.timestamp_micros("us"))
        found = proximity.detections(rows, max_km, min_speed_km_s, cell_km, new=F.col("batch") == batch_id)
        # A row that comes again meets the same objects again.
        known = spark.read.schema(det_schema).parquet(out).where(F.col("batch") < batch_id)
        with shuffles_freed(spark):
            found.select(*DETECTION_COLUMNS).subtract(known.select(*DETECTION_COLUMNS)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if after:
            after(batch_id)

    q = (read_states_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_detection_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int = 1, **kw) -> None:
    """Process every landed file (in batches) into the detections table at ``out``; progress is
    kept in ``checkpoint``, so a later call resumes where this one stopped."""
    _run(spark, source, out, checkpoint, files_per_batch, **kw)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("sat1", "sat2"), F.lit(buckets)).cast("int")


def run_event_stream(spark: SparkSession, source: str, out: str, checkpoint: str, buckets: int = 64,
                     gap_minutes: float = SESSION_GAP_MINUTES, files_per_batch: int = 1, **kw) -> None:
    """Keep the encounter events table at ``out``/events current as rows land; stored
    detections go to ``out``/detections. Both tables exist (possibly empty) once this returns."""
    det_path, ev_path = f"{out}/detections", f"{out}/events"
    _, det_schema, ev_schema = _schemas(spark)
    _create(spark, ev_path, ev_schema, "bucket")

    def update(batch_id: int) -> None:
        stored = spark.read.schema(det_schema).parquet(det_path).withColumn("bucket", _bucket(buckets))
        touched = [r["bucket"] for r in stored.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        if not touched:
            return
        events = encounter_events(detection_sessions(stored.where(F.col("bucket").isin(touched)).select(*DETECTION_COLUMNS), gap_minutes))
        (events.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(ev_path))

    _run(spark, source, det_path, checkpoint, files_per_batch, update, **kw)


def events_table(spark: SparkSession, out: str) -> DataFrame:
    """The current encounter events kept by :func:`run_event_stream`."""
    return spark.read.schema(_schemas(spark)[2]).parquet(f"{out}/events").select(*EVENT_COLUMNS)
