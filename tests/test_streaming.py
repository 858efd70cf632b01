"""Streaming detections and events against the batch result on small ephemerides built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from closepass.operators import proximity, sessions
from closepass.operators.states import valid_states
from closepass.schemas import STATES
from closepass.streaming import screening as S

T0 = dt.datetime(2026, 3, 2, 6, 17, 41, 512093)


def _text(minutes):
    return (T0 + dt.timedelta(minutes=minutes)).isoformat() + "+00:00"


def _rows(spec):
    """spec: (satnum, type, minute, x, y, vx) near a point 7,000 km out; z and the other speeds 0."""
    return [(s, f"OBJ {s}", t, _text(m), 7000.0 + x, float(y), 0.0, float(vx), 0.0, 0.0)
            for s, t, m, x, y, vx in spec]


# Three landings. The first has no close pair at all; the third repeats a row, carries an instant
# older than the second's, and a pair whose second session starts more than 60 minutes later.
LANDINGS = [
    _rows([(1, "SATELLITE", 0, 0, 0, 1), (2, "SATELLITE", 0, 500, 0, 0)]),
    _rows([(1, "SATELLITE", 10, 0, 0, 1), (2, "SATELLITE", 10, 2, 0, 0),
           (3, "DEBRIS", 10, 1, 1, 0), (4, "DEBRIS", 10, 1, 2, 0)]),
    _rows([(1, "SATELLITE", 10, 0, 0, 1), (1, "SATELLITE", 0, 0, 0, 1), (3, "DEBRIS", 0, 1, 1, 0),
           (1, "SATELLITE", 200, 0, 0, 1), (2, "SATELLITE", 200, 3, 0, 0)]),
]


def _land(spark, folder, k):
    spark.createDataFrame(LANDINGS[k], STATES).coalesce(1).write.parquet(os.path.join(folder, f"landing/{k}"))


def _batch(spark):
    everything = spark.createDataFrame([r for rows in LANDINGS for r in rows], STATES)
    return proximity.detections(valid_states(everything))


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_detections_stream_equals_batch_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="closepass-stream-")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    _land(spark, base, 0)
    S.run_detection_stream(spark, os.path.join(base, "landing"), out, ck)
    _land(spark, base, 1)
    _land(spark, base, 2)
    S.run_detection_stream(spark, os.path.join(base, "landing"), out, ck)
    got = _sorted(spark.read.parquet(out), S.DETECTION_COLUMNS)
    assert got == _sorted(_batch(spark), S.DETECTION_COLUMNS)
    assert len(got) == 5


def test_event_stream_with_an_empty_first_batch_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="closepass-stream-")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    _land(spark, base, 0)
    S.run_event_stream(spark, os.path.join(base, "landing"), out, ck)
    assert S.events_table(spark, out).count() == 0
    _land(spark, base, 1)
    _land(spark, base, 2)
    S.run_event_stream(spark, os.path.join(base, "landing"), out, ck)
    want = sessions.encounter_events(sessions.detection_sessions(_batch(spark)))
    got = S.events_table(spark, out)
    assert _sorted(got, S.EVENT_COLUMNS) == _sorted(want, S.EVENT_COLUMNS)
    assert got.filter((F.col("sat1") == 1) & (F.col("sat2") == 2)).count() == 2


def test_a_batch_meets_stored_rows_without_state_stores(spark):
    base = tempfile.mkdtemp(prefix="closepass-stream-")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    for k in (1, 2):
        _land(spark, base, k)
        S.run_detection_stream(spark, os.path.join(base, "landing"), out, ck)
    # The third landing repeats a row whose pairs the second had already; its other pairs lie in both.
    found = spark.read.parquet(out)
    assert found.count() == found.select(*S.DETECTION_COLUMNS).distinct().count() > 0
    assert {r.batch for r in found.select("batch").collect()} == {0, 1}
    assert not os.path.exists(os.path.join(ck, "state"))


def test_events_of_a_bucket_lie_in_one_file(spark):
    base = tempfile.mkdtemp(prefix="closepass-stream-")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    for k in range(3):
        _land(spark, base, k)
    S.run_event_stream(spark, os.path.join(base, "landing"), out, ck, buckets=1, files_per_batch=3)
    written = [f for _, _, names in os.walk(os.path.join(out, "events")) for f in names if f.endswith(".parquet")]
    assert len(written) == 1 and S.events_table(spark, out).count() > 1
    assert not os.path.exists(os.path.join(ck, "state"))
