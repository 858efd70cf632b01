"""Proximity join, sessions, events and ranking on small ephemerides built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from closepass.operators import proximity, ranking, sessions
from closepass.schemas import EPHEMERIS

T0 = dt.datetime(2026, 3, 2, 6, 17, 41, 512093)
R = 7000.0


def eph(spark, rows):
    """rows: (satnum, type, minute, x, y, z, vx, vy, vz) around a point 7,000 km out."""
    data = [(s, f"OBJ {s}", t, T0 + dt.timedelta(minutes=m), R + x, *map(float, (y, z, vx, vy, vz)))
            for s, t, m, x, y, z, vx, vy, vz in rows]
    return spark.createDataFrame(data, EPHEMERIS)


def test_exactly_threshold_apart_is_not_close(spark):
    df = eph(spark, [(1, "SATELLITE", 0, 0, 0, 0, 1, 0, 0), (2, "SATELLITE", 0, 3, 4, 0, 0, 0, 0)])
    assert proximity.close_pairs(df).count() == 0


def test_slow_pair_is_not_a_detection(spark):
    df = eph(spark, [(1, "SATELLITE", 0, 0, 0, 0, 0.1, 0, 0), (2, "SATELLITE", 0, 1, 0, 0, 0, 0, 0)])
    assert proximity.close_pairs(df).count() == 1
    assert proximity.detections(df).count() == 0


def test_pair_across_cell_edge_found_once(spark):
    df = eph(spark, [(1, "SATELLITE", 0, -R - 1, 0, 0, 1, 0, 0), (2, "SATELLITE", 0, -R + 1, 0, 0, 0, 0, 0)])
    assert proximity.detections(df, cell_km=10.0).count() == 1


def test_debris_rules(spark):
    df = eph(spark, [(1, "DEBRIS", 0, 0, 0, 0, 1, 0, 0), (2, "DEBRIS", 0, 1, 0, 0, 0, 0, 0),
                     (3, "ROCKET_BODY", 0, 0, 1, 0, 0, 0, 1)])
    pairs = sorted((r.sat1, r.sat2) for r in proximity.detections(df).collect())
    assert pairs == [(1, 3), (2, 3)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["SATELLITE", "DEBRIS", "ROCKET_BODY"]),
                          st.integers(0, 2), st.floats(-20, 20), st.floats(-20, 20), st.floats(-20, 20)),
                min_size=2, max_size=40),
       st.sampled_from([10.0, 25.0, 100.0]))
def test_grid_join_equals_all_pairs(spark, pts, cell):
    rows = [(s, t, m, x, y, z, x / 10, 1.0, 0.0) for s, t, m, x, y, z in pts]
    df = eph(spark, rows)
    got = sorted(proximity.close_pairs(df, cell_km=cell).collect())
    a, b = df.alias("a"), df.alias("b")
    d = F.sqrt((F.col("a.x_km") - F.col("b.x_km")) ** 2 + (F.col("a.y_km") - F.col("b.y_km")) ** 2
               + (F.col("a.z_km") - F.col("b.z_km")) ** 2)
    brute = (a.crossJoin(b).filter((F.col("a.timestamp") == F.col("b.timestamp"))
                                   & (F.col("a.satnum") < F.col("b.satnum"))
                                   & ~(F.col("a.object_type").contains("DEB") & F.col("b.object_type").contains("DEB"))
                                   & (d < 5))
             .select(F.col("a.satnum").alias("sat1"), F.col("b.satnum").alias("sat2"), F.col("a.timestamp"),
                     F.col("a.object_type"), F.col("b.object_type"), d.alias("distance_km")).distinct())
    assert [tuple(r) for r in got] == sorted(tuple(r) for r in brute.collect())


def _sessions_of(spark, minutes, slow=()):
    rows = []
    for m in minutes:
        v = 0.05 if m in slow else 2.0
        rows += [(1, "SATELLITE", m, 0, 0, 0, v, 0, 0), (2, "SATELLITE", m, 1, 0, 0, 0, 0, 0)]
    det = proximity.detections(eph(spark, rows))
    return sessions.detection_sessions(det)


def test_sessions_split_over_sixty_minutes(spark):
    s = _sessions_of(spark, [0, 60, 130])
    got = sorted((r.timestamp, r.gap_minutes, r.session) for r in s.collect())
    assert [(g, n) for _, g, n in got] == [(0.0, 1), (60.0, 1), (70.0, 2)]


def test_slow_sample_does_not_bridge_sessions(spark):
    s = _sessions_of(spark, [0, 60, 120], slow={60})
    assert sorted(r.session for r in s.collect()) == [1, 2]


def test_closest_time_and_fastest_speed_may_differ(spark):
    rows = [(1, "SATELLITE", 0, 0, 0, 0, 3, 0, 0), (2, "SATELLITE", 0, 1, 0, 0, 0, 0, 0),
            (1, "SATELLITE", 10, 0, 0, 0, 9, 0, 0), (2, "SATELLITE", 10, 4, 0, 0, 0, 0, 0)]
    ev = sessions.encounter_events(sessions.detection_sessions(proximity.detections(eph(spark, rows)))).collect()
    assert len(ev) == 1
    assert ev[0].closest_approach_time == T0 and ev[0].min_distance_km == 1.0
    assert ev[0].max_relative_velocity_km_s == 9.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=0, max_size=80), st.integers(1, 9))
def test_distributed_dense_rank_equals_window(spark, values, ranges):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, d double")
    got = ranking.dense_rank_by(df, "d", "r", ranges=ranges).select("id", "r")
    want = df.select("id", F.dense_rank().over(Window.orderBy("d")).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())
