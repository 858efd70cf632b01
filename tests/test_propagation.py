"""SGP4 against the first published verification case and physical invariants."""

import datetime as dt
import math
import re

import pytest

from closepass.operators import propagation
from closepass.operators.tle import elements
from closepass.plans import ephemeris
from closepass.plans.catalog import landed_records
from closepass.schemas import CATALOG
from closepass.sources.tables import read_table

# Verification element set 00005 of Vallado et al. (2006).
L1 = "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753"
L2 = "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667"
EXPECTED = {
    0: ((7022.46529266, -1400.08296755, 0.03995155), (1.893841015, 6.405893759, 4.534807250)),
    360: ((-7154.03120202, -3783.17682504, -3536.19412294), (4.741887409, -4.151817765, -2.093935425)),
}


def _catalog(spark, l1=L1, l2=L2):
    return spark.createDataFrame([("VANGUARD 1", 5, "SATELLITE", l1, l2)], CATALOG)


def _epoch(spark, cat):
    us = elements(cat).select("epoch_us").collect()[0][0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def test_published_vector(spark):
    cat = _catalog(spark)
    rows = propagation.propagate(cat, start=_epoch(spark, cat), days=0.25, step_minutes=360).collect()
    assert len(rows) == 2
    for row, minutes in zip(sorted(rows, key=lambda r: r.timestamp), (0, 360)):
        r, v = EXPECTED[minutes]
        got_r = (row.x_km, row.y_km, row.z_km)
        got_v = (row.vx_km_s, row.vy_km_s, row.vz_km_s)
        for a, b in zip(got_r + got_v, r + v):
            assert abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_velocity_matches_differenced_positions(spark):
    cat = _catalog(spark)
    rows = sorted(propagation.propagate(cat, start=_epoch(spark, cat), days=1.0 / 1440, step_minutes=0.5 / 60)
                  .collect(), key=lambda r: r.timestamp)
    # The model's velocity is analytic, not the exact derivative of its position: they agree to
    # about 0.1%.
    a, b = rows[0], rows[1]
    dt_s = (b.timestamp - a.timestamp).total_seconds()
    for p, v in (("x_km", "vx_km_s"), ("y_km", "vy_km_s"), ("z_km", "vz_km_s")):
        est = (getattr(b, p) - getattr(a, p)) / dt_s
        assert abs(est - (getattr(a, v) + getattr(b, v)) / 2) < 5e-3


def test_orbit_plane_matches_inclination(spark):
    cat = _catalog(spark)
    row = propagation.propagate(cat, start=_epoch(spark, cat), days=0.0, step_minutes=10).collect()[0]
    r = (row.x_km, row.y_km, row.z_km)
    v = (row.vx_km_s, row.vy_km_s, row.vz_km_s)
    h = (r[1] * v[2] - r[2] * v[1], r[2] * v[0] - r[0] * v[2], r[0] * v[1] - r[1] * v[0])
    inc = math.degrees(math.acos(h[2] / math.sqrt(sum(c * c for c in h))))
    assert abs(inc - 34.2682) < 0.1


def test_decayed_or_bad_samples_drop(spark):
    low = L2[:52] + "16.50000000" + L2[63:]
    cat = _catalog(spark, l2=low)
    rows = propagation.propagate(cat, start=_epoch(spark, cat), days=1.0, step_minutes=60).collect()
    for r in rows:
        assert math.sqrt(r.x_km ** 2 + r.y_km ** 2 + r.z_km ** 2) >= 6371.0


# Deep-space verification element sets of Vallado et al. (2006), with their published states by minutes since the epoch:
# 11801 has a high eccentricity without resonance, 08195 a 12-hour and 28626 a 24-hour resonance.
DEEP_SPACE = [
    ("1 11801U          80230.29629788  .01431103  00000-0  14311-1      13",
     "2 11801  46.7916 230.4354 7318036  47.4722  10.4117  2.28537848    13",
     {0: (7473.37102491, 428.94748312, 5828.74846783, 5.107155391, 6.444680305, -0.186133297),
      360: (-3305.22148694, 32410.84323331, -24697.16974954, -1.301137319, -1.151315600, -0.283335823)}),
    ("1 08195U 75081A   06176.33215444  .00000099  00000-0  11873-3 0   813",
     "2 08195  64.1586 279.0717 6877146 264.7651  20.2257  2.00491383225656",
     {0: (2349.89483350, -14785.93811562, 0.02119378, 2.721488096, -3.256811655, 4.498416672)}),
    ("1 28626U 05008A   06176.46683397 -.00000205  00000-0  10000-3 0  2190",
     "2 28626   0.0019 286.9433 0000335  13.7918  55.6504  1.00270176  4891",
     {0: (42080.71852213, -2646.86387436, 0.81851294, 0.193105177, 3.068688251, 0.000438449)}),
]


def test_resonance_after_the_epoch(spark):
    """Published position of the 12-hour resonance two hours after its epoch."""
    cat = _catalog(spark, *DEEP_SPACE[1][:2])
    rows = propagation.propagate(cat, start=_epoch(spark, cat), days=120 / 1440, step_minutes=120, orbits="deep").collect()
    last = max(rows, key=lambda r: r.timestamp)
    assert (last.x_km, last.y_km, last.z_km) == pytest.approx((15223.91713658, -17852.95881713, 25280.39558224), rel=1e-7)


@pytest.mark.parametrize("l1, l2, states", DEEP_SPACE, ids=["11801", "08195", "28626"])
def test_deep_space_published_vectors(spark, l1, l2, states):
    cat = _catalog(spark, l1, l2)
    rows = propagation.propagate(cat, start=_epoch(spark, cat), days=max(states) / 1440, step_minutes=360, orbits="deep").collect()
    assert len(rows) == len(states)
    for row, minutes in zip(sorted(rows, key=lambda r: r.timestamp), sorted(states)):
        got = (row.x_km, row.y_km, row.z_km, row.vx_km_s, row.vy_km_s, row.vz_km_s)
        assert got == pytest.approx(states[minutes], rel=1e-7, abs=1e-7), minutes


def test_geosynchronous_orbit_stays_on_station(spark):
    # A made-up geosynchronous element set (one revolution per sidereal day, 24-hour resonance).
    l1 = "1 90001U 26001A   26060.50000000  .00000000  00000-0  00000-0 0  9990"
    l2 = "2 90001   0.0500  90.0000 0002000  10.0000 200.0000  1.00270000    10"
    cat = spark.createDataFrame([("GEO TEST", 90001, "SATELLITE", l1, l2)], CATALOG)
    rows = propagation.propagate(cat, start=_epoch(spark, cat), days=7.0, step_minutes=60,
                                 orbits="deep").collect()
    assert len(rows) == 7 * 24 + 1
    for r in rows:
        radius = math.sqrt(r.x_km ** 2 + r.y_km ** 2 + r.z_km ** 2)
        speed = math.sqrt(r.vx_km_s ** 2 + r.vy_km_s ** 2 + r.vz_km_s ** 2)
        assert abs(radius - 42164.0) < 60.0
        assert abs(speed - 3.0747) < 0.01


def test_near_earth_only_equals_all_orbits(spark):
    cat = _catalog(spark)
    start = _epoch(spark, cat)
    near = propagation.propagate(cat, start=start, days=1.0, step_minutes=90, orbits="near").collect()
    every = propagation.propagate(cat, start=start, days=1.0, step_minutes=90, orbits="all").collect()
    assert len(near) == 17
    assert sorted(map(tuple, near)) == sorted(map(tuple, every))


@pytest.mark.parametrize("orbits, lines", [("near", (L1, L2)), ("deep", DEEP_SPACE[1][:2])], ids=["near", "deep"])
def test_java_compiles_all_steps_of_a_sample(spark, capsys, orbits, lines):
    """Java only interprets functions of over 8,000 bytes."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        propagation.propagate(_catalog(spark, *lines), orbits=orbits).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    parts = re.split(r"== Subtree \d+", capsys.readouterr().out)
    sizes = [int(re.search(r"maxMethodCodeSize:(\d+)", part)[1]) for part in parts if "Generate inline" in part]
    assert sizes and max(sizes) <= 8000


def test_task_count_follows_samples(spark, monkeypatch):
    cat = spark.createDataFrame([("VANGUARD 1", 5, "SATELLITE", L1, L2)] * 3, CATALOG)
    monkeypatch.setattr(propagation, "SAMPLES_PER_TASK", 10)
    out = propagation.propagate(cat, start=_epoch(spark, cat), days=4.0, step_minutes=60, orbits="near")
    # 3 records x 97 instants at 10 samples per task: 30 tasks, and never fewer than the shuffle partitions.
    assert out.rdd.getNumPartitions() == max(30, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert out.count() == 291


def test_every_sample_has_a_fate_per_feed_and_class(spark, odd):
    counts = ephemeris.ephemeris_class_counts(spark, odd).collect()
    assert len(counts) == 2 * read_table(spark, odd, "feed_hints").count()
    for row in counts:
        dropped = row.dropped_model_error + row.dropped_decayed + row.dropped_not_finite
        assert row.samples_kept + dropped == row.records * 1009
    assert sum(row.records for row in counts) == landed_records(spark, odd).count()


def test_drift_compares_neighbouring_element_sets_where_the_newer_begins(spark):
    # The same orbit landed again with an epoch one day later and another mean anomaly; made up for the test.
    later = (L1.replace("00179.78495062", "00180.78495062"), L2.replace("19.3264", "50.0000"))
    rows = [("a", 1, "VANGUARD 1", 5, "SATELLITE", L1, L2, 0), ("a", 4, "VANGUARD 1", 5, "SATELLITE", *later, 0),
            ("a", 4, "VANGUARD 1", 5, "SATELLITE", *later, 1), ("a", 7, "ONCE", 6, "SATELLITE", L1, L2, 0)]
    records = spark.createDataFrame(rows, "feed string, name_line_no long, name string, satnum long, object_type string, "
                                          "line1 string, line2 string, landing int")
    row, = ephemeris.drift(records).collect()

    def place(l1, l2):
        cat = _catalog(spark, l1, l2)
        state = propagation.propagate(cat, start=_epoch(spark, _catalog(spark, *later)), days=0, step_minutes=10).first()
        return state.x_km, state.y_km, state.z_km

    assert (row.satnum, row.gap_days, row.orbit_class) == (5, 1.0, "near_earth")
    assert row.drift_km == pytest.approx(math.dist(place(L1, L2), place(*later)), rel=1e-9)
