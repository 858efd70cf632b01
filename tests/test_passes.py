"""Close passes between grid instants against dense sampling of all pairs."""

import collections
import itertools
import re

import numpy as np

from closepass.functions.times import epoch_micros
from closepass.operators import passes
from closepass.operators.coverage import DEFAULT_GRID_START
from closepass.operators.states import STATE_COLUMNS, valid_states
from closepass.sources.tables import read_table


def sampled_passes(rows, max_km=5.0, min_speed=0.1):
    """Minima of the distance of every pair of objects, by 0.5 s samples and a parabola through the three least."""
    states, types = collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        states[r.satnum, r.us].add(tuple(r[c] for c in STATE_COLUMNS))
        types[r.satnum].add("DEB" in r.object_type)
    known = {key: np.array(next(iter(found))) for key, found in states.items() if len(found) == 1}
    debris = {sat: all(found) for sat, found in types.items()}
    t, found = np.arange(0, 600.25, 0.5), []

    def path(sat, us):
        (a, b), h = (known[sat, us], known[sat, us + 600_000_000]), t[:, None] / 600
        return ((2 * h**3 - 3 * h**2 + 1) * a[:3] + (h**3 - 2 * h**2 + h) * 600 * a[3:] + (3 * h**2 - 2 * h**3) * b[:3] + (h**3 - h**2) * 600 * b[3:])

    starts = collections.defaultdict(list)
    for sat, us in known:
        if (sat, us + 600_000_000) in known:
            starts[us].append(sat)
    for us, sats in starts.items():
        held = {sat: path(sat, us) for sat in sats}
        for one, two in itertools.combinations(sorted(sats), 2):
            if debris[one] and debris[two]:
                continue
            r = held[one] - held[two]
            d = (r * r).sum(1)
            for i in np.flatnonzero((d[1:-1] <= d[:-2]) & (d[1:-1] < d[2:]) & (d[1:-1] < 400)) + 1:
                v = (r[i + 1] - r[i - 1])
                s = -(r[i] @ v) / (v @ v)
                km, speed = float(np.linalg.norm(r[i] + s * v)), float(np.linalg.norm(v))
                if km < max_km and speed > min_speed:
                    found.append((one, two, us / 1e6 + t[i] + s, km, speed))
    return found


def test_passes_equal_dense_sampling_of_all_pairs(spark, sf001):
    valid = valid_states(read_table(spark, sf001, "states"))
    got = sorted((r.sat1, r.sat2, r.us / 1e6, r.distance_km, r.rel_velocity_km_s)
                 for r in passes.close_passes(valid).selectExpr("*", "unix_micros(pass_time) us").collect())
    want = sorted(sampled_passes(valid.selectExpr("*", "unix_micros(timestamp) us").collect()))
    # Sampling within one piece misses passes at a grid instant; all others must be the same.
    start = epoch_micros(DEFAULT_GRID_START) / 1e6
    inside, want = ([p for p in found if 1 < (p[2] - start) % 600 < 599] for found in (got, want))
    assert len(inside) == len(want) > 0
    for g, w in zip(inside, want, strict=True):
        assert g[:2] == w[:2] and abs(g[2] - w[2]) < 0.01 and abs(g[3] - w[3]) < 0.002 and abs(g[4] - w[4]) < 0.001 * w[4] + 1e-5


def straight(spark, rows):
    """States made up for the test: (satnum, type, minute, x, y, vx, vy), 7,000 km out."""
    return spark.createDataFrame([(s, k, m * 60, 7000.0, float(x), float(y), 0.0, float(vx), float(vy)) for s, k, m, x, y, vx, vy in rows],
                                 ["satnum", "object_type", "s", *STATE_COLUMNS]).selectExpr("*", "timestamp_seconds(s) timestamp").drop("s")


def test_a_pass_at_an_instant_appears_once_and_gaps_have_no_path(spark):
    moving = [(1, "SATELLITE", m, 6 * (m - 10), 0, 0.1 + 1e-9, 0) for m in (0, 10, 20)]
    still = [(n, kind, m, y, 1, 0, 0) for n, kind, y in ((2, "DEBRIS", 0), (3, "DEBRIS", 30), (4, "SATELLITE", 30)) for m in (0, 10, 20) if (n, m) != (4, 10)]
    moving = [(s, k, m, x * 10, y, 1.0, vy) for s, k, m, x, y, vx, vy in moving]
    odd = [(5, "SATELLITE", m, 0, 2 + (m == 10) * i, 0, 0) for m in (0, 10, 20) for i in range(2)]
    found = passes.close_passes(straight(spark, moving + still + odd + moving[:2])).orderBy("sat2").selectExpr("*", "unix_micros(pass_time) us").collect()
    assert [(r.sat1, r.sat2, r.us) for r in found] == [(1, 2, 600_000_000), (1, 3, 630_000_000)]
    assert all(abs(r.distance_km - 1) < 1e-9 and abs(r.rel_velocity_km_s - 1) < 1e-9 for r in found)


def test_objects_far_faster_than_an_orbit_meet_others_too(spark):
    fast = [(n, "SATELLITE", m, 300000 * (m - 5), n, 5000, 0) for n in (1, 2) for m in (0, 10)]
    still = [(3, "SATELLITE", m, 0, 0, 0, 0) for m in (0, 10)] + [(4, "DEBRIS", m, 2000, 2, 0, 0) for m in (0, 10)]
    found = passes.close_passes(straight(spark, fast + still)).orderBy("sat1", "sat2").selectExpr("*", "unix_micros(pass_time) us").collect()
    assert [(r.sat1, r.sat2, r.us, round(r.distance_km, 3)) for r in found] == [
        (1, 3, 300_000_000, 1), (1, 4, 300_400_000, 1), (2, 3, 300_000_000, 2), (2, 4, 300_400_000, 0)]


def test_neither_candidates_nor_cells_are_shuffled(spark):
    found = passes.close_passes(straight(spark, [(1, "SATELLITE", m, 0, 0, 0, 0) for m in (0, 10)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # States by the hour, the types of each object, and the passes by pair.
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 3 and "SortMergeJoin" not in plan
