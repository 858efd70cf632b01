"""Element sets by validity and objects that fall, against a search record by record."""

import bisect
import collections
import datetime as dt

from pyspark.sql import functions as F

from closepass.operators import propagation, tle, validity
from closepass.operators.coverage import DEFAULT_GRID_START
from closepass.operators.states import STATE_COLUMNS
from closepass.plans.catalog import landed_records, newest_catalog

START = DEFAULT_GRID_START - dt.timedelta(days=7)


def test_replay_takes_the_newest_set_of_each_instant(spark, odd):
    # Deep-space orbits take a longer plan and no other path here.
    records = landed_records(spark, odd).where(F.substring("line2", 53, 2).cast("int") > 7).checkpoint()
    newest = {}
    for r in tle.elements(records).collect():
        key = r.satnum, r.epoch_us
        newest[key] = max(newest.get(key, (-1,)), (r.landing, r.name_line_no, r.line1, r.line2, r.name))
    epochs = collections.defaultdict(list)
    for satnum, us in sorted(newest):
        epochs[satnum].append(us)
    # Every record over the whole grid; of each instant only the newest one's sample counts.
    every = propagation.samples(records, propagation.grid_instants(START, 7, 60), 169, ("satnum", "line1", "line2", "name"))
    want = {}
    for r in (r for part in every for r in part.collect() if r.fate == "kept"):
        at = bisect.bisect_right(epochs[r.satnum], r.ts_us) - 1
        if at >= 0 and epochs[r.satnum][at] == r.epoch_us and newest[r.satnum, r.epoch_us][2:] == (r.line1, r.line2, r.name):
            want[r.satnum, r.ts_us] = (r.epoch_us, r.name, *(round(r[c], 6) for c in STATE_COLUMNS))
    got = validity.replay(records, START, step_minutes=60).selectExpr("*", "unix_micros(timestamp) ts_us", "unix_micros(epoch) epoch_us").collect()
    assert {(r.satnum, r.ts_us): (r.epoch_us, r.name, *(round(r[c], 6) for c in STATE_COLUMNS)) for r in got} == want
    assert len(got) == len(want) > 0 and len({k for k, times in epochs.items() if len(times) > 1}) > 0


def test_falls_are_the_first_dropped_hour(spark, odd):
    catalog = newest_catalog(spark, odd).where(F.substring("line2", 53, 2).cast("int") > 7).checkpoint()
    course = collections.defaultdict(dict)
    for part in propagation.samples(catalog, propagation.grid_instants(DEFAULT_GRID_START, 30, 60), 721, ("satnum",)):
        for r in part.collect():
            course[r.satnum][r.ts_us] = None if r.fate != "kept" else (r.x_km**2 + r.y_km**2 + r.z_km**2) ** 0.5
    want = {}
    for satnum, samples in course.items():
        lost = [us for us, radius in samples.items() if radius is None]
        if lost:
            want[satnum] = min(lost), samples.get(min(lost) - 3_600_000_000)
    got = validity.falls(catalog).selectExpr("*", "unix_micros(fall_time) us").collect()
    assert {r.satnum: (r.us, r.last_radius_km) for r in got} == want and len(got) == len(want) > 0
