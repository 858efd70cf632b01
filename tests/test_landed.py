"""Daily runs whose objects meet, from tables and from landed files. The element sets are made up: two orbits that cross at the grid's start."""

import datetime as dt

import pytest

from closepass.plans import daily, landed
from closepass.plans.catalog import EmptyCatalog
from closepass.schemas import FEED_HINTS, SATCAT, TLE_LINES
from closepass.sources import snapshots

# 2026-03-02T06:17:41.512093Z as day of the year.
EPOCH = "26061.26228602"


def element_set(satnum, name, inclination, mean_motion=15.2):
    return [name, f"1 {satnum:05d}U 98067A   {EPOCH}  .00000000  00000-0  00000-0 0  9990",
            f"2 {satnum:05d} {inclination:8.4f}   0.0000 0001000   0.0000   0.1080 {mean_motion:11.8f}    10"]


FIRST = [*element_set(1, "ALPHA SAT", 60), "no element set", *element_set(2, "BETA SAT", 120)]
SECOND = element_set(3, "GAMMA DEB", 70)
OWNERS = "OBJECT_NAME,OWNER,NORAD_CAT_ID\nx,US,1\ny, fr ,2\nz,,3\n"


@pytest.fixture(scope="module")
def hints(spark):
    return spark.createDataFrame([("a.tle", "SATELLITE"), ("late.tle", "SATELLITE"), ("absent.tle", "DEBRIS")], FEED_HINTS)


def pairs(events):
    return sorted((r.obj1_name, r.obj2_name, r.obj1_country, r.obj2_country, r.severity_rank, r.run_date) for r in events.collect())


def test_daily_run_finds_objects_that_meet(spark, hints, tmp_path):
    lines = spark.createDataFrame([(i, "a.tle", text) for i, text in enumerate(FIRST)], TLE_LINES)
    satcat = spark.createDataFrame([(1, None, None, None, None, "US", None, None)], SATCAT)
    event, = daily.run_daily(lines, hints, satcat, str(tmp_path), days=0.02).collect()
    assert (event.obj1, event.obj2, event.severity_rank, event.obj1_country, event.obj2_country) == (1, 2, 1, "US", None)
    assert event.closest_approach_time == dt.datetime(2026, 3, 2, 6, 17, 41, 512093)
    assert event.min_distance_km < 1 and event.max_relative_velocity_km_s > 7


def test_later_landings_replace_the_published_day(spark, hints, tmp_path):
    root, registry = str(tmp_path / "runs"), tmp_path / "registry.csv"
    registry.write_text(OWNERS)
    folders = [tmp_path / "first", tmp_path / "second", tmp_path / "third"]
    for folder, name, texts in zip(folders, ("a.tle", "late.tle", "a.tle"), (FIRST, SECOND, ["junk"])):
        folder.mkdir()
        (folder / name).write_text("\r".join(texts) + "\r\n")
        (folder / "unlisted.tle").write_text("\n".join(element_set(9, "DELTA SAT", 60)))

    def run(n):
        return pairs(landed.run_landed(spark, [str(f) for f in folders[:n]], hints, str(registry), root, days=0.02))

    day = daily.RUN_DATE
    assert run(1) == [("ALPHA SAT", "BETA SAT", "US", " fr ", 1, day)]
    both = run(2)
    assert {p[:2] for p in both} == {("ALPHA SAT", "BETA SAT"), ("ALPHA SAT", "GAMMA DEB"), ("BETA SAT", "GAMMA DEB")}
    assert {p[3] for p in both if p[1] == "GAMMA DEB"} == {None}
    # Nothing new: the same day, and no further pointer. A landing without records changes nothing either.
    assert run(2) == both and snapshots.store_markers(spark, f"{root}/snapshots").count() == 2
    assert run(3) == both and snapshots.store_markers(spark, f"{root}/snapshots").count() == 3
    with pytest.raises(EmptyCatalog):
        landed.run_landed(spark, [str(folders[2])], hints, str(registry), root, days=0.02)
    assert pairs(daily.published(spark, f"{root}/snapshots", day)) == both
