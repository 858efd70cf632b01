"""Snapshot store, jobs and their failure rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closepass.config import fresh_dir
from closepass.operators.coverage import ephemeris_coverage
from closepass.plans import catalog, daily, history
from closepass.schemas import CONJUNCTIONS, FEED_HINTS, PUBLISH_MARKERS, TLE_LINES
from closepass.sources import snapshots
from closepass.sources.files import read_csv

# Published events and pointer rows made up for the tests.
EVENTS = [("01-03-2026", 1, "A", "SATELLITE", 2, "B", "DEBRIS", "2026-03-01T00:00:00+00:00", 1.0, 2.0, 1, None,
           None),
          ("02-03-2026", 3, "C", "SATELLITE", 4, "D", "DEBRIS", "2026-03-02T00:00:00+00:00", 1.0, 2.0, 1, None,
           None)]


def _store(spark):
    store = fresh_dir(spark, "test-store")
    markers = spark.createDataFrame([(dt.datetime(2026, 3, 2, 7), "/x/events/02-03-2026\n")], PUBLISH_MARKERS)
    snapshots.import_history(spark.createDataFrame(EVENTS, CONJUNCTIONS), markers, store)
    return store


def test_publish_replaces_one_run_and_is_repeatable(spark):
    store = _store(spark)
    new = spark.createDataFrame([EVENTS[0]], CONJUNCTIONS).drop("run_label")
    once = sorted(snapshots.publish(new, store, "02-03-2026").collect())
    twice = sorted(snapshots.publish(new, store, "02-03-2026").collect())
    assert once == twice
    assert sorted(r.run_label for r in once) == ["01-03-2026", "02-03-2026"]
    latest = snapshots.latest_events(snapshots.store_events(spark, store), snapshots.store_markers(spark, store))
    assert [r.obj1 for r in latest.collect()] == [1]


def test_empty_result_still_replaces_the_run(spark):
    store = _store(spark)
    empty = spark.createDataFrame([], CONJUNCTIONS).drop("run_label")
    rows = snapshots.publish(empty, store, "02-03-2026").collect()
    assert [r.run_label for r in rows] == ["01-03-2026"]
    with pytest.raises(snapshots.SnapshotError):
        snapshots.latest_events(snapshots.store_events(spark, store), snapshots.store_markers(spark, store))


def test_blank_newest_pointer_fails(spark):
    events = spark.createDataFrame(EVENTS, CONJUNCTIONS)
    markers = spark.createDataFrame([(dt.datetime(2026, 3, 1), "/x/01-03-2026\n"),
                                     (dt.datetime(2026, 3, 2), "  ")], PUBLISH_MARKERS)
    with pytest.raises(snapshots.SnapshotError):
        snapshots.latest_events(events, markers)


def test_catalog_job_fails_before_writing_when_nothing_decodes(spark):
    lines = spark.createDataFrame([(0, "a.tle", "No GP data found")], TLE_LINES)
    hints = spark.createDataFrame([("a.tle", "SATELLITE")], FEED_HINTS)
    path = fresh_dir(spark, "test-catalog")
    with pytest.raises(catalog.EmptyCatalog):
        catalog.run_catalog_job(lines, hints, path)


def test_catalog_job_rerun_replaces(spark, odd):
    path = fresh_dir(spark, "test-catalog")
    from closepass.sources.tables import read_table
    lines, hints = read_table(spark, odd, "tle_lines"), read_table(spark, odd, "feed_hints")
    first = catalog.run_catalog_job(lines, hints, path).rows_written
    again = catalog.run_catalog_job(lines, hints, path).rows_written
    assert first == again == catalog.catalog_build(spark, odd).count()


def test_csv_round_trip_keeps_awkward_text(spark):
    # Texts made up for the test: quotes, commas and a line break.
    rows = [("02-03-2026", 1, 'A "quoted", name', "SATELLITE", 2, "line\nbreak", "DEBRIS", "t", 0.1 + 0.2,
             1e-300, 1, " padded ", None)]
    df = spark.createDataFrame(rows, CONJUNCTIONS)
    path = fresh_dir(spark, "test-csv")
    history.write_csv(df, path)
    assert read_csv(spark, path, CONJUNCTIONS).collect() == df.collect()


def test_failed_rewrite_keeps_published_events(spark):
    store = _store(spark)
    before = sorted(snapshots.store_events(spark, store).collect())
    broken = spark.createDataFrame(EVENTS[1:], CONJUNCTIONS).withColumn("obj1", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        snapshots.publish(broken, store, "02-03-2026")
    assert sorted(snapshots.store_events(spark, store).collect()) == before


def test_pointer_times_grow_even_if_a_clock_was_ahead(spark):
    store = _store(spark)
    ahead = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=3)
    snapshots.append_marker(spark, store, "02-03-2026", ahead)
    snapshots.append_marker(spark, store, "01-03-2026")
    assert snapshots.latest_label(snapshots.store_markers(spark, store)) == "01-03-2026"


def test_stage_keys_follow_inputs_and_grid(spark):
    lines = spark.createDataFrame([(1, "a.tle", "x"), (2, "a.tle", "y")], TLE_LINES)
    hints = spark.createDataFrame([("a.tle", "DEBRIS")], FEED_HINTS)
    key = daily.catalog_key(lines, hints)
    assert key == daily.catalog_key(lines.orderBy("line_no", ascending=False), hints)
    assert key != daily.catalog_key(lines.replace("y", "z"), hints)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    assert len({daily.ephemeris_key(key, start, 7, step) for step in (10, 10.0, 5)}) == 2


def test_coverage_counts_off_grid_instants_as_ends_only(spark):
    start, minute = dt.datetime(2026, 3, 2), dt.timedelta(minutes=1)
    at = {1: [0, 10, 30], 2: [5, 20], 3: [5], 4: [5, 25]}
    rows = [(sat, start + m * minute) for sat, minutes in at.items() for m in minutes]
    found = ephemeris_coverage(spark.createDataFrame(rows, "satnum long, timestamp timestamp"), start.replace(tzinfo=dt.timezone.utc), 1, 10)
    assert {r.satnum: (r.samples, r.gaps) for r in found.collect()} == {1: (3, 1), 2: (1, 1), 3: (0, 0), 4: (0, 1)}


def test_landing_the_same_records_again_leaves_the_catalog(spark, odd, tmp_path):
    store, records = str(tmp_path / "store"), catalog.landed_records(spark, odd)
    first = catalog.refresh_catalog(spark, store, records.where("landing = 1"))
    assert first.count() == first.select("satnum").distinct().count() > 0
    both = catalog.refresh_catalog(spark, store, records.where("landing = 0"))
    again = catalog.refresh_catalog(spark, store, records.where("landing = 1"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, both.collect()))
