"""Feeds, registries and events read from text files. All file contents are made up for the tests."""

import pytest
from pyspark.errors import PySparkException
from closepass.operators.tle import feed_scan
from closepass.plans.reports import load_events
from closepass.schemas import FEED_HINTS, SATCAT
from closepass.sources.files import read_csv, read_feeds

HEADER = ("obj1,obj1_name,obj1_type,obj2,obj2_name,obj2_type,closest_approach_time,min_distance_km,"
          "max_relative_velocity_km_s,severity_rank,obj1_country,obj2_country")
ROWS = '1,ALPHA,SATELLITE,2,"BETA, DEB",DEBRIS,2026-03-02T12:00:00+00:00,0.5,5.29,1,US,\n' \
       "3,GAMMA,SATELLITE,4,DELTA,SATELLITE,2026-03-02T13:00:00+00:00,0.9,7.41,2.0,FR,US\n"


def test_feed_lines_keep_their_order_over_blocks(spark, tmp_path):
    texts = [f"line {i}" if i % 7 else "" for i in range(500)]
    (tmp_path / "active.txt").write_text("\n".join(texts) + "\n")
    (tmp_path / "debris.txt").write_text("only line")
    (tmp_path / "unlisted.txt").write_text("not wanted")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        lines = read_feeds(spark, str(tmp_path))
        hints = spark.createDataFrame([("active.txt", "SATELLITE"), ("debris.txt", "DEBRIS"), ("absent.txt", "DEBRIS")], FEED_HINTS)
        rows = feed_scan(lines, hints).orderBy("feed", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.text for r in rows] == [t for t in texts if t] + ["only line"]
    assert max(r.line_no for r in rows) > len(texts), "the file was read in several blocks"
    assert len({(r.feed, r.line_no) for r in rows}) == len(rows)


def test_registry_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text("OWNER,EXTRA,NORAD_CAT_ID\nUS,x,5\n,y,6\n")
    rows = read_csv(spark, str(path), SATCAT)
    assert rows.columns == ["norad_cat_id", "owner"]
    assert sorted(map(tuple, rows.collect())) == [(5, "US"), (6, None)]


def test_events_load_from_parquet_folder_and_not_from_an_empty_one(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "events"))
    assert load_events(spark, str(tmp_path / "events")).count() == 3
    (tmp_path / "empty").mkdir()
    with pytest.raises(PySparkException):
        load_events(spark, str(tmp_path / "empty"))
