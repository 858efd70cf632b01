"""Feed parsing, decoding and classification on small feeds built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from closepass.functions.text import classify_name
from closepass.operators import tle
from closepass.operators.sequence import with_neighbours
from closepass.schemas import FEED_HINTS, TLE_LINES

# Element sets made up for the tests, in the published layout.
L1 = "1 25544U 98067A   26053.30978672  .00000002  00000-0  27603-4 0  4292"
L2 = "2 25544  51.6400 300.0000 0002412  21.7428 226.8640 15.50000000590985"
L1B = "1 25545U 98067B   26053.30978672  .00000002  00000-0  27603-4 0  4292"
L2B = "2 25545  51.6400 300.0000 0002412  21.7428 226.8640 15.50000000590985"
L1C = "1 A5545U 98067C   26053.30978672  .00000002 -11606-4  27603-4 0  4292"
L2C = "2 A5545  51.6400 300.0000 0002412  21.7428 226.8640 15.50000000590985"


def feed(spark, texts, name="a.tle", hint="SATELLITE", start=0):
    lines = spark.createDataFrame([(start + i, name, t) for i, t in enumerate(texts)], TLE_LINES)
    hints = spark.createDataFrame([(name, hint)], FEED_HINTS)
    return lines, hints


def roles_of(spark, texts, bucket_width=4096):
    lines, hints = feed(spark, texts)
    return tle.line_roles(tle.feed_scan(lines, hints), bucket_width=bucket_width)


def test_blank_lines_crlf_and_padding_keep_records(spark):
    texts = ["", "SAT A                   \r", L1 + "\r", "   ", L2 + "\r", "\t"]
    roles = roles_of(spark, texts)
    recs = tle.tle_records(roles).collect()
    assert [(r.name, r.line1, r.line2) for r in recs] == [("SAT A", L1, L2)]


def test_junk_and_missing_line2_do_not_hide_next_record(spark):
    texts = ["ERROR page", "SAT A", L1, "SAT B", L1B, L2B, "SAT C", L1C, L2C, "TAIL", L1]
    roles = roles_of(spark, texts)
    names = sorted(r.name for r in tle.tle_records(roles).collect())
    assert names == ["SAT B", "SAT C"]
    reasons = {r.line_no: r.reason for r in tle.rejected_lines(roles).collect()}
    assert reasons == {0: "junk", 1: "no_line2", 2: "no_line2", 9: "no_line2", 10: "no_line2"}


def test_nameless_pair_and_undecodable_epoch(spark):
    bad = L1B[:20] + "x" + L1B[21:]
    texts = [L1, L2, "SAT B", bad, L2B]
    roles = roles_of(spark, texts)
    reasons = sorted((r.line_no, r.reason) for r in tle.rejected_lines(roles).collect())
    assert reasons == [(0, "nameless"), (1, "nameless"), (2, "undecodable"), (3, "undecodable"),
                       (4, "undecodable")]
    assert tle.catalog_from_records(tle.tle_records(roles)).count() == 0


def test_alpha5_and_fields_decode(spark):
    roles = roles_of(spark, ["OBJ", L1C, L2C])
    cat = tle.catalog_from_records(tle.tle_records(roles))
    row = tle.elements(cat).collect()[0]
    assert row.satnum == 105545
    assert row.epoch == dt.datetime(2026, 2, 22, 7, 26, 5, 572608)
    assert abs(row.bstar - 0.27603e-4) < 1e-15
    assert abs(row.eccentricity - 0.0002412) < 1e-15


def test_classifier_first_match_and_hint(spark):
    # Names made up for the test.
    names = [("SAT DEB",), ("sl-4 r/b",), ("SWISSCUBE",), ("OBJECT A",), ("DEBUT",), ("MISSION",)]
    df = spark.createDataFrame(names, "name string")
    got = [r.t for r in df.select(classify_name(F.col("name"), F.lit("DEBRIS")).alias("t")).collect()]
    assert got == ["DEBRIS", "ROCKET_BODY", "SATELLITE", "DEBRIS", "DEBRIS", "SATELLITE"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=5))
def test_bucketed_neighbours_equal_whole_feed_window(spark, positions, width):
    rows = [(p, "f" if p % 3 else "g", f"t{p}") for p in positions]
    df = spark.createDataFrame(rows, TLE_LINES)
    got = with_neighbours(df, "feed", "line_no", ["text"], reach=2, bucket_width=width)
    w = Window.partitionBy("feed").orderBy("line_no")
    want = df.select("line_no", *[f(c, k).over(w).alias(f"{n}{k}_text")
                                  for f, n in ((F.lag, "prev"), (F.lead, "next")) for k in (1, 2)
                                  for c in ["text"]])
    cols = ["line_no", "prev1_text", "prev2_text", "next1_text", "next2_text"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_ingest_audit_law(spark, odd):
    from closepass.plans import catalog
    audit = catalog.ingest_audit(spark, odd).collect()
    rejected = catalog.rejected_lines(spark, odd).groupBy("feed").count().collect()
    per_feed = {r.feed: r["count"] for r in rejected}
    for r in audit:
        assert r.lines_rejected == r.lines_read - 3 * r.records_kept
        assert r.lines_rejected == per_feed.get(r.feed, 0)
