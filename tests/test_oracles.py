"""Each query against its DuckDB reference SQL over the same stored tables."""

import pytest

from closepass.plans import catalog, ephemeris, history, reports, screening
from tests.compare import assert_same, duck

CASES = [
    (catalog, ["feed_scan", "tle_records", "catalog_build", "catalog_elements", "object_types", "ingest_audit",
               "rejected_lines", "catalog_duplicates", "element_age", "catalog_refresh"]),
    (ephemeris, ["valid_states", "invalid_states", "ephemeris_coverage", "run_stats", "state_instants"]),
    (screening, ["close_pairs", "detections", "detection_sessions", "encounter_events", "event_names",
                 "severity_rank", "closest_events", "pair_event_counts", "screening_daily_summary", "screening_job"]),
    (history, ["event_owners", "events_per_run", "recurring_pairs", "owner_exposure", "owner_pair_counts",
               "type_pair_summary", "object_risk_profile", "owner_conflicts", "latest_snapshot", "new_pairs_latest",
               "events_csv_export", "publish_snapshot", "encounter_forecasts"]),
    (reports, ["report_view", "report_facets", "report_bounds", "filter_types", "filter_search", "filter_dates",
               "filter_caps", "filter_countries", "upcoming_24h", "report_table", "report_top10", "report_scatter",
               "report_kpis", "distance_histogram", "speed_histogram", "object_counts", "top_objects"]),
]
PARAMS = [(m, n) for m, names in CASES for n in names]


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_query_matches_reference_sql_on_dirty_tables(spark, odd, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("name", ["close_pairs", "detections", "encounter_events", "severity_rank"])
def test_screening_matches_all_pairs_sql(spark, sf01, name):
    sql = getattr(screening, name.upper() + "_SQL")
    assert_same(getattr(screening, name)(spark, sf01), duck(sf01), sql)


def test_unique_satellites_estimate_within_five_percent(spark, odd):
    est = reports.unique_satellites_approx(spark, odd).collect()[0]["unique_satellites"]
    exact = duck(odd).execute(
        "WITH v AS (" + reports.REPORT_VIEW_SQL + ") SELECT count(DISTINCT n) FROM ("
        "SELECT obj1_name AS n FROM v WHERE obj1_type = 'SATELLITE' "
        "UNION ALL SELECT obj2_name FROM v WHERE obj2_type = 'SATELLITE')").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact
    assert reports.unique_satellites_approx(spark, odd).collect()[0]["unique_satellites"] == est
