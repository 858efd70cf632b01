"""Physical plans: the proximity join is an equi-join, work stays in the JVM, scans are pruned."""

from closepass.plans import reports, screening


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_proximity_join_is_an_equi_join_on_cells(spark, sf001):
    plan = _plan(screening.detections(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_no_python_evaluation(spark, sf001):
    for df in (screening.screening_job(spark, sf001), reports.report_table(spark, sf001),
               screening.closest_events(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    df = reports.report_bounds(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text and "run_label" not in text.split("ReadSchema")[1].split("\n")[0]


def test_report_figures_need_no_global_sort(spark, sf001):
    for query in (reports.report_kpis, reports.object_counts, reports.distance_histogram):
        assert "rangepartitioning" not in _plan(query(spark, sf001))
