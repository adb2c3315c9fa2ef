"""Physical plans: column pruning at the line scan and one grouped pass for the threshold report."""

from gaugeworks.plans import compliance


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _line_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and "compliance_rows" in line]


def test_records_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(compliance.records(spark, small_dir))
    scans = _line_scans(plan)
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema"):]
        assert "remarks" not in schema and "ingested_at" not in schema and "line_no" not in schema


def test_threshold_breaches_scans_lines_once(spark, small_dir):
    plan = _plan(compliance.threshold_breaches(spark, small_dir))
    assert len(_line_scans(plan)) == 1


def test_reporting_gaps_scans_lines_once(spark, small_dir):
    plan = _plan(compliance.reporting_gaps(spark, small_dir))
    assert len(_line_scans(plan)) == 1
