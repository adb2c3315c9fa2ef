"""Record-level threshold breaches and month gaps in reporting, on small hand-built records."""

import datetime as dt

from gaugeworks.operators.compliance import reporting_gaps, threshold_breaches

RECORD_SCHEMA = ("city string, date date, overall_compliance double, safeguard_compliance double, "
                 "grievance_redress_rate double, consultation_completion_rate double")


def test_threshold_breaches_counts_strictly_below_and_skips_missing(spark):
    d = dt.date(2024, 1, 5)
    records = spark.createDataFrame([
        ("a", d, 74.9, 80.0, None, 10.0),
        ("a", d, 75.0, 79.9, 95.0, None),
        ("a", d, None, None, 89.0, 70.0),
        ("b", d, 60.0, 90.0, 100.0, 71.0),
        (None, d, 50.0, None, None, None),
    ], RECORD_SCHEMA)
    # The consultation threshold is absent from this table, so that metric is left out.
    thresholds = spark.createDataFrame([
        ("environmental_impact_score", 75.0, "percent"),
        ("safeguard_compliance_rate", 80.0, "percent"),
        ("grievance_redress_rate", 90.0, "percent"),
    ], "metric string, minimum double, unit string")
    got = {(r.city, r.metric): (r.measured_records, r.below_records, r.below_pct)
           for r in threshold_breaches(records, thresholds).collect()}
    assert got[("a", "environmental_impact_score")] == (2, 1, 50.0)
    assert got[("a", "safeguard_compliance_rate")] == (2, 1, 50.0)
    assert got[("a", "grievance_redress_rate")] == (2, 1, 50.0)
    assert got[("b", "environmental_impact_score")] == (1, 1, 100.0)
    assert got[(None, "environmental_impact_score")] == (1, 1, 100.0)
    assert got[(None, "safeguard_compliance_rate")] == (0, 0, None)
    assert not any(m == "community_consultation_score" for _, m in got)


def test_reporting_gaps_lists_only_inner_missing_months(spark):
    rows = [
        ("a", dt.date(2023, 11, 30)), ("a", dt.date(2023, 11, 2)), ("a", dt.date(2024, 2, 1)),
        ("a", None),
        ("b", dt.date(2024, 5, 5)),
        (None, dt.date(2024, 1, 1)), (None, dt.date(2024, 3, 31)),
    ]
    records = spark.createDataFrame(
        [(c, d, None, None, None, None) for c, d in rows], RECORD_SCHEMA)
    got = sorted(((r.city or ""), r.month) for r in reporting_gaps(records).collect())
    assert got == [("", dt.date(2024, 2, 1)), ("a", dt.date(2023, 12, 1)), ("a", dt.date(2024, 1, 1))]
