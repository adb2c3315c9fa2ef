"""Compliance roll-up on a small made-up upload set with known answers."""

import datetime as dt

import pytest

from gaugeworks.operators import compliance as ops
from gaugeworks.sources import uploads
from tests.compliance_fixture import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def records(t):
    return uploads.compliance_records(t["compliance_rows"], t["upload_files"], t["sites"]).cache()


def approx(v, d=1e-4):
    return pytest.approx(v, abs=d) if v is not None else None


def test_records_keep_current_files_once(records):
    rows = {r.row_id: r for r in records.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]          # row 100 is in a superseded upload; row 7 once
    assert rows[1].city == "A" and rows[6].city == "C"    # the site label, not the line's own text
    assert rows[4].date == dt.date(2024, 1, 10) and rows[5].date is None and rows[6].date == dt.date(2024, 2, 3)
    assert rows[3].grievance_redress_rate is None          # zero denominator
    assert rows[4].consultation_completion_rate == 120.0   # above 100 is kept
    assert rows[7].consultations_held is None              # bad number, row stays
    assert rows[3].overall_compliance is None


def test_city_summary(records):
    got = {r.city: r for r in ops.city_summary(records).collect()}
    expect = {
        "A": (85, 80, 73.3333, 85, 70, 75),
        "B": (75, 75, 75, 75, 90, 120),
        "C": (60, 70, 50, 60, None, 50),
        "D": (50, 60, 70, 60, 100, None),
    }
    assert set(got) == set(expect)
    for city, vals in expect.items():
        r = got[city]
        assert (r.avg_environmental_score, r.avg_safeguard_compliance, r.avg_ohs_compliance,
                r.avg_overall_compliance, r.grievance_redress_rate,
                r.consultation_completion_rate) == tuple(approx(v) for v in vals)


def test_national_summary(records):
    r = ops.national_summary(records).collect()[0]
    assert r.avg_environmental_score == approx(71.6667)
    assert r.avg_safeguard_compliance == approx(74.2857)
    assert r.avg_ohs_compliance == approx(70.0)
    assert r.avg_overall_compliance == approx(73.3333)
    assert (r.total_grievances, r.total_grievances_redressed) == (150.0, 81.0)
    assert r.national_grievance_redress_rate == approx(54.0)
    assert r.national_consultation_rate == approx(102.7778)


def test_thresholds_extremes_and_findings(records, t):
    summary = ops.city_summary(records)
    below = {r.city for r in ops.below_threshold(summary, t["thresholds"]).collect()}
    assert below == {"C", "D"}                               # B sits exactly on 75
    flags = {r.city: (r.compliance_status, r.grievance_target_met)
             for r in ops.compliance_flags(summary, t["thresholds"]).collect()}
    assert flags == {"A": ("Compliant", False), "B": ("Compliant", True),
                     "C": ("Below Threshold", None), "D": ("Below Threshold", True)}
    assert ops.disparity_range(summary).collect()[0].score_range == approx(25.0)
    ext = {(r.extreme, r.city) for r in ops.extreme_groups(summary).collect()}
    assert ext == {("highest", "A"), ("lowest", "C"), ("lowest", "D")}
    findings = {(r.finding, r.city): r.value for r in ops.key_findings(
        ops.national_summary(records), summary, t["thresholds"]).collect()}
    assert findings[("national_average", None)] == 73.3
    assert findings[("range", None)] == 25.0
    assert findings[("below_threshold", "C")] == 60.0


def test_rankings(records):
    summary = ops.city_summary(records)
    ranked = [(r.position, r.city) for r in ops.city_ranking(summary).orderBy("position").collect()]
    assert ranked == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]   # C and D tie; by city
    order = {r.city: (r.overall_position, r.grievance_position) for r in ops.order_by_metric(summary).collect()}
    assert order == {"C": (1, 4), "D": (2, 3), "B": (3, 2), "A": (4, 1)}


def test_monthly(records):
    nat = {r.month: r.national_avg_score for r in ops.national_monthly(records).collect()}
    assert nat[dt.date(2024, 1, 1)] == approx(81.6667)
    assert nat[dt.date(2024, 2, 1)] == approx(55.0)
    assert nat[None] == approx(75.0)
    per_city = {(r.city, r.month): r.avg_environmental_score for r in ops.monthly_trends(records).collect()}
    assert per_city[("A", dt.date(2024, 2, 1))] is None     # the month exists, its only score is missing
    assert per_city[("B", None)] == 75.0


def test_union_sources_matches_header_layout(t):
    got = {r.row_id: r for r in uploads.union_sources(t["compliance_rows"], t["upload_files"]).collect()}
    assert got[2].remarks is None and got[2].city_text == "A"   # the file has no remarks column
    assert got[6].remarks == "site visit" and got[6].city_text is None
    assert got[1].city_text == "a" and got[1].layout_columns == 9
    assert len(got) == 8                                        # superseded files included, copies once


def test_tagged_lines_keep_text(t):
    got = {r.row_id: r for r in uploads.tagged_lines(t["compliance_rows"], t["upload_files"], t["sites"]).collect()}
    assert got[4].date == "2024-01-10" and got[3].environmental_score is None and got[7].consultations_held == "x"
    assert got[100].city == "A"


def test_results_survive_repartitioning(records):
    a = sorted(ops.city_summary(records).collect())
    b = sorted(ops.city_summary(records.repartition(5)).collect())
    assert a == b
