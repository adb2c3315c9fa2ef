"""A small, made-up set of uploads for the compliance tests.

Seven lines across four sites, with nulls, zero denominators, a bad date, a
bad number, a rate above 100, values exactly on both thresholds and a tie for
last place. Site B's file uses the layout with columns swapped, site C's the
layout without a city column. Site A was uploaded twice under the same path;
the earlier upload holds lines that must not count. One line is delivered
twice.
"""

import datetime as dt

HEAD_CITY = ("city,date,environmental_score,safeguard_compliance,ohs_compliance,grievance_redressed,"
             "grievance_total,consultations_held,consultations_planned")
HEAD_SWAPPED = ("date,city,environmental_score,safeguard_compliance,ohs_compliance,grievance_total,"
                "grievance_redressed,consultations_planned,consultations_held")
HEAD_REMARKS = ("date,environmental_score,safeguard_compliance,ohs_compliance,grievance_redressed,grievance_total,"
                "consultations_held,consultations_planned,remarks")

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

UPLOADS = [
    (1, "SA", "uploads/sa/2024/a_env_2024.csv", HEAD_CITY, 2, T0),
    (2, "SA", "uploads/sa/2024/a_env_2024.csv", HEAD_CITY, 4, T0 + dt.timedelta(days=3)),
    (3, "SB", "uploads/sb/2024/b_env_2024.csv", HEAD_SWAPPED, 3, T0),
    (4, "SC", "uploads/sc/2024/c_env_2024.csv", HEAD_REMARKS, 2, T0),
    (5, "SD", "uploads/sd/2024/d_env_2024.csv", HEAD_CITY, 2, T0),
]

SITES = [("SA", "A"), ("SB", "B"), ("SC", "C"), ("SD", "D"), ("SE", "E")]

# (row_id, file_id, line_no, city, date, env, safeguard, ohs, redressed, total, held, planned, remarks)
LINES = [
    (100, 1, 2, "A", "2024-01-01", "10", "10", "10", "1", "1", "1", "1", None),
    (1, 2, 2, " a ", "2024-01-05", "80", "90", "70", "9", "10", "5", "10", None),
    (2, 2, 3, "A", "2024-01-20", "90", "90", "90", "50", "100", "10", "10", "stray"),
    (3, 2, 4, "A", "2024-02-01", "NA", "60", "60", "3", "0", "4", "0", None),
    (4, 3, 2, "B", " 2024-01-10 ", "75", "75", "75", "9", "10", "12", "10", None),
    (5, 3, 3, "B", "bad", "75", "75", "75", "NA", "20", "5", "NA", None),
    (6, 4, 2, None, "2024-2-3", "60", "70", "50", "0", "0", "1", "2", "site visit"),
    (7, 5, 2, "D", "2024-02-15", "50", "60", "70", "10", "10", "x", "4", None),
    (7, 5, 2, "D", "2024-02-15", "50", "60", "70", "10", "10", "x", "4", None),
]

THRESHOLDS = [("environmental_impact_score", 75.0, "%"), ("safeguard_compliance_rate", 80.0, "%"),
              ("grievance_redress_rate", 90.0, "%"), ("community_consultation_score", 70.0, "%")]


def tables(spark):
    rows = spark.createDataFrame(
        [(*line, T0 + dt.timedelta(hours=i)) for i, line in enumerate(LINES)],
        "row_id bigint, file_id bigint, line_no int, city string, date string, environmental_score string, "
        "safeguard_compliance string, ohs_compliance string, grievance_redressed string, grievance_total string, "
        "consultations_held string, consultations_planned string, remarks string, ingested_at timestamp")
    files = spark.createDataFrame(UPLOADS, "file_id bigint, site_code string, file_path string, header_line string, "
                                           "line_count int, uploaded_at timestamp")
    sites = spark.createDataFrame(SITES, "site_code string, city_label string")
    thresholds = spark.createDataFrame(THRESHOLDS, "metric string, minimum double, unit string")
    return {"compliance_rows": rows, "upload_files": files, "sites": sites, "thresholds": thresholds}
