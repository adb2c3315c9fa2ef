"""Reference SQL (DuckDB dialect) stating what the compliance jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``compliance_rows``, ``upload_files``, ``sites``,
``thresholds``, ``observations``). Tests run them in DuckDB and compare with
the Spark jobs. They share the consolidated-records definition below.
"""

from __future__ import annotations

_MEASURES = ("environmental_score", "safeguard_compliance", "ohs_compliance", "grievance_redressed",
             "grievance_total", "consultations_held", "consultations_planned")
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def _clean(expr: str) -> str:
    t = rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({c} AS DOUBLE) END"


def _date(c: str) -> str:
    parts = ", ".join(f"CAST(regexp_extract({c}, '{_DATE}', {i}) AS INTEGER)" for i in (1, 2, 3))
    return f"CASE WHEN regexp_matches({c}, '{_DATE}') THEN TRY_CAST(printf('%04d-%02d-%02d', {parts}) AS DATE) END"


_MANIFEST = """manifest AS (
  SELECT u.file_id, u.site_code, u.file_path, u.line_count, s.city_label AS city,
         list_transform(string_split(u.header_line, ','), lambda x: trim(x)) AS hdr,
         row_number() OVER (PARTITION BY u.file_path ORDER BY u.uploaded_at DESC, u.file_id DESC) > 1 AS superseded
  FROM upload_files u LEFT JOIN sites s ON u.site_code = s.site_code
)"""

_FIELDS = ("date",) + _MEASURES
_LINE_COLS = ",\n         ".join(
    f"CASE WHEN list_contains(m.hdr, '{f}') THEN {_clean('r.' + f)} END AS {f}" for f in _FIELDS)

_LINES = f"""lines AS (
  SELECT DISTINCT r.row_id, r.file_id, m.city, m.superseded,
         {_LINE_COLS}
  FROM compliance_rows r JOIN manifest m ON r.file_id = m.file_id
)"""

_TYPED_COLS = ",\n         ".join([f"{_date('date')} AS date"] + [f"{_num(m)} AS {m}" for m in _MEASURES])

_TYPED = f"""typed AS (
  SELECT row_id, file_id, city, superseded,
         {_TYPED_COLS}
  FROM lines
),
all_records AS (
  SELECT row_id, file_id, city, date, {', '.join(_MEASURES)},
         CASE WHEN grievance_total > 0 AND grievance_redressed IS NOT NULL
              THEN grievance_redressed / grievance_total * 100 END AS grievance_redress_rate,
         CASE WHEN consultations_planned > 0 AND consultations_held IS NOT NULL
              THEN consultations_held / consultations_planned * 100 END AS consultation_completion_rate,
         (environmental_score + safeguard_compliance + ohs_compliance) / 3 AS overall_compliance,
         superseded
  FROM typed
),
records AS (SELECT * EXCLUDE (superseded) FROM all_records WHERE NOT superseded)"""

RECORDS_CTE = f"WITH {_MANIFEST},\n{_LINES},\n{_TYPED}"

_CITY = """,
city AS (
  SELECT city, avg(environmental_score) AS avg_environmental_score,
         avg(safeguard_compliance) AS avg_safeguard_compliance, avg(ohs_compliance) AS avg_ohs_compliance,
         avg(overall_compliance) AS avg_overall_compliance, avg(grievance_redress_rate) AS grievance_redress_rate,
         avg(consultation_completion_rate) AS consultation_completion_rate
  FROM records GROUP BY city
)"""

_THRESHOLD = ("(SELECT coalesce(min(minimum), {default}) FROM thresholds WHERE metric = '{metric}')")
_OVERALL_T = _THRESHOLD.format(default="75.0", metric="environmental_impact_score")
_GRIEVANCE_T = _THRESHOLD.format(default="90.0", metric="grievance_redress_rate")

COMPLIANCE_RECORDS = RECORDS_CTE + "\nSELECT * FROM records"

TAGGED_CSV_SCAN = f"WITH {_MANIFEST},\n{_LINES}\nSELECT DISTINCT row_id, file_id, city, {', '.join(_FIELDS)} FROM lines"

UNION_SOURCES = f"""WITH {_MANIFEST}
SELECT DISTINCT r.row_id, r.file_id,
       CASE WHEN list_contains(m.hdr, 'city') THEN {_clean('r.city')} END AS city_text,
       CASE WHEN list_contains(m.hdr, 'remarks') THEN {_clean('r.remarks')} END AS remarks,
       CAST(len(m.hdr) AS INTEGER) AS layout_columns
FROM compliance_rows r JOIN manifest m ON r.file_id = m.file_id"""

_RAW_TEXT = ("WITH raw AS (SELECT DISTINCT row_id, "
             + ", ".join(f"{_clean(f)} AS {f}" for f in _FIELDS) + " FROM compliance_rows)")

COERCE_NUMERIC = _RAW_TEXT + "\nSELECT row_id, " + ", ".join(f"{_num(m)} AS {m}" for m in _MEASURES) + " FROM raw"

PARSE_DATE = _RAW_TEXT + f"\nSELECT row_id, {_date('date')} AS date FROM raw"

MONTH_FLOOR = _RAW_TEXT + f"\nSELECT row_id, CAST(date_trunc('month', {_date('date')}) AS DATE) AS month FROM raw"

_RAW_TYPED = _RAW_TEXT + ",\nt AS (SELECT row_id, " + ", ".join(f"{_num(m)} AS {m}" for m in _MEASURES) + " FROM raw)"

GUARDED_RATE = _RAW_TYPED + """
SELECT row_id,
       CASE WHEN grievance_total > 0 AND grievance_redressed IS NOT NULL
            THEN grievance_redressed / grievance_total * 100 END AS grievance_redress_rate,
       CASE WHEN consultations_planned > 0 AND consultations_held IS NOT NULL
            THEN consultations_held / consultations_planned * 100 END AS consultation_completion_rate
FROM t"""

COMPOSITE_SCORE = _RAW_TYPED + """
SELECT row_id, (environmental_score + safeguard_compliance + ohs_compliance) / 3 AS overall_compliance FROM t"""

NATIONAL_SUMMARY = RECORDS_CTE + """
SELECT avg(environmental_score) AS avg_environmental_score, avg(safeguard_compliance) AS avg_safeguard_compliance,
       avg(ohs_compliance) AS avg_ohs_compliance, avg(overall_compliance) AS avg_overall_compliance,
       coalesce(sum(grievance_total), 0) AS total_grievances,
       coalesce(sum(grievance_redressed), 0) AS total_grievances_redressed,
       CASE WHEN coalesce(sum(grievance_total), 0) <> 0
            THEN coalesce(sum(grievance_redressed), 0) / sum(grievance_total) * 100 END AS national_grievance_redress_rate,
       coalesce(sum(consultations_held), 0) AS total_consultations_held,
       coalesce(sum(consultations_planned), 0) AS total_consultations_planned,
       CASE WHEN coalesce(sum(consultations_planned), 0) <> 0
            THEN coalesce(sum(consultations_held), 0) / sum(consultations_planned) * 100 END AS national_consultation_rate
FROM records"""

NATIONAL_REPORT_TABLE = f"""
SELECT avg_environmental_score AS "Environmental Score (%)", avg_safeguard_compliance AS "Safeguard Compliance (%)",
       avg_ohs_compliance AS "OHS Compliance (%)", avg_overall_compliance AS "Overall Compliance (%)",
       national_grievance_redress_rate AS "Grievance Redress Rate (%)", national_consultation_rate AS "Consultation Rate (%)"
FROM ({NATIONAL_SUMMARY})"""

CITY_SUMMARY = RECORDS_CTE + _CITY + "\nSELECT * FROM city"

MONTHLY_TRENDS = RECORDS_CTE + """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, avg(environmental_score) AS avg_environmental_score
FROM records GROUP BY ALL"""

NATIONAL_MONTHLY = RECORDS_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(environmental_score) AS national_avg_score
FROM records GROUP BY ALL"""

DISPARITY_RANGE = RECORDS_CTE + _CITY + """
SELECT max(avg_overall_compliance) - min(avg_overall_compliance) AS score_range FROM city"""

_EXTREMES = """,
extremes AS (
  SELECT 'lowest' AS extreme, city, avg_overall_compliance FROM city
  WHERE avg_overall_compliance = (SELECT min(avg_overall_compliance) FROM city)
  UNION ALL
  SELECT 'highest' AS extreme, city, avg_overall_compliance FROM city
  WHERE avg_overall_compliance = (SELECT max(avg_overall_compliance) FROM city)
)"""

EXTREME_GROUPS = RECORDS_CTE + _CITY + _EXTREMES + "\nSELECT * FROM extremes"

BELOW_THRESHOLD = RECORDS_CTE + _CITY + f"""
SELECT city, avg_overall_compliance FROM city WHERE avg_overall_compliance < {_OVERALL_T}"""

COMPLIANCE_FLAGS = RECORDS_CTE + _CITY + f"""
SELECT city, avg_overall_compliance,
       CASE WHEN avg_overall_compliance >= {_OVERALL_T} THEN 'Compliant'
            WHEN avg_overall_compliance < {_OVERALL_T} THEN 'Below Threshold' END AS compliance_status,
       grievance_redress_rate,
       grievance_redress_rate >= {_GRIEVANCE_T} AS grievance_target_met
FROM city"""

CITY_RANKING = RECORDS_CTE + _CITY + """
SELECT CAST(row_number() OVER (ORDER BY avg_overall_compliance DESC NULLS LAST, city ASC) AS INTEGER) AS position, *
FROM city"""

ORDER_BY_METRIC = RECORDS_CTE + _CITY + """
SELECT city,
       CAST(row_number() OVER (ORDER BY avg_overall_compliance ASC NULLS LAST, city ASC) AS INTEGER) AS overall_position,
       CAST(row_number() OVER (ORDER BY grievance_redress_rate ASC NULLS LAST, city ASC) AS INTEGER) AS grievance_position
FROM city"""

KEY_FINDINGS = RECORDS_CTE + _CITY + _EXTREMES + f""",
findings AS (
  SELECT 'national_average' AS finding, CAST(NULL AS VARCHAR) AS city, avg(overall_compliance) AS value FROM records
  UNION ALL
  SELECT 'range', NULL, max(avg_overall_compliance) - min(avg_overall_compliance) FROM city
  UNION ALL
  SELECT extreme, city, avg_overall_compliance FROM extremes
  UNION ALL
  SELECT 'below_threshold', city, avg_overall_compliance FROM city WHERE avg_overall_compliance < {_OVERALL_T}
)
SELECT finding, city, round(CAST(value AS DECIMAL(38, 10)), 1)::DOUBLE AS value FROM findings"""

DISTINCT_KEYS = RECORDS_CTE + """,
firsts AS (SELECT city, min(row_id) AS first_row FROM records WHERE city IS NOT NULL GROUP BY city)
SELECT (SELECT string_agg(city, ', ' ORDER BY first_row) FROM firsts) AS cities,
       (SELECT list(DISTINCT CAST("Year" AS INTEGER) ORDER BY CAST("Year" AS INTEGER))
          FROM observations WHERE "Year" IS NOT NULL) AS years"""

DATASET_PROFILE = RECORDS_CTE + """
SELECT (SELECT count(*) FROM records) AS n_records,
       (SELECT count(DISTINCT city) FROM records) AS n_cities,
       (SELECT count(*) FROM observations) AS n_observations,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'observations')
         AS n_observation_columns,
       (SELECT min("Year") FROM observations) AS min_year,
       (SELECT max("Year") FROM observations) AS max_year,
       (SELECT count(*) FROM observations WHERE "Year" <= 2020) AS n_train,
       (SELECT count(*) FROM observations WHERE "Year" IN (2019, 2020)) AS n_validation,
       (SELECT count(*) FROM observations WHERE "Year" BETWEEN 2021 AND 2025) AS n_test"""

_BAD_NUMBER = " OR ".join(f"({m} IS NOT NULL AND NOT regexp_full_match({m}, '{_NUMBER}'))" for m in _MEASURES)

UPLOAD_COMPLETENESS_CHECK = f"WITH {_MANIFEST},\n{_LINES}" + f""",
quality AS (
  SELECT file_id, row_id,
         coalesce(date IS NOT NULL AND ({_date('date')}) IS NULL, false) AS bad_date,
         coalesce({_BAD_NUMBER}, false) AS bad_number
  FROM lines
),
per_file AS (
  SELECT file_id, count(*) AS received_lines, count(*) FILTER (WHERE bad_date) AS bad_dates,
         count(*) FILTER (WHERE bad_number) AS bad_numbers
  FROM quality GROUP BY file_id
),
delivered AS (SELECT file_id, count(*) AS n FROM compliance_rows GROUP BY file_id)
SELECT m.file_id, m.site_code, CAST(m.line_count - 1 AS BIGINT) AS expected_lines,
       coalesce(p.received_lines, 0) AS received_lines,
       coalesce(d.n, 0) - coalesce(p.received_lines, 0) AS repeated_deliveries,
       coalesce(p.bad_dates, 0) AS bad_dates, coalesce(p.bad_numbers, 0) AS bad_numbers,
       coalesce(p.received_lines, 0) = m.line_count - 1 AS complete, m.superseded
FROM manifest m LEFT JOIN per_file p ON m.file_id = p.file_id LEFT JOIN delivered d ON m.file_id = d.file_id"""

COMPLIANCE_REPORT_JOB = RECORDS_CTE + _CITY + f"""
SELECT CAST(row_number() OVER (ORDER BY avg_overall_compliance DESC NULLS LAST, city ASC) AS INTEGER) AS position,
       *,
       CASE WHEN avg_overall_compliance >= {_OVERALL_T} THEN 'Compliant'
            WHEN avg_overall_compliance < {_OVERALL_T} THEN 'Below Threshold' END AS status
FROM city"""

COMPLIANCE_STREAM_INGEST = RECORDS_CTE + """,
arrivals AS (SELECT row_id, min(ingested_at) AS ingested_at FROM compliance_rows GROUP BY row_id)
SELECT a.* EXCLUDE (superseded), CAST(r.ingested_at AS TIMESTAMP) AS ingested_at
FROM all_records a JOIN arrivals r ON a.row_id = r.row_id"""

COMPLIANCE_MONTHLY_STREAM = RECORDS_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(environmental_score) AS national_avg_score,
       count(*) AS n_records
FROM all_records GROUP BY ALL"""

REPORT_TABLES = RECORDS_CTE + _CITY + """
SELECT CAST(row_number() OVER (ORDER BY avg_overall_compliance DESC NULLS LAST, city ASC) AS INTEGER) AS position,
       city AS "City", avg_environmental_score AS "Env Score", avg_safeguard_compliance AS "Safeguard",
       avg_ohs_compliance AS "OHS", avg_overall_compliance AS "Overall", grievance_redress_rate AS "Grievance Rate",
       consultation_completion_rate AS "Consultation Rate"
FROM city"""

REGION_SUMMARY = RECORDS_CTE + """
SELECT s.region_name, count(DISTINCT u.site_code) AS n_sites, count(*) AS n_records,
       avg(r.environmental_score) AS avg_environmental_score, avg(r.overall_compliance) AS avg_overall_compliance,
       CASE WHEN coalesce(sum(r.grievance_total), 0) <> 0
            THEN coalesce(sum(r.grievance_redressed), 0) / sum(r.grievance_total) * 100 END AS grievance_redress_rate,
       CASE WHEN coalesce(sum(r.consultations_planned), 0) <> 0
            THEN coalesce(sum(r.consultations_held), 0) / sum(r.consultations_planned) * 100 END AS consultation_rate
FROM records r LEFT JOIN upload_files u ON r.file_id = u.file_id LEFT JOIN sites s ON u.site_code = s.site_code
GROUP BY s.region_name"""

LATE_ARRIVAL_REPORT = f"WITH {_MANIFEST},\n{_LINES}" + f""",
arrivals AS (SELECT row_id, min(ingested_at) AS arrived FROM compliance_rows GROUP BY row_id),
dated AS (
  SELECT l.file_id, l.row_id,
         date_diff('day', {_date('l.date')}, CAST(a.arrived AT TIME ZONE 'UTC' AS DATE)) AS delay
  FROM lines l JOIN arrivals a ON l.row_id = a.row_id
),
per_file AS (
  SELECT file_id, count(*) AS n_lines, count(delay) AS n_dated, count(*) FILTER (WHERE delay > 30) AS n_late,
         max(delay) AS max_delay_days
  FROM dated GROUP BY file_id
)
SELECT u.file_id, u.site_code, coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_dated, 0) AS n_dated,
       coalesce(p.n_late, 0) AS n_late, CAST(p.max_delay_days AS INTEGER) AS max_delay_days
FROM upload_files u LEFT JOIN per_file p ON u.file_id = p.file_id"""

THRESHOLD_BREACHES = RECORDS_CTE + """,
measured AS (
  SELECT city, 'environmental_impact_score' AS metric, overall_compliance AS v FROM records
  UNION ALL SELECT city, 'safeguard_compliance_rate', safeguard_compliance FROM records
  UNION ALL SELECT city, 'grievance_redress_rate', grievance_redress_rate FROM records
  UNION ALL SELECT city, 'community_consultation_score', consultation_completion_rate FROM records
)
SELECT m.city, m.metric, t.minimum, count(m.v) AS measured_records,
       count(*) FILTER (WHERE m.v < t.minimum) AS below_records,
       CASE WHEN count(m.v) > 0 THEN (count(*) FILTER (WHERE m.v < t.minimum)) / count(m.v) * 100 END AS below_pct
FROM measured m JOIN thresholds t ON m.metric = t.metric
GROUP BY m.city, m.metric, t.minimum"""

REPORTING_GAPS = RECORDS_CTE + """,
months AS (SELECT DISTINCT city, CAST(date_trunc('month', date) AS DATE) AS month FROM records WHERE date IS NOT NULL),
span AS (SELECT city, min(month) AS first_month, max(month) AS last_month FROM months GROUP BY city),
calendar AS (
  SELECT city, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT c.city, c.month FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.city IS NOT DISTINCT FROM c.city AND m.month = c.month)"""

UPLOAD_REVISION_REPORT = RECORDS_CTE + f""",
versions AS (SELECT file_id, lag(file_id) OVER (PARTITION BY file_path ORDER BY uploaded_at, file_id) AS previous_file_id FROM upload_files),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, date, {', '.join(_MEASURES)} ORDER BY row_id) AS copy FROM all_records
),
kept AS (
  SELECT v.file_id, count(*) AS n FROM versions v JOIN numbered a ON a.file_id = v.file_id
  JOIN numbered b ON b.file_id = v.previous_file_id AND b.copy = a.copy AND b.date IS NOT DISTINCT FROM a.date
       AND {' AND '.join(f'b.{m} IS NOT DISTINCT FROM a.{m}' for m in _MEASURES)}
  GROUP BY v.file_id
),
sizes AS (SELECT file_id, count(*) AS n, avg(overall_compliance) AS score FROM all_records GROUP BY file_id)
SELECT v.file_id, v.previous_file_id, coalesce(k.n, 0) AS lines_kept, coalesce(a.n, 0) - coalesce(k.n, 0) AS lines_added,
       coalesce(b.n, 0) - coalesce(k.n, 0) AS lines_removed, b.score AS overall_before, a.score AS overall_after
FROM versions v LEFT JOIN kept k ON k.file_id = v.file_id LEFT JOIN sizes a ON a.file_id = v.file_id
     LEFT JOIN sizes b ON b.file_id = v.previous_file_id
WHERE v.previous_file_id IS NOT NULL"""

BREACH_STREAKS = RECORDS_CTE + """,
months AS (
  SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, avg(overall_compliance) AS figure, sum(overall_compliance) AS total,
         count(overall_compliance) AS n
  FROM records WHERE date IS NOT NULL GROUP BY ALL HAVING count(overall_compliance) > 0
),
marked AS (
  SELECT m.*, figure < t.minimum AS breach, max(month) OVER (PARTITION BY city) AS latest,
         lag(month) OVER w IS DISTINCT FROM CAST(month - INTERVAL 1 MONTH AS DATE) OR NOT lag(figure < t.minimum) OVER w AS starts
  FROM months m, thresholds t WHERE t.metric = 'environmental_impact_score' WINDOW w AS (PARTITION BY city ORDER BY month)
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY city ORDER BY month) AS run FROM marked WHERE breach)
SELECT city, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS n_months,
       sum(total) / sum(n) AS avg_overall_compliance, max(month) = any_value(latest) AS ongoing
FROM runs GROUP BY city, run"""
