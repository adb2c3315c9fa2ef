"""Compliance roll-up jobs over the uploaded lines in a folder of tables.

Inputs: ``compliance_rows`` (delivered lines), ``upload_files`` (the manifest),
``sites`` (site labels) and ``thresholds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.config import ComplianceConfig
from gaugeworks.operators import compliance as ops
from gaugeworks.operators.profile import dataset_profile as profile_op
from gaugeworks.operators.profile import distinct_keys as distinct_keys_op
from gaugeworks.session import output_dir
from gaugeworks.sources import uploads
from gaugeworks.sources.sinks import read_csv, write_csv, write_run_scoped
from gaugeworks.sources.tables import read_table

LINE_COLUMNS = ("row_id", "file_id", "line_no", "city", "date", "environmental_score", "safeguard_compliance",
                "ohs_compliance", "grievance_redressed", "grievance_total", "consultations_held",
                "consultations_planned", "remarks", "ingested_at")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = read_table(spark, tables_dir, "compliance_rows")
    files = read_table(spark, tables_dir, "upload_files")
    sites = read_table(spark, tables_dir, "sites")
    return rows, files, sites


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated compliance records, built lazily from the uploaded lines."""
    return uploads.compliance_records(*_inputs(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.city_summary(records(spark, tables_dir))


def _thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "thresholds")


def tagged_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded line once, fields matched by its file's header, tagged with the site label."""
    return uploads.tagged_lines(*_inputs(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All uploaded files stacked by column name: city and remarks fields and header width per line."""
    rows, files, _ = _inputs(spark, tables_dir)
    return uploads.union_sources(rows, files)


def _distinct_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered line once (all files), with its date and measure fields trimmed."""
    from gaugeworks.functions.text import clean_field
    rows = read_table(spark, tables_dir, "compliance_rows")
    return rows.select("row_id", *[clean_field(f).alias(f) for f in uploads.TEXT_FIELDS]).distinct()


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven measure fields of every distinct line as doubles; bad text becomes null."""
    from gaugeworks.functions.text import to_number
    return _distinct_text(spark, tables_dir).select("row_id", *[to_number(m).alias(m) for m in uploads.MEASURES])


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record date of every distinct line from its leading year-month-day text."""
    from gaugeworks.functions.text import parse_ymd_date
    return _distinct_text(spark, tables_dir).select("row_id", parse_ymd_date("date").alias("date"))


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.typed_columns(_distinct_text(spark, tables_dir).withColumn("file_id", F.lit(None).cast("bigint"))
                                 .withColumn("city", F.lit(None).cast("string")))


def guarded_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level grievance redress and consultation completion rates of every distinct line."""
    return _typed_lines(spark, tables_dir).select("row_id", "grievance_redress_rate", "consultation_completion_rate")


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level overall compliance of every distinct line."""
    return _typed_lines(spark, tables_dir).select("row_id", "overall_compliance")


def month_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day of the month of every distinct line's parsed date."""
    from gaugeworks.functions.compliance import month_floor as floor
    return _typed_lines(spark, tables_dir).select("row_id", floor("date").alias("month"))


def compliance_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the consolidated table, replace its previous version, and return it as written."""
    path = output_dir(spark, "compliance", "consolidated_city_data")
    records(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def national_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One national row of means, totals and ratio-of-totals rates."""
    return ops.national_summary(records(spark, tables_dir))


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city means of scores and of row rates."""
    return _summary(spark, tables_dir)


def monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean environmental score per city and month."""
    return ops.monthly_trends(records(spark, tables_dir))


def national_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean environmental score per month over all records."""
    return ops.national_monthly(records(spark, tables_dir))


def disparity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread between the best and worst city mean overall compliance."""
    return ops.disparity_range(_summary(spark, tables_dir))


def extreme_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest cities on mean overall compliance, with ties."""
    return ops.extreme_groups(_summary(spark, tables_dir))


def below_threshold(spark: SparkSession, tables_dir: str, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Cities strictly below the environmental impact threshold."""
    return ops.below_threshold(_summary(spark, tables_dir), _thresholds(spark, tables_dir), cfg)


def compliance_flags(spark: SparkSession, tables_dir: str, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Per-city overall status and grievance target flags."""
    return ops.compliance_flags(_summary(spark, tables_dir), _thresholds(spark, tables_dir), cfg)


def city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City summary with its position, best first."""
    return ops.city_ranking(_summary(spark, tables_dir))


def order_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending chart positions of cities by overall compliance and by grievance rate."""
    return ops.order_by_metric(_summary(spark, tables_dir))


def key_findings(spark: SparkSession, tables_dir: str, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Headline findings rounded to one decimal."""
    recs = records(spark, tables_dir)
    return ops.key_findings(ops.national_summary(recs), ops.city_summary(recs), _thresholds(spark, tables_dir), cfg)


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compliance per region of sites: means over records and ratio-of-totals rates."""
    rows, files, sites = _inputs(spark, tables_dir)
    return ops.region_summary(uploads.compliance_records(rows, files, sites), files, sites)


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city ranking table under display labels, as printed in the roll-up report."""
    return ops.city_table(_summary(spark, tables_dir))


def national_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national headline figures under display labels."""
    return ops.national_table(ops.national_summary(records(spark, tables_dir)))


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities in order of first appearance and the sorted observation years."""
    return distinct_keys_op(records(spark, tables_dir), _observations(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size profile of the compliance records and the observations."""
    return profile_op(records(spark, tables_dir), _observations(spark, tables_dir))


def upload_completeness_check(spark: SparkSession, tables_dir: str, *, quarantine_path: str | None = None) -> DataFrame:
    """Validation report per uploaded file; lines with a bad date or number go to a quarantine table.

    The quarantined lines stay in the main outputs; the side table only lists
    them for follow-up.
    """
    rows, files, _ = _inputs(spark, tables_dir)
    manifest = uploads.upload_manifest(files)
    lines = uploads.delivered_lines(rows, manifest)
    # Quality flags per delivered row; copies of a line are exact, so they share their flags.
    flagged = uploads.line_quality(lines.select("row_id", "file_id", *uploads.TEXT_FIELDS))
    quarantine_path = quarantine_path or output_dir(spark, "compliance", "quarantined_lines")
    # Only flagged lines carry their text through a shuffle, to drop their copies.
    flagged.where(F.col("bad_date") | F.col("bad_number")).distinct().write.mode("overwrite").parquet(quarantine_path)
    # One row per line with its number of copies; the partial aggregate runs before the shuffle.
    per_line = flagged.groupBy("file_id", "row_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("bad_date").alias("bad_date"),
        F.max("bad_number").alias("bad_number"),
    )
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum("_copies").alias("_delivered"),
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_number").alias("bad_numbers"),
    )
    out = manifest.select("file_id", "site_code", "line_count", "superseded").join(per_file, "file_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "site_code",
        (F.col("line_count") - 1).cast("bigint").alias("expected_lines"),
        received.alias("received_lines"),
        (F.coalesce(F.col("_delivered"), F.lit(0)) - received).cast("bigint").alias("repeated_deliveries"),
        F.coalesce(F.col("bad_dates"), F.lit(0)).cast("bigint").alias("bad_dates"),
        F.coalesce(F.col("bad_numbers"), F.lit(0)).cast("bigint").alias("bad_numbers"),
        (received == (F.col("line_count") - 1)).alias("complete"),
        F.col("superseded"),
    )


def compliance_report_job(spark: SparkSession, tables_dir: str, *, run_id: str = "default",
                          out_dir: str | None = None, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Whole roll-up from uploaded lines to saved tables; returns the ranked city summary with status.

    Writes ``consolidated_city_data``, ``national_summary`` and
    ``city_level_summary`` as headed CSV under ``run_id=<run_id>``, replacing
    only that run's earlier outputs, so a rerun after a stop leaves the same
    tables. The consolidated records are written first and the summaries are
    read from that written table, which cuts the lineage back to the raw lines.
    """
    out_dir = out_dir or output_dir(spark, "compliance_report")
    rows, files, sites = _inputs(spark, tables_dir)
    recs = uploads.compliance_records(rows, files, sites)
    stage = f"{out_dir}/_stage/records/run_id={run_id}"
    recs.write.mode("overwrite").parquet(stage)
    recs = spark.read.parquet(stage)
    summary = ops.city_summary(recs)
    csv = {"header": "true", "nullValue": "NA", "escape": '"', "dateFormat": "yyyy-MM-dd"}
    write_run_scoped(recs, f"{out_dir}/consolidated_city_data", run_id, fmt="csv", **csv)
    write_run_scoped(ops.national_summary(recs), f"{out_dir}/national_summary", run_id, fmt="csv", **csv)
    write_run_scoped(summary, f"{out_dir}/city_level_summary", run_id, fmt="csv", **csv)
    return ops.ranked_report(summary, _thresholds(spark, tables_dir), cfg)


def csv_sink(spark: SparkSession, tables_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Overwrite the three result tables as headed CSV (missing written as NA) and read them back.

    Returns one row per table with the rows written and the rows and null
    cells read back, as a round-trip check of the files.
    """
    out_dir = out_dir or output_dir(spark, "compliance_csv")
    recs = records(spark, tables_dir)
    tables = {
        "consolidated_city_data": recs,
        "national_summary": ops.national_summary(recs),
        "city_level_summary": ops.city_summary(recs),
    }
    parts = []
    for name, df in tables.items():
        path = write_csv(df, f"{out_dir}/{name}")
        back = read_csv(spark, path, df.schema.simpleString()[len("struct<"):-1].replace(":", " "))
        nulls = sum((F.col(c).isNull().cast("bigint") for c in back.columns), F.lit(0).cast("bigint"))
        parts.append(back.agg(F.count(F.lit(1)).alias("rows_read"), F.sum(nulls).alias("null_cells"))
                     .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows_read",
                             F.coalesce("null_cells", F.lit(0)).alias("null_cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(spark: SparkSession, tables_dir: str, *, late_after_days: int = 30) -> DataFrame:
    """Per uploaded file: its distinct lines, lines with a parsed date, lines that arrived more than
    ``late_after_days`` days after their record date, and the longest delay in days.

    A line delivered more than once counts once, at its first arrival.
    """
    from gaugeworks.functions.text import parse_ymd_date
    rows, files, _ = _inputs(spark, tables_dir)
    lines = uploads.delivered_lines(rows, uploads.upload_manifest(files), keep=("ingested_at",))
    first = lines.groupBy("row_id", "file_id", "date").agg(F.min("ingested_at").alias("arrived"))
    # Arrival day in UTC from epoch seconds, so the result does not depend on the session time zone.
    arrived_day = F.floor(F.col("arrived").cast("long") / 86400)
    delay = arrived_day - F.datediff(parse_ymd_date("date"), F.lit("1970-01-01").cast("date"))
    per_file = first.withColumn("_delay", delay).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("_delay").alias("n_dated"),
        F.count_if(F.col("_delay") > late_after_days).alias("n_late"),
        F.max("_delay").alias("max_delay_days"),
    )
    return files.select("file_id", "site_code").join(per_file, "file_id", "left").select(
        "file_id", "site_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_dated", "n_late")],
        F.col("max_delay_days").cast("int").alias("max_delay_days"))


def threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and threshold metric, how many records fall strictly below the metric's minimum."""
    return ops.threshold_breaches(records(spark, tables_dir), _thresholds(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without any dated record for a city, inside the span of its dated records."""
    return ops.reporting_gaps(records(spark, tables_dir))
