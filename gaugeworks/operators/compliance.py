"""Aggregations, rankings and findings of the compliance roll-up.

All of them run over consolidated records (``sources.uploads.compliance_records``)
or over the per-city summary derived from them. Record-level aggregates are
partial and final hash aggregates, so a site that holds a large share of the
rows is combined map-side before the shuffle. Per-city outputs have one row
per site label, and the site list is a small fixed table, so the rankings over
them run on bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.config import SCORES, THRESHOLD_MEASURES, ComplianceConfig
from gaugeworks.functions.compliance import month_floor

CITY_SUMMARY_COLUMNS = (
    "city", "avg_environmental_score", "avg_safeguard_compliance", "avg_ohs_compliance",
    "avg_overall_compliance", "grievance_redress_rate", "consultation_completion_rate",
)


def _sum0(c: str) -> F.Column:
    """Sum that skips nulls and is 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def national_summary(records: DataFrame) -> DataFrame:
    """One row: means over all records, four totals and two national rates as ratios of totals.

    Means are over records (not over cities). Totals include rows whose
    denominator is zero. A zero total gives a null rate.
    """
    agg = records.agg(
        *[F.avg(s).alias(f"avg_{s}") for s in SCORES],
        F.avg("overall_compliance").alias("avg_overall_compliance"),
        _sum0("grievance_total").alias("total_grievances"),
        _sum0("grievance_redressed").alias("total_grievances_redressed"),
        _sum0("consultations_held").alias("total_consultations_held"),
        _sum0("consultations_planned").alias("total_consultations_planned"),
    )

    def ratio(num: str, den: str) -> F.Column:
        return F.when(F.col(den) != 0, F.col(num) / F.col(den) * 100.0)

    return agg.select(
        "avg_environmental_score", "avg_safeguard_compliance", "avg_ohs_compliance", "avg_overall_compliance",
        "total_grievances", "total_grievances_redressed",
        ratio("total_grievances_redressed", "total_grievances").alias("national_grievance_redress_rate"),
        "total_consultations_held", "total_consultations_planned",
        ratio("total_consultations_held", "total_consultations_planned").alias("national_consultation_rate"),
    )


def city_summary(records: DataFrame) -> DataFrame:
    """Per city: means of the scores and of the overall score, and means of the row rates.

    The rates are unweighted means of row-level rates, not ratios of sums; the
    overall mean covers only rows with all three scores. City text is compared
    exactly.
    """
    return records.groupBy("city").agg(
        *[F.avg(s).alias(f"avg_{s}") for s in SCORES],
        F.avg("overall_compliance").alias("avg_overall_compliance"),
        F.avg("grievance_redress_rate").alias("grievance_redress_rate"),
        F.avg("consultation_completion_rate").alias("consultation_completion_rate"),
    )


def monthly_trends(records: DataFrame) -> DataFrame:
    """Mean environmental score per city and calendar month; a null date forms its own month."""
    return records.groupBy("city", month_floor("date").alias("month")).agg(
        F.avg("environmental_score").alias("avg_environmental_score"))


def national_monthly(records: DataFrame) -> DataFrame:
    """Mean environmental score per calendar month over all records; null dates form one row."""
    return records.groupBy(month_floor("date").alias("month")).agg(
        F.avg("environmental_score").alias("national_avg_score"))


def disparity_range(summary: DataFrame, metric: str = "avg_overall_compliance") -> DataFrame:
    """Highest minus lowest city mean; cities with a null mean are ignored (one row)."""
    return summary.agg((F.max(metric) - F.min(metric)).alias("score_range"))


def extreme_groups(summary: DataFrame, metric: str = "avg_overall_compliance", key: str = "city") -> DataFrame:
    """Cities at the minimum (``lowest``) and at the maximum (``highest``), keeping all ties.

    The one-row min/max aggregate is joined back on equality, which is an
    equi-join on the metric value; a single city appears under both extremes.
    """
    bounds = summary.agg(F.min(metric).alias("lowest"), F.max(metric).alias("highest"))
    ext = bounds.select(F.explode(F.array(
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("_value")),
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("_value")),
    )).alias("e")).select("e.extreme", "e._value").where(F.col("_value").isNotNull())
    hits = summary.select(key, metric).where(F.col(metric).isNotNull())
    # ``ext`` has at most two rows.
    return hits.join(F.broadcast(ext), hits[metric] == ext["_value"], "inner").select("extreme", key, metric)


def threshold_value(thresholds: DataFrame | None, metric: str, default: float) -> float:
    """The ``minimum`` of a named metric in the thresholds table, or the default when it is absent.

    The thresholds table is a handful of configuration rows, so this single
    scalar is read on the driver and enters the plans as a literal.
    """
    if thresholds is None:
        return float(default)
    row = thresholds.where(F.col("metric") == metric).agg(F.min("minimum").alias("t")).first()
    return float(default) if row is None or row["t"] is None else float(row["t"])


def below_threshold(summary: DataFrame, thresholds: DataFrame, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Cities whose unrounded mean overall compliance is strictly below the threshold."""
    t = threshold_value(thresholds, cfg.overall_metric, cfg.overall_default)
    return summary.where(F.col("avg_overall_compliance") < F.lit(t)).select("city", "avg_overall_compliance")


def compliance_status(metric: F.Column, threshold: F.Column) -> F.Column:
    """``Compliant`` at or above the threshold, ``Below Threshold`` under it, null for a null metric."""
    return F.when(metric >= threshold, F.lit("Compliant")).when(metric < threshold, F.lit("Below Threshold"))


def compliance_flags(summary: DataFrame, thresholds: DataFrame, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Per city: overall status against the impact threshold and whether the grievance target is met."""
    overall = threshold_value(thresholds, cfg.overall_metric, cfg.overall_default)
    grievance = threshold_value(thresholds, cfg.grievance_metric, cfg.grievance_default)
    return summary.select(
        "city", "avg_overall_compliance",
        compliance_status(F.col("avg_overall_compliance"), F.lit(overall)).alias("compliance_status"),
        "grievance_redress_rate",
        (F.col("grievance_redress_rate") >= F.lit(grievance)).alias("grievance_target_met"),
    )


def _position(order: F.Column, key: str = "city") -> F.Column:
    # Global order over per-city rows: one row per site label, a small table.
    return F.row_number().over(Window.orderBy(order, F.col(key).asc()))


def city_ranking(summary: DataFrame, metric: str = "avg_overall_compliance") -> DataFrame:
    """City summary with ``position`` 1..n: metric descending, nulls last, ties by city."""
    return summary.select(
        _position(F.col(metric).desc_nulls_last()).alias("position"), *CITY_SUMMARY_COLUMNS)


def order_by_metric(summary: DataFrame) -> DataFrame:
    """Chart order of cities: ascending positions by overall compliance and by grievance rate."""
    return summary.select(
        "city",
        _position(F.col("avg_overall_compliance").asc_nulls_last()).alias("overall_position"),
        _position(F.col("grievance_redress_rate").asc_nulls_last()).alias("grievance_position"),
    )


def round_half_away(c: F.Column, digits: int = 1) -> F.Column:
    """Round half away from zero on the decimal value (Spark's ``round``)."""
    return F.round(c, digits)


def key_findings(national: DataFrame, summary: DataFrame, thresholds: DataFrame,
                 cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Headline findings as ``(finding, city, value)`` rows, values rounded to one decimal.

    National mean, city range, highest and lowest cities (all ties) and the
    cities below the threshold. The summaries that feed it stay unrounded.
    """
    nocity = F.lit(None).cast("string")
    parts = [
        national.select(F.lit("national_average").alias("finding"), nocity.alias("city"),
                        F.col("avg_overall_compliance").alias("value")),
        disparity_range(summary).select(F.lit("range").alias("finding"), nocity.alias("city"),
                                        F.col("score_range").alias("value")),
        extreme_groups(summary).select(F.col("extreme").alias("finding"), "city",
                                       F.col("avg_overall_compliance").alias("value")),
        below_threshold(summary, thresholds, cfg).select(F.lit("below_threshold").alias("finding"), "city",
                                                         F.col("avg_overall_compliance").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("finding", "city", round_half_away(F.col("value"), 1).alias("value"))


def ranked_report(summary: DataFrame, thresholds: DataFrame, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Ranked city summary with the impact threshold status, as the roll-up's returned table."""
    t = threshold_value(thresholds, cfg.overall_metric, cfg.overall_default)
    return city_ranking(summary).select(
        "position", *CITY_SUMMARY_COLUMNS,
        compliance_status(F.col("avg_overall_compliance"), F.lit(t)).alias("status"),
    )


# Display labels of the national table, in print order.
NATIONAL_LABELS = (
    ("avg_environmental_score", "Environmental Score (%)"),
    ("avg_safeguard_compliance", "Safeguard Compliance (%)"),
    ("avg_ohs_compliance", "OHS Compliance (%)"),
    ("avg_overall_compliance", "Overall Compliance (%)"),
    ("national_grievance_redress_rate", "Grievance Redress Rate (%)"),
    ("national_consultation_rate", "Consultation Rate (%)"),
)

# Display labels of the city ranking table, in print order.
CITY_LABELS = (
    ("city", "City"),
    ("avg_environmental_score", "Env Score"),
    ("avg_safeguard_compliance", "Safeguard"),
    ("avg_ohs_compliance", "OHS"),
    ("avg_overall_compliance", "Overall"),
    ("grievance_redress_rate", "Grievance Rate"),
    ("consultation_completion_rate", "Consultation Rate"),
)


def national_table(national: DataFrame) -> DataFrame:
    """The national summary's six headline figures under their display labels."""
    return national.select(*[F.col(c).alias(label) for c, label in NATIONAL_LABELS])


def city_table(summary: DataFrame) -> DataFrame:
    """The city ranking under display labels, with its position (best overall compliance first)."""
    ranked = city_ranking(summary)
    return ranked.select("position", *[F.col(c).alias(label) for c, label in CITY_LABELS])


def region_summary(records: DataFrame, upload_files: DataFrame, sites: DataFrame) -> DataFrame:
    """Per region of sites: sites and records counted, mean scores over records, and regional
    rates as ratios of totals (like the national summary, one level down).

    A record's region comes from its file's site. Sites and the manifest are
    small lookups joined behind a size check; the aggregate is partial/final.
    """
    from gaugeworks.operators.joins import bounded_broadcast
    site_region = upload_files.select("file_id", "site_code").join(
        bounded_broadcast(sites.select("site_code", "region_name")), "site_code", "left")
    r = records.join(bounded_broadcast(site_region), "file_id", "left")
    agg = r.groupBy("region_name").agg(
        F.countDistinct("site_code").alias("n_sites"),
        F.count(F.lit(1)).alias("n_records"),
        F.avg("environmental_score").alias("avg_environmental_score"),
        F.avg("overall_compliance").alias("avg_overall_compliance"),
        _sum0("grievance_redressed").alias("_red"), _sum0("grievance_total").alias("_tot"),
        _sum0("consultations_held").alias("_held"), _sum0("consultations_planned").alias("_plan"),
    )
    return agg.select(
        "region_name", "n_sites", "n_records", "avg_environmental_score", "avg_overall_compliance",
        F.when(F.col("_tot") != 0, F.col("_red") / F.col("_tot") * 100.0).alias("grievance_redress_rate"),
        F.when(F.col("_plan") != 0, F.col("_held") / F.col("_plan") * 100.0).alias("consultation_rate"),
    )


def threshold_breaches(records: DataFrame, thresholds: DataFrame,
                       measures: tuple[tuple[str, str], ...] = THRESHOLD_MEASURES) -> DataFrame:
    """Per city and threshold metric: records with a value, records strictly below the minimum, their share.

    Every threshold in the table is applied at record level, each to its own
    measure. The minimums are read on the driver: ``metric`` is unique in the
    thresholds table, so at most ``len(measures)`` rows come back. All metrics
    are counted in one grouped pass over the records (partial aggregation
    before the shuffle), and the small per-city result is turned long.
    A metric missing from the thresholds table is left out.
    """
    wanted = dict(measures)
    mins = {r["metric"]: float(r["minimum"]) for r in
            thresholds.where(F.col("metric").isin(*wanted)).select("metric", "minimum").collect()}
    applied = [(m, wanted[m], mins[m]) for m, _ in measures if m in mins]
    if not applied:
        return records.sparkSession.createDataFrame(
            [], "city string, metric string, minimum double, measured_records bigint, "
                "below_records bigint, below_pct double")
    aggs = []
    for i, (_, col, t) in enumerate(applied):
        aggs += [F.count(col).alias(f"n{i}"), F.count_if(F.col(col) < F.lit(t)).alias(f"b{i}")]
    per_city = records.groupBy("city").agg(*aggs)
    long = per_city.select("city", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(t).alias("minimum"),
                 F.col(f"n{i}").alias("measured_records"), F.col(f"b{i}").alias("below_records"))
        for i, (m, _, t) in enumerate(applied)])))
    return long.withColumn("below_pct", F.when(F.col("measured_records") > 0,
                                               F.col("below_records") / F.col("measured_records") * 100))


def reporting_gaps(records: DataFrame) -> DataFrame:
    """Calendar months with no dated record for a city, between its first and last dated month.

    One grouped pass: per city, the set of months that have records and the
    first and last of them. The set holds at most the months of the time span,
    whatever the number of records, and its partial step merges map-side, so a
    city with a large share of the rows sends one small set per partition
    through the shuffle. A null city is a group of its own.
    """
    dated = records.where(F.col("date").isNotNull()).select("city", F.trunc("date", "month").alias("month"))
    per_city = dated.groupBy("city").agg(F.collect_set("month").alias("_present"),
                                         F.min("month").alias("_first"), F.max("month").alias("_last"))
    calendar = F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))
    return per_city.select("city", F.explode(F.array_except(calendar, F.col("_present"))).alias("month"))
