"""Reports on how compliance figures develop over uploads and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.config import ComplianceConfig
from gaugeworks.operators import history
from gaugeworks.plans.compliance import records
from gaugeworks.sources import uploads
from gaugeworks.sources.tables import read_table


def upload_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-uploaded file changed against the version it replaced."""
    rows, files, sites = (read_table(spark, tables_dir, n) for n in ("compliance_rows", "upload_files", "sites"))
    return history.revision_report(uploads.typed_columns(uploads.tagged_lines(rows, files, sites)), files)


def breach_streaks(spark: SparkSession, tables_dir: str, cfg: ComplianceConfig = ComplianceConfig()) -> DataFrame:
    """Periods in which a city stayed below the overall threshold month after month."""
    minimum = read_table(spark, tables_dir, "thresholds").where(f"metric = '{cfg.overall_metric}'").select("minimum").first()
    return history.breach_streaks(records(spark, tables_dir), minimum[0] if minimum else cfg.overall_default)
