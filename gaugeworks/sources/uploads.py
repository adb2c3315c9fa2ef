"""Uploaded compliance CSV lines: manifest, header layouts and typed records.

Each delivered line arrives with its fields already split, but a field only
exists when the file's own header names it: files come in several header
layouts (columns in different orders, with or without ``city``, with or
without ``remarks``). Fields are therefore matched by name against the header
of the line's file, never by position.

Delivery is at-least-once, so a line may arrive more than once as an exact
copy under the same ``row_id``. A file whose path is uploaded again is
superseded by the later upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.config import MEASURES, SCORES
from gaugeworks.functions.compliance import composite_score, guarded_rate
from gaugeworks.functions.text import clean_field, is_bad_number, parse_ymd_date, to_number
from gaugeworks.operators.joins import bounded_broadcast

# Text fields of a compliance line that are matched against the header.
TEXT_FIELDS = ("date",) + MEASURES

# Rows of the manifest that may be broadcast to the lines.
MANIFEST_BROADCAST_ROWS = 200_000

RECORD_COLUMNS = (
    "row_id", "file_id", "city", "date", *MEASURES,
    "grievance_redress_rate", "consultation_completion_rate", "overall_compliance",
)


def _header_has(name: str) -> F.Column:
    return F.array_contains(F.col("_header"), name)


def upload_manifest(upload_files: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """One row per uploaded file with its site label, header layout and whether it is current.

    A file is current unless another upload of the same ``file_path`` has a
    later ``uploaded_at`` (ties: the larger ``file_id`` wins). ``_header`` is
    the array of trimmed column names of the file's header line.
    """
    w = Window.partitionBy("file_path").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    m = upload_files.select(
        "file_id", "site_code", "file_path", "line_count", "uploaded_at",
        F.transform(F.split(F.col("header_line"), ","), lambda x: F.trim(x)).alias("_header"),
    ).withColumn("superseded", F.row_number().over(w) > 1)
    if sites is not None:
        labels = bounded_broadcast(sites.select("site_code", F.col("city_label").alias("site_label")))
        m = m.join(labels, "site_code", "left")
    return m


def _file_fields(manifest: DataFrame, extra: tuple[str, ...] = ()) -> list[str]:
    return ["file_id", "_header", "superseded", *[c for c in ("site_label",) + extra if c in manifest.columns]]


def delivered_lines(compliance_rows: DataFrame, manifest: DataFrame, *, current_only: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct delivered line once, with fields matched to its file's header and trimmed.

    A field that the file's header lacks is null whatever the row holds; a
    present field is trimmed, and empty or ``NA`` becomes null. ``keep`` lists
    raw columns of ``compliance_rows`` to carry along unchanged.

    Copies of a line are exact, so ``distinct`` over the projected columns
    leaves one row per ``row_id``; it runs as a hash aggregate whose partial
    step removes copies before the shuffle. The manifest joins on ``file_id``,
    broadcast behind a size check.
    """
    man = manifest
    if current_only:
        man = man.where(~F.col("superseded"))
    man = man.select(*_file_fields(manifest))
    lines = compliance_rows.join(bounded_broadcast(man, MANIFEST_BROADCAST_ROWS), "file_id", "inner")
    cols = [F.col("row_id"), F.col("file_id")]
    if "site_label" in man.columns:
        cols.append(F.col("site_label").alias("city"))
    for f in TEXT_FIELDS:
        cols.append(F.when(_header_has(f), clean_field(f)).alias(f))
    cols.append(F.when(_header_has("city"), clean_field("city")).alias("city_text"))
    cols.append(F.when(_header_has("remarks"), clean_field("remarks")).alias("remarks"))
    cols.append(F.size("_header").alias("layout_columns"))
    cols.append(F.col("superseded"))
    cols.extend(F.col(k) for k in keep)
    return lines.select(*cols)


def tagged_lines(compliance_rows: DataFrame, upload_files: DataFrame, sites: DataFrame) -> DataFrame:
    """Every uploaded line once, tagged with its site label, as trimmed text (all files)."""
    lines = delivered_lines(compliance_rows, upload_manifest(upload_files, sites))
    return lines.select("row_id", "file_id", "city", *TEXT_FIELDS).distinct()


def union_sources(compliance_rows: DataFrame, upload_files: DataFrame) -> DataFrame:
    """All uploaded files stacked by column name: the ``city`` and ``remarks`` fields per line.

    Each is null when the line's file header lacks that column.
    """
    lines = delivered_lines(compliance_rows, upload_manifest(upload_files))
    return lines.select("row_id", "file_id", "city_text", "remarks", "layout_columns").distinct()


def typed_columns(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the trimmed text of tagged lines into a typed compliance record.

    The date is the leading year-month-day; each measure is a decimal number or
    null; the two rates and the overall score are derived per row.
    """
    parsed = lines.select(
        "row_id", "file_id", "city",
        parse_ymd_date("date").alias("date"),
        *[to_number(m).alias(m) for m in MEASURES],
        *keep,
    )
    return parsed.select(
        "row_id", "file_id", "city", "date", *MEASURES,
        guarded_rate("grievance_redressed", "grievance_total").alias("grievance_redress_rate"),
        guarded_rate("consultations_held", "consultations_planned").alias("consultation_completion_rate"),
        composite_score(*SCORES).alias("overall_compliance"),
        *keep,
    )


def compliance_records(compliance_rows: DataFrame, upload_files: DataFrame, sites: DataFrame) -> DataFrame:
    """Consolidated records: each line of a current file once, tagged, typed and derived."""
    lines = delivered_lines(compliance_rows, upload_manifest(upload_files, sites), current_only=True)
    lines = lines.select("row_id", "file_id", "city", *TEXT_FIELDS).distinct()
    return typed_columns(lines)


def line_quality(lines: DataFrame) -> DataFrame:
    """Per trimmed line: whether its date text or any measure text failed to parse.

    A date is bad when its trimmed text is present yet gives no date; a measure
    is bad when present and not a number. Missing fields are not bad.
    """
    bad_date = F.col("date").isNotNull() & parse_ymd_date("date").isNull()
    bad_number = F.lit(False)
    for m in MEASURES:
        bad_number = bad_number | is_bad_number(m)
    return lines.withColumn("bad_date", F.coalesce(bad_date, F.lit(False))).withColumn("bad_number", bad_number)
