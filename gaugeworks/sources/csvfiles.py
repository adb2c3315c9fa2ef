"""CSV sources: side tables of unknown layout, and uploaded compliance files.

Uploaded files come in several header layouts, and Spark's CSV reader
matches columns by position within one scan. So uploaded files are read as
text in one scan, each line finds its file's header layout and site label in
the manifest (joined on the file path), and is parsed with that layout's own
column names; fields are then picked by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.text import clean_field
from gaugeworks.operators.joins import bounded_broadcast

CSV_READ_OPTIONS = {"header": "true", "nullValue": "NA", "escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def inferred_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV table whose columns are not known in advance, inferring their types.

    ``NA`` and empty fields are missing; a doubled quote inside a quoted field
    is one quote character.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_path(uri: F.Column) -> F.Column:
    """The path in a file's URI, without scheme and host, with its encoded characters restored."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), _SCHEME, "")


def tagged_upload_scan(spark: SparkSession, manifest: DataFrame, fields: tuple[str, ...],
                       base_path: str) -> DataFrame:
    """Read uploaded CSV files by their own header layouts and tag each line with its site label.

    ``manifest`` has ``file_path`` (relative to ``base_path``), ``header_line``,
    ``file_id`` and ``city_label``. All ``.csv`` files under ``base_path`` are
    read in one distributed text scan; each line is joined to its file's
    manifest row by path, the header line is skipped, and the line is parsed
    with ``from_csv`` under its own layout's column names. Every field in
    ``fields`` is returned as trimmed text (empty or ``NA`` is null); a field
    that a file's header lacks is null for its lines. Only the distinct header
    layouts (a handful) are read on the driver. Quoted fields may hold commas
    and doubled quotes, not line breaks.
    """
    layouts = [r["header_line"] for r in manifest.select("header_line").distinct().collect()]
    prefix = re.sub(_SCHEME, "", base_path.rstrip("/")) + "/"
    paths = manifest.select(F.concat(F.lit(prefix), F.col("file_path")).alias("_path"), "file_id",
                            F.col("city_label").alias("city"), "header_line")
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(base_path)
            .select(F.regexp_replace(F.col("value"), "\r$", "").alias("value"),
                    _plain_path(F.col("_metadata.file_path")).alias("_path")))
    lines = text.join(bounded_broadcast(paths), "_path").where(F.col("value") != F.col("header_line"))
    csv_opts = {"escape": '"', "quote": '"'}
    parsed = {}
    for i, layout in enumerate(layouts):
        cols = [c.strip() for c in layout.split(",")]
        schema = ", ".join(f"`{c}` STRING" for c in cols)
        parsed[layout] = (F.from_csv(F.col("value"), schema, csv_opts), cols)

    def field(f: str) -> F.Column:
        out = None
        for layout, (struct, cols) in parsed.items():
            if f not in cols:
                continue
            hit = F.col("header_line") == F.lit(layout)
            out = F.when(hit, struct.getField(f)) if out is None else out.when(hit, struct.getField(f))
        return clean_field(out) if out is not None else F.lit(None).cast("string")

    return lines.select("file_id", "city", *[field(f).alias(f) for f in fields])
