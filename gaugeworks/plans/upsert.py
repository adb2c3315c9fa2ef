"""Incremental merge of uploads into a persistent consolidated table.

Uploads are applied in ``uploaded_at`` order (ties by ``file_id``), in batches
of one period of upload time. Applying a file removes every target row whose
file has the same ``file_path`` and inserts the file's lines, one per distinct
``row_id``. After the last batch the table equals the consolidated records.

Several pending batches may be applied in one pass: within a pass the latest
upload of each path wins, which is what applying the batches one after another
gives. A backfill of many batches then scans the delivered lines once instead
of once per batch; ``batches_per_pass`` bounds the work of one pass.

The target is a Parquet table partitioned by a hash bucket of ``file_path``,
so a batch rewrites only the buckets its files touch (dynamic partition
overwrite). The new content of those buckets is checkpointed before the
overwrite, which cuts its lineage from the files being replaced. A small
commit log records finished batches: a rerun resumes after the last committed
batch, and a replayed batch gives the same table because a file's rows are
replaced as a whole.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.operators.joins import bounded_broadcast
from gaugeworks.session import output_dir, shared_dir
from gaugeworks.sources import uploads
from gaugeworks.sources.tables import read_table

BUCKET_COL = "path_bucket"

# Version of the target table's layout; part of the default target location, so a
# changed layout starts a new table instead of resuming an old one.
TARGET_LAYOUT = "records-v3"


def _bucket(path: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def _read_target(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def latest_uploads(files: DataFrame) -> DataFrame:
    """The upload that counts for each path: the latest, and of those at one time the one with the largest id."""
    w = Window.partitionBy("file_path").orderBy(F.col("uploaded_at").desc(), F.col("file_id").desc())
    return files.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def file_lines(rows: DataFrame, latest: DataFrame, sites: DataFrame, buckets: int) -> DataFrame:
    """Typed records of the lines of the given uploads, one for each path."""
    manifest = uploads.upload_manifest(latest, sites)
    lines = uploads.delivered_lines(rows, manifest).select("row_id", "file_id", "city", *uploads.TEXT_FIELDS).distinct()
    recs = uploads.typed_columns(lines)
    paths = latest.select("file_id", "file_path")
    return recs.join(bounded_broadcast(paths), "file_id").withColumn(BUCKET_COL, _bucket(F.col("file_path"), buckets))


def apply_uploads(spark: SparkSession, compliance_rows: DataFrame, upload_files: DataFrame, sites: DataFrame,
                  target: str, *, period: str = "year", buckets: int = 64, replay: bool = False,
                  batches_per_pass: int | None = None) -> DataFrame:
    """Apply every upload not yet committed to ``target`` and return the target table.

    Uploads are committed by ``file_id`` with the number of their delivered lines.
    One that comes late counts whatever its date, and one whose lines arrive
    later is applied again. For every path with a new upload, the rows of the path's latest
    upload in the whole manifest replace what is stored; applying an upload
    again, or after a stop, therefore gives the same table. ``replay`` applies
    all uploads anew.

    Pending uploads are applied in batches of one ``period`` of upload time (any
    ``date_trunc`` unit), ``batches_per_pass`` at a time, or all in one pass
    when ``None``.
    """
    log_path = f"{target}_commits"
    done = None if replay else _read_target(spark, log_path)
    delivered = compliance_rows.groupBy("file_id").agg(F.count("*").alias("delivered"))
    pending = upload_files.join(delivered, "file_id", "left").na.fill(0, ["delivered"])
    if done is not None:
        committed = done.groupBy("file_id").agg(F.max("delivered").alias("committed"))
        pending = pending.join(committed, "file_id", "left").where("committed IS NULL OR delivered > committed").drop("committed")
    pending = pending.checkpoint()
    keyed = pending.withColumn("_batch", F.date_format(F.date_trunc(period, "uploaded_at"), "yyyy-MM-dd HH:mm:ss"))
    batches = [r["_batch"] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
    latest = latest_uploads(upload_files)
    step = max(1, batches_per_pass or len(batches) or 1)
    for i in range(0, len(batches), step):
        files = keyed.where(F.coalesce("_batch", F.lit("")).isin(*(b or "" for b in batches[i:i + step]))).drop("_batch")
        paths = files.select("file_path").distinct()
        new = file_lines(compliance_rows, latest.join(paths, "file_path", "left_semi"), sites, buckets)
        existing = _read_target(spark, target)
        if existing is not None:
            # At most ``buckets`` rows: a proven bound.
            touched = paths.select(_bucket(F.col("file_path"), buckets).alias(BUCKET_COL)).distinct()
            kept = (existing.join(F.broadcast(touched), BUCKET_COL, "left_semi")
                    .join(bounded_broadcast(paths), "file_path", "left_anti"))
            new = kept.unionByName(new)
        content = new.checkpoint(eager=True)
        (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COL).parquet(target))
        files.select("file_id", "delivered").write.mode("append").parquet(log_path)
    # A bucket that a re-upload without lines has emptied keeps its files; its rows no longer count.
    current = latest.select("file_path", F.col("file_id").alias("_current"))
    return (spark.read.parquet(target).join(bounded_broadcast(current), "file_path", "left")
            .where(F.coalesce(F.col("file_id") == F.col("_current"), F.lit(True))).select(*uploads.RECORD_COLUMNS))


def compliance_upsert(spark: SparkSession, tables_dir: str, *, target: str | None = None,
                      period: str = "year", batches_per_pass: int | None = None) -> DataFrame:
    """Merge all uploads of a folder of tables into its persistent consolidated table."""
    shared_dir(spark)
    if target is None:
        key = hashlib.sha1(f"{TARGET_LAYOUT}:{tables_dir}".encode()).hexdigest()[:12]
        target = output_dir(spark, "compliance_upsert", key, "records")
    rows = read_table(spark, tables_dir, "compliance_rows")
    files = read_table(spark, tables_dir, "upload_files")
    sites = read_table(spark, tables_dir, "sites")
    return apply_uploads(spark, rows, files, sites, target, period=period, batches_per_pass=batches_per_pass)
