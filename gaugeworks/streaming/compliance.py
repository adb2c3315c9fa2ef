"""Continuous ingest of delivered compliance lines.

Lines arrive as Parquet files in a landing folder, in arrival order. The
manifest of uploads and the site list are static tables joined to the stream.
Delivery is at-least-once: a line can arrive again, late, under the same
``row_id``. Both jobs keep exactly one copy per ``row_id`` with a streaming
de-duplication whose state is keyed by ``row_id`` and spread over the shuffle
partitions. No line is dropped for lateness, so that state never expires; it is
kept on disk, in RocksDB, and not in executor memory.

Both jobs checkpoint to a folder given by the caller; restarting from it
continues after the last committed micro-batch and gives the same final sink.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks.functions.compliance import month_floor
from gaugeworks.sources import uploads


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def _deduplicated_records(spark: SparkSession, landing: str, schema: StructType, upload_files: DataFrame,
                          sites: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)
    manifest = uploads.upload_manifest(upload_files, sites)
    tagged = uploads.delivered_lines(lines, manifest, keep=("ingested_at",))
    once = tagged.dropDuplicates(["row_id"])
    return uploads.typed_columns(once, keep=("ingested_at",))


def ingest_stream(spark: SparkSession, landing: str, schema: StructType, upload_files: DataFrame,
                  sites: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest: typed records, one per ``row_id``, appended to a Parquet sink.

    All files count, superseded ones too. The file sink and the checkpoint
    together make each micro-batch's output exactly-once.
    """
    recs = _deduplicated_records(spark, landing, schema, upload_files, sites, max_files_per_trigger)
    writer = (recs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(spark):
        return writer.start()


def monthly_stream(spark: SparkSession, landing: str, schema: StructType, upload_files: DataFrame,
                   sites: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the national monthly mean: a stateful aggregate per month, updated as lines arrive.

    The aggregate state holds one row per month (bounded by the time span).
    Each micro-batch rewrites the whole, small result table, so a replayed
    batch leaves the same sink.
    """
    recs = _deduplicated_records(spark, landing, schema, upload_files, sites, max_files_per_trigger)
    monthly = recs.groupBy(month_floor("date").alias("month")).agg(
        F.avg("environmental_score").alias("national_avg_score"),
        F.count(F.lit(1)).alias("n_records"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (monthly.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(spark):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and re-raise its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
