"""Exact de-duplication of texts as they stream in, with one state entry for each distinct digest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition's store reserves megabytes for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


SALTS = 16
"""Parts that the copies of one text are dealt to when their bytes are compared."""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def seen_digests(stream: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Run a stream of ``id`` and ``text`` to its end; return each digest's ``keep_id``, ``copies`` and ``locator``.

    The state lives on disk in RocksDB, under checkpoints in ``folder``, and
    never expires: a copy is recognised however late it comes, and a run that is
    stopped goes on where it was. A digest keeps the largest id, how many rows
    it has, and the file and row where the text of that id lies, not the text.
    """
    spark = stream.sparkSession
    states = (stream.select(digest(F.col("text")).alias("digest"), "id",
                            F.struct("id", F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias("seen"))
              .groupBy("digest").agg(F.max("seen").alias("seen"), F.count("*").alias("copies")))
    out, before = f"{folder}/states", {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (states.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/progress")
                 .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{out}/batch={n}")).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    batches = spark.read.schema("digest binary, seen struct<id:bigint,file:string,row:bigint>, copies bigint, batch int")
    latest = batches.parquet(out).groupBy("digest").agg(F.max_by(F.struct("seen", "copies"), "batch").alias("s"))
    return latest.select("digest", F.col("s.seen.id").alias("keep_id"), F.col("s.copies").alias("copies"),
                         F.struct("s.seen.file", "s.seen.row").alias("locator"))


def keepers(docs: DataFrame, seen: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): ``digest``, ``keep_id`` and ``copies`` of its exact text.

    ``seen`` comes from a stream over the same rows. Where a digest has been
    seen more than once, the full bytes of its texts are compared. Copies are
    combined before they are shuffled, and dealt to ``SALTS`` parts, so that a
    text that fills a large share of all rows does not meet in one task. Should
    texts differ under one digest, they are told apart by their bytes.
    """
    docs = docs.withColumn("digest", digest(F.col("text")))
    repeated = seen.where("copies > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    texts = (salted.join(repeated, ["digest", "salt"], "left_semi")
             .groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies")))
    shared = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    groups = seen.select("digest", "keep_id", "copies")
    if shared.isEmpty():
        return docs.select("id", "digest").join(groups, "digest")
    alone = docs.select("id", "digest").join(groups.join(shared, "digest", "left_anti"), "digest")
    apart = docs.join(texts.join(shared, "digest", "left_semi"), ["digest", "text"])
    return alone.unionByName(apart.select("digest", "id", "keep_id", "copies"))
