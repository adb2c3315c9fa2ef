"""What the steps of long jobs leave on disk."""

import time

from pyspark.sql import functions as F

from gaugeworks.llm.jaccard_join import similar_groups
from gaugeworks.session import CLEANUP_CONF


def shuffle_blocks(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {b for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}


def test_similarity_join_leaves_no_shuffles_of_its_steps(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.lit("one two three four five six seven eight nine ten"), F.floor(F.col("id") / 2).cast("string")).alias("text"))
    before, setting = shuffle_blocks(spark), spark.conf.get(CLEANUP_CONF)
    found = similar_groups(docs)
    left = shuffle_blocks(spark) - before
    for _ in range(50):  # files go in the background
        if not left:
            break
        time.sleep(0.2)
        left = shuffle_blocks(spark) - before
    assert not left
    assert spark.conf.get(CLEANUP_CONF) == setting
    assert {r.component_id for r in found.collect()} == {0}
