"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that the links ``a``, ``b`` lead to; one row per linked node.

    Each round takes the least label among a node's neighbours and then that
    label's own label, so that long chains shrink quickly. Minima are combined
    before they are shuffled. Each round is checkpointed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnsRenamed({"node": "b"}), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("next"), "label")
        onward = labels.select(F.col("node").alias("next"), F.col("label").alias("onward"))
        after = lower.join(onward, "next").select("node", F.least("next", "onward").alias("label"),
                                                  (F.least("next", "onward") != F.col("label")).alias("moved")).checkpoint()
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            return labels
