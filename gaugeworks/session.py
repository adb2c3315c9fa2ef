"""Shared-storage locations taken from the Spark session."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, else the folder already
    registered with ``SparkContext.setCheckpointDir``. When neither is set, the
    warehouse folder is used instead and registered as the context's checkpoint
    folder, so that ``DataFrame.checkpoint`` works too. (``spark.checkpoint.dir``
    is a core setting that a running session cannot change.)
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Here Spark deletes the shuffle files of each query when the query ends, not at some later garbage collection.

    For jobs of many steps that checkpoint each result, so that disks hold the
    shuffles of one step, not of all. A data frame made here that runs twice
    has to be computed again.
    """
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for the outputs of one job."""
    return "/".join([shared_dir(spark).rstrip("/"), "gaugeworks", *parts])


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"
