"""Layout of the rows for fits and scoring passes: spread when few partitions, unchanged when the cores are full."""

from pyspark.sql import functions as F

from gaugeworks.config import WaterQualityConfig
from gaugeworks.operators.models import scoring_layout, size_partitions


def test_small_single_partition_is_spread_and_rows_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10_000).coalesce(1)
    out = scoring_layout(df, rows_per_task=1_000)
    assert out.rdd.getNumPartitions() == min(cores, 10)
    assert sorted(r.id for r in out.collect()) == list(range(10_000))


def test_row_floor_limits_the_spread(spark):
    df = spark.range(2_500).coalesce(1)
    assert scoring_layout(df, rows_per_task=1_000).rdd.getNumPartitions() == min(spark.sparkContext.defaultParallelism, 3)
    assert scoring_layout(df, rows_per_task=10_000).rdd.getNumPartitions() == 1


def test_layout_that_fills_the_cores_is_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100_000, numPartitions=cores)
    assert scoring_layout(df, rows_per_task=10) is df


def partition_sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_fits_get_a_partition_for_every_core(spark):
    cores = spark.sparkContext.defaultParallelism
    lopsided = spark.range(0, 1_000 * cores, numPartitions=1).union(spark.range(0, 0, numPartitions=cores))
    sizes = partition_sizes(size_partitions(lopsided, rows_per_partition=500_000, rows_at_least=1_000))
    assert len(sizes) == cores and sum(sizes) == 1_000 * cores and max(sizes) < 2_000


def test_fits_on_few_rows_stay_in_one_partition(spark):
    assert partition_sizes(size_partitions(spark.range(0, 20_000, numPartitions=8), rows_per_partition=500_000)) == [20_000]


def test_more_rows_give_more_partitions_not_larger_ones(spark):
    n = 200_000 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, n, numPartitions=n // 50_000)
    sizes = partition_sizes(size_partitions(rows, WaterQualityConfig().rows_per_partition))
    assert sum(sizes) == n and max(sizes) <= 100_000
