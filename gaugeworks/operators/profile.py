"""Dataset profile and distinct key lists over both inputs.

Each output is one row. The two inputs are aggregated as one stacked frame
(records and observations side by side with nulls), so there is a single
aggregate and no join between one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(records: DataFrame, observations: DataFrame, year_col: str) -> DataFrame:
    rec = records.select(F.lit(True).alias("_record"), F.col("city"), F.col("row_id").alias("_row_id"),
                         F.lit(None).cast("boolean").alias("_obs"), F.lit(None).cast("int").alias("_year"))
    obs = observations.select(F.lit(None).cast("boolean").alias("_record"), F.lit(None).cast("string").alias("city"),
                              F.lit(None).cast("bigint").alias("_row_id"), F.lit(True).alias("_obs"),
                              F.col(year_col).cast("int").alias("_year"))
    return rec.unionByName(obs)


def dataset_profile(records: DataFrame, observations: DataFrame, *, year_col: str = "Year",
                    train_max_year: int = 2020, validation_years: tuple[int, ...] = (2019, 2020),
                    test_years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Record and city counts, observation rows and columns, year range and rows per split."""
    y = F.col("_year")
    return _stack(records, observations, year_col).agg(
        F.count("_record").alias("n_records"),
        F.countDistinct("city").alias("n_cities"),
        F.count("_obs").alias("n_observations"),
        F.lit(len(observations.columns)).alias("n_observation_columns"),
        F.min(y).alias("min_year"),
        F.max(y).alias("max_year"),
        F.count_if(y <= train_max_year).alias("n_train"),
        F.count_if(y.isin(*validation_years)).alias("n_validation"),
        F.count_if(y.isin(*test_years)).alias("n_test"),
    )


def distinct_keys(records: DataFrame, observations: DataFrame, *, year_col: str = "Year") -> DataFrame:
    """Cities in order of first appearance joined by ``", "``, and the sorted distinct years.

    First appearance is the smallest ``row_id`` among a city's records. Both
    lists are built from one row per distinct key (cities and years are small
    key sets), after partial aggregation of the full inputs.
    """
    stacked = _stack(records, observations, year_col)
    cities = stacked.where(F.col("_record")).groupBy("city").agg(F.min("_row_id").alias("_first"))
    years = stacked.where(F.col("_obs") & F.col("_year").isNotNull()).select(F.col("_year")).distinct()
    keys = cities.select("city", "_first", F.lit(None).cast("int").alias("_year")).unionByName(
        years.select(F.lit(None).cast("string").alias("city"), F.lit(None).cast("bigint").alias("_first"), "_year"))
    ordered = F.array_sort(F.collect_list(F.when(F.col("city").isNotNull(), F.struct("_first", "city"))))
    return keys.agg(
        F.array_join(F.transform(ordered, lambda s: s["city"]), ", ").alias("cities"),
        F.array_sort(F.collect_list("_year")).alias("years"),
    )
