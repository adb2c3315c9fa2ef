"""Loading of input tables, with the missing-input policy of the jobs.

A required source that cannot be read aborts the run. An optional side table
that is absent or unreadable is skipped with a warning, and the job goes on
without its columns.
"""

from __future__ import annotations

import logging
import warnings

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.session import table_path

log = logging.getLogger(__name__)


class MissingSourceError(RuntimeError):
    """A required input could not be read."""


def read_source(spark: SparkSession, path: str, *, required: bool = True, fmt: str = "parquet",
                **options: str) -> DataFrame | None:
    """Read one source; ``None`` for an optional source that is absent or unreadable.

    Resolving the schema already touches the files, so an absent path is found
    here and not in the middle of a job. An optional source is also read to its
    end once, because damage inside a file would only show in the job that
    depends on it.
    """
    try:
        df = spark.read.format(fmt).options(**options).load(path)
        _ = df.schema
        if not required:
            df.agg(F.bit_xor(F.xxhash64(*df.columns))).first()
        return df
    except (PySparkException, Py4JJavaError) as exc:
        if required:
            raise MissingSourceError(f"required source {path!r} cannot be read: {exc}") from exc
        msg = f"optional source {path!r} skipped: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return None


def read_table(spark: SparkSession, base_dir: str, name: str, *, required: bool = True) -> DataFrame | None:
    """Read the Parquet table ``name`` from a folder of tables."""
    return read_source(spark, table_path(base_dir, name), required=required)


def require_columns(df: DataFrame, columns: list[str] | tuple[str, ...], what: str) -> None:
    """Fail with a clear message when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingSourceError(f"{what} lacks required column(s): {', '.join(missing)}")


def parameter_row(params: DataFrame, order_col: str = "param_id") -> DataFrame:
    """First row of a parameter table, by its order column. A missing or empty table is an error.

    ``orderBy().limit(1)`` plans as a top-1 per partition, so nothing but one row
    reaches the final task.
    """
    first = params.orderBy(F.col(order_col).asc_nulls_last()).limit(1)
    if first.isEmpty():
        raise MissingSourceError("the parameter table is empty")
    return first


def source_inventory(spark: SparkSession, base_dir: str, required: list[str], optional: list[str]) -> DataFrame:
    """One row per source: name, whether required, whether loaded, its column and row counts.

    A required source that fails raises; an absent optional one gets a row with
    ``loaded`` false, null counts, and a warning. Row counts are Spark aggregates.
    """
    parts = []
    missing = []
    for name, req in [(n, True) for n in required] + [(n, False) for n in optional]:
        df = read_table(spark, base_dir, name, required=req)
        if df is None:
            missing.append((name, req, False, None, None))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), F.lit(req).alias("required"), F.lit(True).alias("loaded"),
            F.lit(len(df.columns)).alias("n_columns"), F.col("n_rows")))
    schema = "source string, required boolean, loaded boolean, n_columns int, n_rows bigint"
    out = spark.createDataFrame(missing, schema)
    for p in parts:
        out = out.unionByName(p)
    return out
