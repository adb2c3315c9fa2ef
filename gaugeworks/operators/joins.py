"""Join helpers: size-checked broadcast and the first-match yearly lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows that a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs ``limit(max_rows + 1).count()``, which stops reading once the
    bound is passed. Above the bound the join falls back to whatever Spark
    plans (a shuffle join, or a runtime broadcast chosen by adaptive execution
    from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def first_rows_by_key(side: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """For each key, the values of the row with the smallest ``order_col``.

    A null in that row stays null; it is not filled from a later row. Runs as a
    partial and final aggregate of ``min`` over a struct led by the order
    column, so a hot key is combined map-side before the shuffle.
    """
    packed = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in value_cols])
    first = side.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in value_cols])


def first_match_lookup(df: DataFrame, side: DataFrame | None, *, key: str = "Year", order_col: str = "row_id",
                       prefix: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join each row of ``df`` to the first side row of its key, adding prefixed columns.

    The numeric side columns other than the key and the order column are added
    as ``<prefix><name>``. The row count of ``df`` never changes: one side row
    per key at most. A side table that is absent or lacks the key is ignored.
    The reduced side has one row per distinct key (years here), so it is
    broadcast behind a size check.
    """
    if side is None or key not in side.columns:
        return df
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    value_cols = [n for n, t in side.dtypes if n not in (key, order_col) and (t in numeric or t.startswith("decimal"))]
    if not value_cols:
        return df
    first = first_rows_by_key(side, key, order_col, value_cols)
    # One row per key: cached, so the size check and the broadcast share one computation.
    first = first.select(key, *[F.col(c).cast("double").alias(f"{prefix}{c}") for c in value_cols]).cache()
    return df.join(bounded_broadcast(first, max_broadcast_rows), on=key, how="left")
