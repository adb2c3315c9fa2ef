"""Row-level expressions over observation rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; infinities and other values are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def present(c: Column | str) -> Column:
    """True when a double value is neither null nor NaN (infinity counts as present)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def interaction_columns(ndvi: str = "NDVI", ndwi: str = "NDWI", green_red: str = "Green_Red_Ratio") -> dict[str, Column]:
    """The three interaction features from raw doubles; NaN inputs count as null.

    Missing input columns give a null feature.
    """

    def raw(name: str | None) -> Column:
        return nan_to_null(F.col(name)) if name else F.lit(None).cast("double")

    n, w, g = raw(ndvi), raw(ndwi), raw(green_red)
    return {
        "NDVI_NDWI_interaction": n * w,
        "Green_Red_squared": g * g,
        "NDVI_squared": n * n,
    }


def sanitize_float(c: Column | str) -> Column:
    """Narrow to single precision, then turn null, NaN and +-infinity into 0.

    The narrowing comes first, so doubles that overflow single precision also
    become 0.
    """
    f = _col(c).cast("float")
    return F.when(f.isNull() | F.isnan(f) | (F.abs(f) == float("inf")), F.lit(0.0).cast("float")).otherwise(f)


def period_label(year: Column | str, train_max_year: int = 2020) -> Column:
    """``Training`` up to the last training year, ``Testing`` after (null year stays null)."""
    y = _col(year)
    return F.when(y <= train_max_year, F.lit("Training")).when(y.isNotNull(), F.lit("Testing"))
