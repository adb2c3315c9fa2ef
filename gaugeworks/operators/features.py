"""Feature building for the water-quality regression.

Observations carry up to 29 spectral columns and 35 targets. Yearly side
tables (meteorological, soil) add columns from the first side row of each
year. The pipeline keeps the candidate features that are present in some row,
drops rows with no feature at all, narrows to single precision, zero-fills
missing values and z-scores every feature.

All steps are column expressions over one wide row per observation; the only
values that come back to the driver are per-feature counts and scaler
statistics (two numbers per feature).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.config import (
    INTERACTION_FEATURES,
    SPECTRAL_FEATURES,
    WaterQualityConfig,
    all_targets,
    target_groups,
)
from gaugeworks.functions.observations import interaction_columns
from gaugeworks.operators.joins import first_match_lookup
from gaugeworks.sources.tables import MissingSourceError, require_columns

ID_COL = "obs_id"


class NoDataError(RuntimeError):
    """A step that needs rows or groups found none."""


def _double_columns(df: DataFrame) -> list[str]:
    return [n for n, t in df.dtypes if t in ("double", "float")]


def _q(name: str) -> str:
    return f"`{name}`"


def _nan_free_exprs(df: DataFrame) -> list[F.Column]:
    """Every column of ``df``, with NaN turned into null in the floating ones.

    Built from SQL expression text, one call per column, which keeps plan
    construction cheap for wide tables.
    """
    doubles = set(_double_columns(df))
    return [F.expr(f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END AS {_q(c)}") if c in doubles
            else F.col(_q(c)) for c in df.columns]


def present_expr(name: str) -> str:
    """SQL text: the value is neither null nor NaN (infinity counts as present)."""
    return f"({_q(name)} IS NOT NULL AND NOT isnan({_q(name)}))"


def ingest_observations(*workbooks: DataFrame, year_col: str = "Year") -> DataFrame:
    """Stack observation tables by column name into one typed table.

    ``year_col`` is required in every input (its absence is an error) but may
    be null in a row. NaN becomes null in every floating column; infinities are
    kept. The workbook a row came from does not decide its split.
    """
    if not workbooks:
        raise MissingSourceError("no observation workbook given")
    for wb in workbooks:
        require_columns(wb, [year_col], "observation workbook")
    stacked = workbooks[0]
    for wb in workbooks[1:]:
        stacked = stacked.unionByName(wb, allowMissingColumns=True)
    return stacked.select(*_nan_free_exprs(stacked))


def attach_side_tables(obs: DataFrame, met: DataFrame | None, soil: DataFrame | None,
                       year_col: str = "Year") -> DataFrame:
    """Add ``met_*`` and ``soil_*`` columns from the first side row of each year (row count unchanged)."""
    out = first_match_lookup(obs, _nan_free(met), key=year_col, prefix="met_")
    return first_match_lookup(out, _nan_free(soil), key=year_col, prefix="soil_")


def _nan_free(side: DataFrame | None) -> DataFrame | None:
    if side is None:
        return None
    return side.select(*_nan_free_exprs(side))


def add_interactions(df: DataFrame) -> DataFrame:
    """Add the three interaction features computed from the raw doubles."""
    cols = df.columns
    exprs = interaction_columns(
        ndvi="NDVI" if "NDVI" in cols else None,
        ndwi="NDWI" if "NDWI" in cols else None,
        green_red="Green_Red_Ratio" if "Green_Red_Ratio" in cols else None,
    )
    return df.withColumns(exprs)


def feature_candidates(df: DataFrame) -> list[str]:
    """Candidates in model order: present spectral columns, interactions, then met_ and soil_ columns."""
    cols = df.columns
    spectral = [c for c in SPECTRAL_FEATURES if c in cols]
    inter = [c for c in INTERACTION_FEATURES if c in cols]
    met = [c for c in cols if c.startswith("met_")]
    soil = [c for c in cols if c.startswith("soil_")]
    return spectral + inter + met + soil


def select_features(df: DataFrame, candidates: list[str] | None = None) -> list[str]:
    """The candidates that are non-null (NaN is null, infinity present) in at least one row.

    One aggregate of per-column counts; its single row is read on the driver.
    """
    candidates = candidates if candidates is not None else feature_candidates(df)
    if not candidates:
        return []
    row = df.agg(*[F.expr(f"count_if({present_expr(c)}) AS _{i}") for i, c in enumerate(candidates)]).first()
    return [c for i, c in enumerate(candidates) if row[f"_{i}"] > 0]


def drop_featureless_rows(df: DataFrame, features: list[str], *, check: bool = True) -> DataFrame:
    """Keep rows with at least one present feature; fail when none is left."""
    if not features:
        raise NoDataError("no feature is present in any observation")
    kept = df.where(" OR ".join(present_expr(c) for c in features))
    if check and kept.isEmpty():
        raise NoDataError("no observation has any feature")
    return kept


def sanitized_expr(name: str) -> str:
    """SQL text: the value in single precision; null, NaN and infinite values are 0.

    The narrowing comes first, so values that overflow single precision also become 0.
    """
    narrow = f"CAST({_q(name)} AS FLOAT)"
    return (f"CASE WHEN abs({narrow}) = CAST('Infinity' AS FLOAT) THEN CAST(0 AS FLOAT) "
            f"ELSE coalesce(nanvl({narrow}, CAST(0 AS FLOAT)), CAST(0 AS FLOAT)) END")


def sanitize_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Narrow each feature to float, then zero-fill null, NaN and infinite values."""
    return df.withColumns({c: F.expr(sanitized_expr(c)) for c in features})


@dataclass(frozen=True)
class Standardizer:
    """Per-column mean and population standard deviation."""

    means: dict[str, float]
    sds: dict[str, float]

    def apply(self, df: DataFrame, columns: list[str] | None = None, suffix: str = "") -> DataFrame:
        """z = (x - mean) / sd, or x - mean where sd is 0."""
        columns = columns or list(self.means)
        exprs = {}
        for c in columns:
            m, s = self.means[c], self.sds[c]
            x = f"(CAST({_q(c)} AS DOUBLE) - CAST({m!r} AS DOUBLE))"
            exprs[c + suffix] = F.expr(f"{x} / CAST({s!r} AS DOUBLE)" if s else x)
        return df.withColumns(exprs)


def fit_features(rows: DataFrame, candidates: list[str], where: str | None = None) -> tuple[list[str], Standardizer]:
    """The candidates present in some row, and means and population deviations of their sanitized values.

    ``rows`` are those with at least one candidate present; no such row is an error. ``where`` narrows the rows behind
    the means and deviations. Everything comes from one aggregate over the rows.
    """
    aggs = ["count(1) AS n"]
    for i, c in enumerate(candidates):
        x = f"CAST({sanitized_expr(c)} AS DOUBLE)"
        x = f"CASE WHEN {where} THEN {x} END" if where else x
        aggs += [f"count_if({present_expr(c)}) AS p{i}", f"avg({x}) AS m{i}", f"stddev_pop({x}) AS s{i}"]
    row = rows.selectExpr(*aggs).first()
    if not row["n"]:
        raise NoDataError("no observation has any feature")
    features = {c: i for i, c in enumerate(candidates) if row[f"p{i}"]}
    return list(features), Standardizer({c: row[f"m{i}"] or 0.0 for c, i in features.items()},
                                        {c: row[f"s{i}"] or 0.0 for c, i in features.items()})


def fit_standardizer(rows: DataFrame, features: list[str]) -> Standardizer:
    """Means and population deviations of sanitized features over the rows given."""
    stats = rows.selectExpr(*(f"{f}(CAST({_q(c)} AS DOUBLE)) AS {f}{i}" for i, c in enumerate(features) for f in ("avg", "stddev_pop"))).first()
    return Standardizer({c: stats[f"avg{i}"] or 0.0 for i, c in enumerate(features)},
                        {c: stats[f"stddev_pop{i}"] or 0.0 for i, c in enumerate(features)})


def split_flags(cfg: WaterQualityConfig = WaterQualityConfig()) -> dict[str, F.Column]:
    """Boolean split columns; a null year is in no split.

    With ``holdout_validation`` the validation years leave the training set.
    """
    y = F.col(cfg.year_col)
    train = y <= cfg.train_max_year
    if cfg.holdout_validation:
        train = train & ~y.isin(*cfg.validation_years)
    return {
        "is_train": F.coalesce(train, F.lit(False)),
        "is_validation": F.coalesce(y.isin(*cfg.validation_years), F.lit(False)),
        "is_test": F.coalesce(y.isin(*cfg.test_years), F.lit(False)),
    }


@dataclass(frozen=True)
class TargetGroup:
    name: str
    targets: tuple[str, ...]
    position: int
    available: bool
    missing: tuple[str, ...]


def resolve_target_groups(columns: list[str]) -> list[TargetGroup]:
    """The ten groups in model order; a group is available when all its columns exist."""
    out = []
    for i, (name, targets) in enumerate(target_groups(), start=1):
        missing = tuple(t for t in targets if t not in columns)
        out.append(TargetGroup(name, targets, i, not missing, missing))
    if not any(g.available for g in out):
        raise NoDataError("no target group has all of its columns")
    return out


def complete_in(targets: tuple[str, ...] | list[str]) -> F.Column:
    """True when every target column is non-null."""
    cond = F.lit(True)
    for t in targets:
        cond = cond & F.col(t).isNotNull()
    return cond


@dataclass
class PreparedFeatures:
    """Kept observation rows with split flags, sanitized raw features, targets and the feature list.

    ``frame`` holds ``obs_id``, the year, split flags, the sanitized features
    and every present target; ``scaler`` z-scores the features.
    """

    frame: DataFrame
    features: list[str]
    groups: list[TargetGroup]
    scaler: Standardizer
    cfg: WaterQualityConfig

    @property
    def available(self) -> list[TargetGroup]:
        return [g for g in self.groups if g.available]

    def standardized(self) -> DataFrame:
        return self.scaler.apply(self.frame, self.features)


def prepare_features(obs: DataFrame, met: DataFrame | None, soil: DataFrame | None,
                     cfg: WaterQualityConfig = WaterQualityConfig()) -> PreparedFeatures:
    """Run the feature pipeline: lookup, interactions, selection, row filter, sanitize, split, scaler.

    The scaler is fitted on all kept rows (test rows and rows in no split
    included) unless ``cfg.fit_scaler_on`` is ``"train"``.
    """
    require_columns(obs, [cfg.year_col], "observations")
    df = add_interactions(attach_side_tables(obs, met, soil, cfg.year_col))
    groups = resolve_target_groups(df.columns)
    candidates = feature_candidates(df)
    # A candidate that no row has keeps no row, so the rows are known before the features.
    kept = drop_featureless_rows(df, candidates, check=False).withColumns(split_flags(cfg))
    features, scaler = fit_features(kept, candidates, "is_train" if cfg.fit_scaler_on == "train" else None)
    return PreparedFeatures(feature_frame(kept, features, cfg), features, groups, scaler, cfg)


def feature_frame(kept: DataFrame, features: list[str], cfg: WaterQualityConfig) -> DataFrame:
    """Id, year, sanitized features, present targets and split flags of the kept rows."""
    targets = [t for t in all_targets() if t in kept.columns]
    return sanitize_features(kept, features).select(ID_COL, cfg.year_col, *features, *targets, "is_train", "is_validation", "is_test")


def apply_saved_features(obs: DataFrame, met: DataFrame | None, soil: DataFrame | None, features: list[str], scaler: Standardizer,
                         groups: list[TargetGroup], cfg: WaterQualityConfig = WaterQualityConfig()) -> PreparedFeatures:
    """The feature pipeline with a list and a scaler that were fitted before.

    A feature or target that the tables lack counts as missing in every row. Rows without any of the features are dropped.
    """
    require_columns(obs, [cfg.year_col], "observations")
    df = add_interactions(attach_side_tables(obs, met, soil, cfg.year_col))
    names = [*features, *(t for g in groups for t in g.targets)]
    df = df.withColumns({c: F.lit(None).cast("double") for c in names if c not in df.columns})
    kept = drop_featureless_rows(df, features, check=False).withColumns(split_flags(cfg))
    return PreparedFeatures(feature_frame(kept, features, cfg), features, groups, scaler, cfg)
