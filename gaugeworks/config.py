"""Default settings of the two jobs, as frozen dataclasses.

Callers override any field with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven measure fields of a compliance line, in their canonical order.
MEASURES = (
    "environmental_score",
    "safeguard_compliance",
    "ohs_compliance",
    "grievance_redressed",
    "grievance_total",
    "consultations_held",
    "consultations_planned",
)

# The three percentage scores whose mean is the overall compliance.
SCORES = ("environmental_score", "safeguard_compliance", "ohs_compliance")

# The 29 whitelisted spectral feature columns, in model order.
SPECTRAL_FEATURES = (
    "Blue", "Green", "Red", "NIR", "SWIR1", "SWIR2",
    "Blue_Green_Ratio", "Blue_Red_Ratio", "Green_Red_Ratio", "NIR_Red_Ratio",
    "SWIR1_Red_Ratio", "NDWI", "MNDWI", "NDVI", "SAVI", "Turbidity_Index",
    "TSM_Index", "Chl_Index", "Chl_NIR_Index", "CDOM_Index", "CDOM_Difference",
    "NDBI", "NDWI2", "Thermal", "RedEdge1", "RedEdge2", "RedEdge3",
    "NIR_RedEdge1", "RedEdge3_RedEdge1",
)

# The three derived interaction features, in model order.
INTERACTION_FEATURES = ("NDVI_NDWI_interaction", "Green_Red_squared", "NDVI_squared")

# Water-quality parameters: group prefix and lower-case column prefix.
PARAMETERS = (
    ("Chla", "chla"),
    ("TSS", "tss"),
    ("Turbidity", "turbidity"),
    ("Secchi", "secchi"),
    ("CDOM", "cdom"),
)

# Statistics held by a "<Prefix>_stats" group, in group order.
STATS_SUFFIXES = ("std", "p10", "iqr", "median", "p90", "cv")


def target_groups() -> list[tuple[str, tuple[str, ...]]]:
    """The ten target groups in model order: each parameter's mean group, then its stats group."""
    groups: list[tuple[str, tuple[str, ...]]] = []
    for prefix, p in PARAMETERS:
        groups.append((f"{prefix}_mean", (f"{p}_mean",)))
        groups.append((f"{prefix}_stats", tuple(f"{p}_{s}" for s in STATS_SUFFIXES)))
    return groups


def all_targets() -> list[str]:
    """Every target column of every group, parameter by parameter: mean first, then the stats."""
    return [t for _, cols in target_groups() for t in cols]


# Record-level measure that each threshold metric is tested against. The impact
# threshold applies to overall compliance, as in the city status flags.
THRESHOLD_MEASURES = (
    ("environmental_impact_score", "overall_compliance"),
    ("safeguard_compliance_rate", "safeguard_compliance"),
    ("grievance_redress_rate", "grievance_redress_rate"),
    ("community_consultation_score", "consultation_completion_rate"),
)


@dataclass(frozen=True)
class ComplianceConfig:
    """Thresholds of the compliance roll-up.

    ``overall_metric`` names the thresholds row that overall compliance is
    tested against; ``grievance_metric`` the row for the grievance redress rate.
    """

    overall_metric: str = "environmental_impact_score"
    grievance_metric: str = "grievance_redress_rate"
    overall_default: float = 75.0
    grievance_default: float = 90.0


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 50
    max_depth: int = 5
    feature_subset: str = "sqrt"
    min_instances_per_node: int = 1
    seed: int = 42


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 50
    max_depth: int = 3
    learning_rate: float = 0.05
    row_fraction: float = 0.7
    feature_fraction: str = "0.7"
    seed: int = 42


@dataclass(frozen=True)
class WaterQualityConfig:
    """Settings of the water-quality regression.

    ``train_max_year`` closes the training years, ``validation_years`` and
    ``test_years`` name the other two splits. By default validation years are
    also training years and the feature scaler sees every kept row;
    ``holdout_validation`` and ``fit_scaler_on`` change that.
    """

    year_col: str = "Year"
    train_max_year: int = 2020
    validation_years: tuple[int, ...] = (2019, 2020)
    test_years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)
    holdout_validation: bool = False
    fit_scaler_on: str = "all"  # "all" or "train"
    ridge_alpha: float = 1.0
    forest: ForestParams = field(default_factory=ForestParams)
    boosting: BoostingParams = field(default_factory=BoostingParams)
    candidates: tuple[str, ...] = ("random_forest", "boosted_trees", "ridge")
    baseline_r2: float = -4.9856
    top_k: int = 10
    max_parallel_fits: int = 24
    rows_per_partition: int = 100_000
    score_rows_per_task: int = 2_000
