"""Model fitting, selection and scoring for the water-quality target groups.

For every available target group the job z-scores each target on the group's
training rows, fits three candidates per target with MLlib (random forest,
gradient-boosted trees, ridge), measures each candidate's validation error in
original units averaged over the group's targets, and keeps the best one for
the whole group. Fits are distributed MLlib jobs submitted from a bounded
thread pool, so several fits share the cluster at once.

Only model parameters and per-target metrics come back to the driver; rows
stay on the executors.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.config import WaterQualityConfig
from gaugeworks.operators.features import ID_COL, PreparedFeatures, TargetGroup, complete_in

log = logging.getLogger(__name__)

FEATURES_COL = "features"
CANDIDATE_ORDER = {"random_forest": 1, "boosted_trees": 2, "ridge": 3}


@dataclass(frozen=True)
class TargetScale:
    """Training mean and population deviation of one target (deviation 1 when it is 0)."""

    mean: float
    sd: float
    n_train: int


def label_col(target: str) -> str:
    return f"_label_{target}"


def pred_col(candidate: str, target: str) -> str:
    return f"_pred_{candidate}_{target}"


def assemble(prep: PreparedFeatures) -> DataFrame:
    """Kept rows with the z-scored feature vector; the raw feature columns are dropped.

    Dropping them keeps the row narrow, so whole-stage code generation stays on
    below ``spark.sql.codegen.maxFields``.
    """
    z = prep.scaler.apply(prep.frame, prep.features, suffix="__z")
    zcols = [f + "__z" for f in prep.features]
    va = VectorAssembler(inputCols=zcols, outputCol=FEATURES_COL, handleInvalid="keep")
    return va.transform(z).drop(*prep.features, *zcols)


def size_partitions(data: DataFrame, rows_per_partition: int, rows_at_least: int = 25_000) -> DataFrame:
    """Fit the partition count to the row count: one per core, each of ``rows_at_least`` to ``rows_per_partition`` rows.

    Model fitting runs many small jobs per fit, so modest data stays in one
    partition. Every fit works where its partitions are cached, so larger data
    needs enough partitions of like size to keep all executors busy, however
    many fits run at once. Rows that lie in too few partitions are dealt anew
    and checkpointed, so that later passes don't shuffle them again; surplus
    partitions are merged without a shuffle.
    """
    sizes = [r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()]
    n, have = sum(sizes), data.rdd.getNumPartitions()
    cores = data.sparkSession.sparkContext.defaultParallelism
    want = max(1, -(-n // max(1, rows_per_partition)), min(cores, n // max(1, rows_at_least)))
    if max(sizes, default=0) * want > 2 * n:
        return data.repartition(want).checkpoint()
    return data.coalesce(want) if have >= 2 * want else data


def scoring_layout(data: DataFrame, rows_per_task: int) -> DataFrame:
    """The rows spread for scoring passes, which are compute-bound per row.

    Fits run best on few partitions (each fit is many small jobs), but
    scoring with every tree of every model is heavy per row. When the fit
    layout has fewer partitions than the session has cores, the rows are
    spread round-robin over up to that many partitions, at least
    ``rows_per_task`` rows each. A layout that already fills the cores is
    kept as it is, so large data is not shuffled again.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    have = data.rdd.getNumPartitions()
    if have >= cores:
        return data
    want = min(cores, -(-data.count() // max(1, rows_per_task)))
    return data.repartition(want) if want > have else data


def target_scales(data: DataFrame, groups: list[TargetGroup]) -> dict[tuple[str, str], TargetScale]:
    """Mean, population deviation and row count of every target on its group's training rows.

    One aggregate over the data for all groups: a row counts for a group when it
    is a training row complete in all of that group's targets.
    """
    aggs, keys = [], []
    for g in groups:
        mask = F.col("is_train") & complete_in(g.targets)
        for t in g.targets:
            k = len(keys)
            keys.append((g.name, t))
            x = F.when(mask, F.col(t))
            aggs += [F.avg(x).alias(f"m{k}"), F.stddev_pop(x).alias(f"s{k}"), F.count(x).alias(f"n{k}")]
    row = data.agg(*aggs).first()
    out = {}
    for k, key in enumerate(keys):
        mean, sd, n = row[f"m{k}"], row[f"s{k}"], row[f"n{k}"]
        out[key] = TargetScale(mean if mean is not None else 0.0, sd if sd else 1.0, int(n))
    return out


def scaled_label(target: str, scale: TargetScale) -> F.Column:
    return (F.col(target) - F.lit(scale.mean)) / F.lit(scale.sd)


def make_estimator(candidate: str, target: str, n_train: int, cfg: WaterQualityConfig):
    """The MLlib estimator of one candidate for one target's z-scored label.

    Ridge minimizes ``SSE + alpha * |w|^2`` with an unpenalized intercept: MLlib
    averages the loss over rows and divides the penalty by the label's
    deviation, which is 1 after z-scoring, so ``regParam = alpha / n``.
    """
    common = {"featuresCol": FEATURES_COL, "labelCol": label_col(target), "predictionCol": "prediction"}
    if candidate == "random_forest":
        p = cfg.forest
        return RandomForestRegressor(numTrees=p.num_trees, maxDepth=p.max_depth,
                                     featureSubsetStrategy=p.feature_subset,
                                     minInstancesPerNode=p.min_instances_per_node, seed=p.seed, **common)
    if candidate == "boosted_trees":
        p = cfg.boosting
        # No periodic checkpoint of the boosting state: its lineage is a chain of narrow
        # steps over the cached training rows, which replays cheaply after a lost executor.
        return GBTRegressor(maxIter=p.rounds, maxDepth=p.max_depth, stepSize=p.learning_rate,
                            subsamplingRate=p.row_fraction, featureSubsetStrategy=p.feature_fraction,
                            seed=p.seed, lossType="squared", checkpointInterval=-1, **common)
    if candidate == "ridge":
        return LinearRegression(regParam=cfg.ridge_alpha / max(n_train, 1), elasticNetParam=0.0,
                                standardization=False, solver="normal", fitIntercept=True, **common)
    raise ValueError(f"unknown candidate {candidate!r}")


@dataclass
class GroupModels:
    """Fitted models of one group: per candidate, one model per target (``None`` when it failed)."""

    group: TargetGroup
    scales: dict[str, TargetScale]
    models: dict[str, dict[str, object]] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def ok(self, candidate: str) -> bool:
        fitted = self.models.get(candidate, {})
        return candidate not in self.errors and all(fitted.get(t) is not None for t in self.group.targets)


def training_rows(data: DataFrame, group: TargetGroup, scales: dict[str, TargetScale]) -> DataFrame:
    """The group's training rows (complete in all its targets) with z-scored labels."""
    rows = data.where(complete_in(group.targets))
    return rows.select(FEATURES_COL, *[scaled_label(t, scales[t]).alias(label_col(t)) for t in group.targets])


def interleaved_fits(jobs: list[tuple]) -> list[tuple]:
    """Order fit jobs round-robin over candidate families, slowest family first in each round.

    Boosting runs many short sequential jobs per fit and is bound by job
    scheduling; the forest and ridge fits are bound by task work. Mixing the
    families keeps both kinds in flight at once, and starting each round with
    boosting keeps a long boosting run from being the last one left.
    """
    rank = {"boosted_trees": 0, "random_forest": 1}
    queues: dict[str, list[tuple]] = {}
    for j in jobs:
        queues.setdefault(j[1], []).append(j)
    families = sorted(queues, key=lambda c: rank.get(c, 2))
    out: list[tuple] = []
    while len(out) < len(jobs):
        for c in families:
            if queues[c]:
                out.append(queues[c].pop(0))
    return out


def fit_groups(data: DataFrame, groups: list[TargetGroup], scales: dict[tuple[str, str], TargetScale],
               cfg: WaterQualityConfig, candidates: tuple[str, ...] | None = None) -> list[GroupModels]:
    """Fit every candidate for every target of every group, concurrently.

    The training rows are cached once for all groups; each fit filters them and
    scales its label as it reads. A failed fit marks its candidate as failed for
    the group and is recorded, not raised.
    """
    candidates = candidates or cfg.candidates
    out = [GroupModels(g, {t: scales[(g.name, t)] for t in g.targets}) for g in groups]
    targets = [t for gm in out for t in gm.group.targets]
    shared = data.where("is_train").select(FEATURES_COL, *targets).cache()

    def fit_one(gm: GroupModels, candidate: str, target: str):
        try:
            if not gm.scales[target].n_train:
                raise ValueError("no training rows")
            train = training_rows(shared, gm.group, gm.scales)
            est = make_estimator(candidate, target, gm.scales[target].n_train, cfg)
            return gm, candidate, target, est.fit(train), None
        except Exception as exc:  # recorded as a failed candidate
            log.warning("fit of %s for %s/%s failed: %s", candidate, gm.group.name, target, exc)
            return gm, candidate, target, None, f"{type(exc).__name__}: {exc}"

    jobs = interleaved_fits([(gm, c, t) for gm in out for c in candidates for t in gm.group.targets])
    try:
        with ThreadPoolExecutor(max_workers=max(1, cfg.max_parallel_fits)) as pool:
            for gm, cand, target, model, err in pool.map(lambda j: fit_one(*j), jobs):
                gm.models.setdefault(cand, {})[target] = model
                if err is not None:
                    gm.errors.setdefault(cand, err)
    finally:
        shared.unpersist()
    return out


def with_predictions(data: DataFrame, fitted: list[GroupModels], candidate_of: dict[str, str] | None = None,
                     candidates: tuple[str, ...] | None = None) -> DataFrame:
    """Add one prediction column per (candidate, target) in original units.

    ``candidate_of`` maps a group to its chosen candidate; otherwise every
    successful candidate in ``candidates`` is scored. Transforms are chained,
    so all predictions come from one pass over the rows.
    """
    out = data
    scaled, raw = [], []
    for gm in fitted:
        chosen = [candidate_of[gm.group.name]] if candidate_of else list(candidates or gm.models)
        for cand in chosen:
            if not gm.ok(cand):
                continue
            for t in gm.group.targets:
                m = gm.models[cand][t]
                tmp = f"_raw_{cand}_{t}"
                out = m.copy({m.predictionCol: tmp}).transform(out)
                s = gm.scales[t]
                raw.append(tmp)
                scaled.append((F.col(tmp) * F.lit(s.sd) + F.lit(s.mean)).alias(pred_col(cand, t)))
    if not scaled:
        return out
    keep = [F.col(f"`{c}`") for c in out.columns if c not in set(raw)]
    return out.select(*keep, *scaled)


def error_aggregates(pred: F.Column, actual: F.Column, mask: F.Column, prefix: str) -> list[F.Column]:
    """Aggregates behind MSE, MAE and R squared of one prediction column over masked rows."""
    e = F.when(mask, pred - actual)
    y = F.when(mask, actual)
    return [
        F.avg(e * e).alias(f"{prefix}_mse"),
        F.avg(F.abs(e)).alias(f"{prefix}_mae"),
        F.var_pop(y).alias(f"{prefix}_var"),
        F.count(e).alias(f"{prefix}_n"),
        F.max(F.abs(e)).alias(f"{prefix}_maxerr"),
    ]


def r2_value(mse: float | None, var: float | None, n: int, maxerr: float | None) -> float | None:
    """R squared with the conventions of the reports: null under two rows; a constant target gives 1 or 0."""
    if n is None or n < 2 or mse is None:
        return None
    if not var:
        return 1.0 if (maxerr or 0.0) == 0.0 else 0.0
    return 1.0 - mse / var


def r2_column(mse: F.Column, var: F.Column, n: F.Column, maxerr: F.Column) -> F.Column:
    """Column form of ``r2_value``."""
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(var == 0, F.when(maxerr == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - mse / var))


@dataclass
class CandidateResult:
    group: str
    candidate: str
    order: int
    val_mse: float | None
    status: str
    per_target: dict[str, dict[str, float | None]] = field(default_factory=dict)
    error: str | None = None


def validate_candidates(data: DataFrame, fitted: list[GroupModels]) -> list[CandidateResult]:
    """Validation metrics of every candidate of every group, in original units.

    Per group, one pass scores its validation rows (complete in its targets)
    with all successful candidates and aggregates the errors. The group's
    ``val_mse`` is the mean over targets of the per-target MSE, null when
    there are no validation rows.
    """
    results = []
    for gm in fitted:
        g = gm.group
        ok = [c for c in CANDIDATE_ORDER if c in gm.models and gm.ok(c)]
        row = None
        if ok:
            val = data.where(F.col("is_validation") & complete_in(g.targets))
            scored = with_predictions(val, [gm], candidates=tuple(ok))
            aggs = []
            for c in ok:
                for t in g.targets:
                    aggs += error_aggregates(F.col(pred_col(c, t)), F.col(t), F.lit(True), f"{c}__{t}")
            row = scored.agg(*aggs).first()
        for c in (c for c in CANDIDATE_ORDER if c in gm.models or c in gm.errors):
            if c not in ok:
                results.append(CandidateResult(g.name, c, CANDIDATE_ORDER[c], None, "failed",
                                               error=gm.errors.get(c, "fit failed")))
                continue
            per = {}
            for t in g.targets:
                p = f"{c}__{t}"
                per[t] = {k: row[f"{p}_{k}"] for k in ("mse", "mae", "var", "n", "maxerr")}
            mses = [v["mse"] for v in per.values()]
            val_mse = None if any(m is None for m in mses) else sum(mses) / len(mses)
            results.append(CandidateResult(g.name, c, CANDIDATE_ORDER[c], val_mse, "ok", per))
    return results


def choose_winners(results: list[CandidateResult]) -> dict[str, CandidateResult]:
    """Per group: lowest validation MSE among successful candidates, ties to the earlier one.

    Without validation rows the successful candidate with the highest order
    wins. A group with no successful candidate has no winner.
    """
    winners: dict[str, CandidateResult] = {}
    by_group: dict[str, list[CandidateResult]] = {}
    for r in results:
        if r.status == "ok":
            by_group.setdefault(r.group, []).append(r)
    for g, rs in by_group.items():
        scored = [r for r in rs if r.val_mse is not None and not math.isnan(r.val_mse)]
        if scored:
            winners[g] = min(scored, key=lambda r: (r.val_mse, r.order))
        else:
            winners[g] = max(rs, key=lambda r: r.order)
    return winners


def mean_r2(per_target: dict[str, dict[str, float | None]]) -> float | None:
    vals = [r2_value(v["mse"], v["var"], v["n"], v["maxerr"]) for v in per_target.values()]
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


def importance_vector(model) -> list[float]:
    """Impurity importances of a tree model, or absolute weights of a linear one."""
    if hasattr(model, "featureImportances"):
        return [float(x) for x in model.featureImportances.toArray()]
    return [abs(float(x)) for x in model.coefficients.toArray()]
