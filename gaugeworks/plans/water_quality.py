"""Water-quality regression jobs over a folder of tables.

Inputs: ``observations`` (both workbooks stacked, required), ``met_annual`` and
``soil_annual`` (optional yearly side tables) and ``norm_params`` (required by
the training run, read and validated, not used by the models).

The training run fits three candidates per target and keeps one winner per
target group and saves them; the scoring run loads those winners, also in a
later session. Within one Spark application, a training run is kept in memory
by its inputs and settings, so the reporting jobs reuse it instead of fitting
again.
"""

from __future__ import annotations

import hashlib
import math
import threading
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.config import WaterQualityConfig, all_targets
from gaugeworks.functions.observations import period_label as period_label_expr
from gaugeworks.operators import features as fx
from gaugeworks.operators import models as mx
from gaugeworks.operators.features import ID_COL
from gaugeworks.operators.ordering import global_position
from gaugeworks.operators.saved_runs import SavedRun, UnknownRunError, load_run, save_run
from gaugeworks.session import output_dir, table_path
from gaugeworks.sources.sinks import write_run_scoped
from gaugeworks.sources.tables import parameter_row as parameter_row_op
from gaugeworks.sources.tables import read_source, read_table

# Inputs of the training job, and whether it needs them.
INPUTS = {"observations": True, "norm_params": True, "met_annual": False, "soil_annual": False}

DEFAULT = WaterQualityConfig()
HOLDOUT = replace(DEFAULT, holdout_validation=True, fit_scaler_on="train")


# ---------------------------------------------------------------- inputs and features

def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows stacked and typed (NaN to null), Year required."""
    return fx.ingest_observations(read_table(spark, tables_dir, "observations"))


def load_input(spark: SparkSession, tables_dir: str, name: str, path: str | None = None) -> DataFrame | None:
    """One input of the training job, from its own ``path`` or the folder of tables."""
    return read_source(spark, path or table_path(tables_dir, name), required=INPUTS[name])


def side_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The optional yearly side tables; an absent one is skipped with a warning."""
    met = read_table(spark, tables_dir, "met_annual", required=False)
    soil = read_table(spark, tables_dir, "soil_annual", required=False)
    return met, soil


def _with_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    met, soil = side_tables(spark, tables_dir)
    return fx.add_interactions(fx.attach_side_tables(observations(spark, tables_dir), met, soil))


def prepare(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig = DEFAULT) -> fx.PreparedFeatures:
    """Feature pipeline over the tables: lookup, selection, row filter, sanitize, splits, scaler."""
    met, soil = side_tables(spark, tables_dir)
    return fx.prepare_features(observations(spark, tables_dir), met, soil, cfg)


def observation_ingest(spark: SparkSession, tables_dir: str, *, out_path: str | None = None) -> DataFrame:
    """Stack the observation workbooks into one typed table, write it, and return key columns."""
    obs = observations(spark, tables_dir)
    # One table for each input folder, so that another call doesn't replace what this one returns.
    out_path = out_path or output_dir(spark, "water_quality", f"observations-{hashlib.sha1(tables_dir.encode()).hexdigest()[:12]}")
    obs.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    return written.select("obs_id", "source", "sheet_row", "station", "Year", "NDVI", "Thermal", "chla_mean")


def first_match_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation with the yearly met_ and soil_ values of the first side row of its year."""
    met, soil = side_tables(spark, tables_dir)
    obs = observations(spark, tables_dir).select(ID_COL, "Year")
    joined = fx.attach_side_tables(obs, met, soil)
    return joined.select(ID_COL, "Year", *[c for c in joined.columns if c.startswith(("met_", "soil_"))])


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept feature list with 1-based positions, computed by one aggregate and a stack."""
    df = _with_side(spark, tables_dir)
    cands = fx.feature_candidates(df)
    counts = df.agg(*[F.expr(f"count_if({fx.present_expr(c)}) AS _{i}") for i, c in enumerate(cands)])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(c).alias("feature"), F.col(f"_{i}").alias("n"))
        for i, c in enumerate(cands)])))
    kept = stacked.where(F.col("n") > 0)
    return kept.select(F.row_number().over(Window.orderBy("idx")).alias("position"), "feature")


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three interaction features of every observation, from raw doubles."""
    df = fx.add_interactions(observations(spark, tables_dir))
    return df.select(ID_COL, "NDVI_NDWI_interaction", "Green_Red_squared", "NDVI_squared")


def _kept(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig = DEFAULT) -> tuple[DataFrame, list[str]]:
    df = _with_side(spark, tables_dir)
    feats = fx.select_features(df)
    return fx.drop_featureless_rows(df, feats), feats


def drop_featureless_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with at least one feature, side values included."""
    kept, _ = _kept(spark, tables_dir)
    return kept.select(ID_COL, "Year")


def sanitize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table of single-precision, zero-filled feature values of the kept rows."""
    kept, feats = _kept(spark, tables_dir)
    clean = fx.sanitize_features(kept.select(ID_COL, *feats), feats)
    return clean.unpivot(ID_COL, feats, "feature", "value")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table of z-scored features, fitted on all kept rows."""
    prep = prepare(spark, tables_dir)
    z = prep.standardized().select(ID_COL, *prep.features)
    return z.unpivot(ID_COL, prep.features, "feature", "z")


def year_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test flags of the kept rows."""
    kept, _ = _kept(spark, tables_dir)
    return kept.select(ID_COL, "Year").withColumns(fx.split_flags(DEFAULT))


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or Testing label of every distinct observation year."""
    years = read_table(spark, tables_dir, "observations").select("Year").where(F.col("Year").isNotNull()).distinct()
    return years.select("Year", period_label_expr("Year", DEFAULT.train_max_year).alias("Data_Source"))


def resolve_target_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten target groups with their targets, availability and missing columns."""
    obs = read_table(spark, tables_dir, "observations")
    groups = fx.resolve_target_groups(obs.columns)
    rows = [(g.position, g.name, list(g.targets), g.available, list(g.missing)) for g in groups]
    return spark.createDataFrame(rows, "position int, Target_Group string, targets array<string>, "
                                       "available boolean, missing_columns array<string>")


def _target_structs(groups: list[fx.TargetGroup], value) -> list:
    return [F.struct(F.lit(g.name).alias("Target_Group"), F.lit(t).alias("target"),
                     F.lit(i).alias("target_position"), value(g, t))
            for g in groups for i, t in enumerate(g.targets, start=1)]


def target_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept observation, available group and target, with the actual value."""
    prep = prepare(spark, tables_dir)
    structs = _target_structs(prep.available, lambda g, t: F.col(t).cast("double").alias("actual"))
    return prep.frame.select(ID_COL, "Year", F.inline(F.array(*structs)))


def incomplete_target_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per available group and split: rows, and rows lacking any of the group's targets."""
    prep = prepare(spark, tables_dir)
    splits = ("train", "validation", "test")
    aggs, keys = [], []
    for g in prep.available:
        incomplete = ~fx.complete_in(g.targets)
        for s in splits:
            k = len(keys)
            keys.append((g.name, s))
            aggs += [F.count_if(F.col(f"is_{s}")).alias(f"r{k}"),
                     F.count_if(F.col(f"is_{s}") & incomplete).alias(f"i{k}")]
    row = prep.frame.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("Target_Group"), F.lit(s).alias("split"),
                 F.col(f"r{k}").alias("n_rows"), F.col(f"i{k}").alias("n_incomplete"))
        for k, (g, s) in enumerate(keys)])))


def sort_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with their position in year order (null years last, ties by obs_id)."""
    obs = read_table(spark, tables_dir, "observations").select(ID_COL, "Year")
    return global_position(obs, [F.col("Year").asc_nulls_last(), F.col(ID_COL).asc()])


def standardize_targets(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig = DEFAULT) -> DataFrame:
    """Training mean and population deviation of each target, per group (aggregated long form)."""
    prep = prepare(spark, tables_dir, cfg)
    structs = [F.struct(F.lit(g.name).alias("Target_Group"), F.lit(t).alias("target"),
                        F.when(F.col("is_train") & fx.complete_in(g.targets), F.col(t)).alias("y"))
               for g in prep.available for t in g.targets]
    long = prep.frame.select(F.inline(F.array(*structs)))
    agg = long.groupBy("Target_Group", "target").agg(
        F.avg("y").alias("mean"), F.stddev_pop("y").alias("sd"), F.count("y").alias("n_train"))
    return agg.select("Target_Group", "target", "mean",
                      F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("sd"),
                      "n_train")


# ---------------------------------------------------------------- training

@dataclass
class TrainedRun:
    """A finished training run: prepared data, fitted candidates, validation results and winners."""

    prep: fx.PreparedFeatures
    data: DataFrame
    fitted: list[mx.GroupModels]
    results: list[mx.CandidateResult]
    winners: dict[str, mx.CandidateResult]
    cfg: WaterQualityConfig
    score_data: DataFrame | None = None

    @property
    def scoring_rows(self) -> DataFrame:
        """The kept rows in the layout used for scoring passes."""
        return self.score_data if self.score_data is not None else self.data

    def winner_of(self) -> dict[str, str]:
        return {g: r.candidate for g, r in self.winners.items()}

    def trained(self) -> list[mx.GroupModels]:
        return [gm for gm in self.fitted if gm.group.name in self.winners]


_RUNS: dict[tuple, TrainedRun] = {}
_RUNS_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Row counts and summed row hashes of the input tables, which change with any row."""
    found = []
    for name in ("observations", "met_annual", "soil_annual"):
        table = read_table(spark, tables_dir, name, required=name == "observations")
        if table is not None:
            found.append(tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()))
    return tuple(found)


def _inputs(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig) -> str:
    """Names the tables' content and the settings that a run was trained with."""
    return repr((_fingerprint(spark, tables_dir), cfg))


def _run_key(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig) -> tuple:
    return (spark.sparkContext.applicationId, tables_dir, _fingerprint(spark, tables_dir), cfg)


def _known_run(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig) -> TrainedRun | None:
    with _RUNS_LOCK:
        return _RUNS.get(_run_key(spark, tables_dir, cfg))


def fitted_with(spark: SparkSession, tables_dir: str, candidate: str, cfg: WaterQualityConfig = DEFAULT) -> TrainedRun:
    """A run holding fits of ``candidate``: the full training run when one exists, else a run of that
    candidate alone (its fits are the same, since every fit is independent and seeded)."""
    full = _known_run(spark, tables_dir, cfg)
    if full is not None:
        return full
    return train(spark, tables_dir, replace(cfg, candidates=(candidate,)))


def train(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig = DEFAULT) -> TrainedRun:
    """Fit all candidates for all available groups and choose the winners.

    The assembled feature rows are checkpointed once to the shared folder, so
    every fit and every scoring pass reads them instead of recomputing the
    feature pipeline, and a lost executor does not replay it.
    """
    key = _run_key(spark, tables_dir, cfg)
    with _RUNS_LOCK:
        known = _RUNS.get(key)
    if known is not None:
        return known
    prep = prepare(spark, tables_dir, cfg)
    data = mx.size_partitions(mx.assemble(prep).checkpoint(eager=True), cfg.rows_per_partition)
    groups = prep.available
    scales = mx.target_scales(data, groups)
    fitted = mx.fit_groups(data, groups, scales, cfg)
    results = mx.validate_candidates(data, fitted)
    winners = mx.choose_winners(results)
    run = TrainedRun(prep, data, fitted, results, winners, cfg,
                     score_data=mx.scoring_layout(data, cfg.score_rows_per_task))
    with _RUNS_LOCK:
        _RUNS[key] = run
    return run


def _scored_long(run: TrainedRun, candidate: str | None = None, groups: list[str] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Long predictions over all kept rows: the winners, or one candidate for every group.

    ``keep`` names further columns of the scored rows to carry along.
    """
    fitted = [gm for gm in run.fitted if groups is None or gm.group.name in groups]
    if candidate is None:
        fitted = [gm for gm in fitted if gm.group.name in run.winners]
        choice = {gm.group.name: run.winners[gm.group.name].candidate for gm in fitted}
    else:
        fitted = [gm for gm in fitted if gm.ok(candidate)]
        choice = {gm.group.name: candidate for gm in fitted}
    scored = mx.with_predictions(run.scoring_rows, fitted, candidate_of=choice)
    structs = [F.struct(F.lit(gm.group.name).alias("Target_Group"), F.lit(t).alias("target"),
                        F.lit(i).alias("target_position"),
                        F.col(mx.pred_col(choice[gm.group.name], t)).alias("predicted"),
                        F.col(t).cast("double").alias("actual"),
                        fx.complete_in(gm.group.targets).alias("complete"))
               for gm in fitted for i, t in enumerate(gm.group.targets, start=1)]
    return scored.select(ID_COL, "Year", "is_train", "is_validation", "is_test", *keep, F.inline(F.array(*structs)))


def _predictions_of(spark: SparkSession, tables_dir: str, candidate: str, groups_filter=None) -> DataFrame:
    run = fitted_with(spark, tables_dir, candidate)
    groups = None if groups_filter is None else [g.name for g in run.prep.available if groups_filter(g)]
    return _scored_long(run, candidate, groups).select(ID_COL, "Target_Group", "target", "predicted")


def ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge predictions (penalty 1, unpenalized intercept) for every target, in original units."""
    return _predictions_of(spark, tables_dir, "ridge")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest predictions for every target, in original units."""
    return _predictions_of(spark, tables_dir, "random_forest")


def boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted tree predictions for every target, in original units."""
    return _predictions_of(spark, tables_dir, "boosted_trees")


def multi_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-target ridge predictions of the multi-target (_stats) groups, fitted on shared rows."""
    return _predictions_of(spark, tables_dir, "ridge", lambda g: len(g.targets) > 1)


def _candidate_rows(run: TrainedRun) -> DataFrame:
    spark = run.data.sparkSession
    rows = [(r.group, r.candidate, r.order, r.val_mse, r.status) for r in run.results]
    return spark.createDataFrame(rows, "Target_Group string, candidate string, candidate_order int, "
                                       "val_mse double, status string")


def candidate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation MSE of every candidate of every group, failures included."""
    return _candidate_rows(train(spark, tables_dir))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate of each group with its validation MSE."""
    run = train(spark, tables_dir)
    rows = [(g, r.candidate, r.val_mse) for g, r in run.winners.items()]
    return spark.createDataFrame(rows, "Target_Group string, winner string, val_mse double")


def _train_summary(run: TrainedRun) -> DataFrame:
    spark = run.data.sparkSession
    rows = []
    for gm in run.trained():
        w = run.winners[gm.group.name]
        rmse = math.sqrt(w.val_mse) if w.val_mse is not None else None
        rows.append((gm.group.name, w.candidate, len(gm.group.targets), rmse, mx.mean_r2(w.per_target)))
    return spark.createDataFrame(rows, "Target_Group string, winner string, Num_Targets int, "
                                       "Val_RMSE double, Val_R2 double")


def train_target_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trained group's winner with validation RMSE and R squared."""
    return _train_summary(train(spark, tables_dir))


def _training_job(spark: SparkSession, tables_dir: str, cfg: WaterQualityConfig, run_id: str,
                  out_dir: str | None) -> DataFrame:
    read_table(spark, tables_dir, "observations")
    parameter_row_op(read_table(spark, tables_dir, "norm_params"))
    run = train(spark, tables_dir, cfg)
    out_dir = out_dir or output_dir(spark, "water_quality_training")
    write_run_scoped(_candidate_rows(run), f"{out_dir}/candidate_metrics", run_id)
    summary = _train_summary(run)
    write_run_scoped(summary, f"{out_dir}/training_summary", run_id)
    saved = SavedRun(run.prep.features, run.prep.scaler, run.trained(), run.winners, _inputs(spark, tables_dir, cfg))
    save_run(spark, out_dir, run_id, saved, cfg.max_parallel_fits)
    return summary


def water_quality_training_job(spark: SparkSession, tables_dir: str, *, run_id: str = "default",
                               out_dir: str | None = None) -> DataFrame:
    """Whole training run: validate inputs, build features, fit, choose, and save under the run id."""
    return _training_job(spark, tables_dir, DEFAULT, run_id, out_dir)


def holdout_validation_training(spark: SparkSession, tables_dir: str, *, run_id: str = "holdout",
                                out_dir: str | None = None) -> DataFrame:
    """Training with validation years held out of training and the scaler fitted on training rows."""
    return _training_job(spark, tables_dir, HOLDOUT, run_id, out_dir)


# ---------------------------------------------------------------- scoring and reports

def saved_training(spark: SparkSession, tables_dir: str, saved: SavedRun, cfg: WaterQualityConfig = DEFAULT) -> TrainedRun:
    """A saved run applied to the observations of a folder of tables; nothing is fitted."""
    met, soil = side_tables(spark, tables_dir)
    groups = [gm.group for gm in saved.fitted]
    prep = fx.apply_saved_features(observations(spark, tables_dir), met, soil, saved.features, saved.scaler, groups, cfg)
    data = mx.assemble(prep)
    return TrainedRun(prep, data, saved.fitted, [], saved.winners, cfg, score_data=mx.scoring_layout(data, cfg.score_rows_per_task))


def score_from_saved_run(spark: SparkSession, tables_dir: str, *, run_id: str | None = None,
                         training_dir: str | None = None) -> DataFrame:
    """Predictions of the winners that the training run ``run_id`` saved, for every observation with a feature.

    Fits nothing. Without ``run_id``, a training run is made and saved first, under an identifier of its own, and then
    loaded like any other. An unknown identifier is an error.
    """
    training_dir = training_dir or output_dir(spark, "water_quality_training")
    if run_id is None:
        run_id = uuid4().hex
        water_quality_training_job(spark, tables_dir, run_id=run_id, out_dir=training_dir)
    run = saved_training(spark, tables_dir, load_run(spark, training_dir, run_id, DEFAULT.max_parallel_fits))
    return _scored_long(run).select(ID_COL, "Year", "Target_Group", "target", "predicted")


def predict(spark: SparkSession, tables_dir: str, groups: list[str] | None = None) -> DataFrame:
    """Winner predictions per kept row, trained group and target; an untrained group is an error."""
    run = train(spark, tables_dir)
    if groups is not None:
        unknown = [g for g in groups if g not in run.winners]
        if unknown:
            raise KeyError(f"no trained model for group(s): {', '.join(unknown)}")
    return _scored_long(run, None, groups).select(ID_COL, "Year", "Target_Group", "target", "predicted")


def group_metrics(long: DataFrame, prefix: str = "") -> DataFrame:
    """Per group: target count, root of mean MSE, mean MAE and mean R squared over targets."""
    per_target = long.groupBy("Target_Group", "target").agg(
        F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("mse"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.var_pop("actual").alias("var"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.abs(F.col("predicted") - F.col("actual"))).alias("maxerr"),
    ).withColumn("r2", mx.r2_column(F.col("mse"), F.col("var"), F.col("n"), F.col("maxerr")))
    return per_target.groupBy("Target_Group").agg(
        F.count(F.lit(1)).cast("int").alias("Num_Targets"),
        F.sqrt(F.avg("mse")).alias(f"{prefix}RMSE"),
        F.avg("mae").alias(f"{prefix}MAE"),
        F.avg("r2").alias(f"{prefix}R2"),
    )


def _test_pairs(long: DataFrame) -> DataFrame:
    return long.where(F.col("is_test") & F.col("complete"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split error of ridge predictions per group."""
    run = fitted_with(spark, tables_dir, "ridge")
    return group_metrics(_test_pairs(_scored_long(run, "ridge")))


def _scored(run: TrainedRun) -> DataFrame:
    return _scored_long(run)


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split error of each group's winner."""
    return group_metrics(_test_pairs(_scored(train(spark, tables_dir))), prefix="Test_")


def _importance_rows(run: TrainedRun) -> DataFrame:
    spark = run.data.sparkSession
    rows = []
    for gm in run.trained():
        cand = run.winners[gm.group.name].candidate
        vecs = [mx.importance_vector(gm.models[cand][t]) for t in gm.group.targets]
        for j, feat in enumerate(run.prep.features):
            rows.append((gm.group.name, feat, sum(v[j] for v in vecs) / len(vecs)))
    return spark.createDataFrame(rows, "Target_Group string, feature string, importance double")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every feature for each group's winner."""
    return _importance_rows(train(spark, tables_dir))


def top_k_features(importance: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features per group; ties by feature name."""
    w = Window.partitionBy("Target_Group").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return importance.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("Target_Group", "rank", "feature", "importance")


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of each group."""
    return top_k_features(_importance_rows(train(spark, tables_dir)), DEFAULT.top_k)


def parity_pairs(long: DataFrame) -> DataFrame:
    """Actual and predicted first-target values on complete test rows."""
    return _test_pairs(long).where(F.col("target_position") == 1) \
        .select("Target_Group", ID_COL, "target", "actual", "predicted")


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parity-plot pairs for the first target of each trained group."""
    return parity_pairs(_scored(train(spark, tables_dir)))


def bounds_of(pairs: DataFrame) -> DataFrame:
    """Per group, the lowest and highest value over actual and predicted."""
    return pairs.groupBy("Target_Group").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lower"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("upper"))


def parity_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis bounds of each group's parity pairs."""
    return bounds_of(parity_pairs(_scored(train(spark, tables_dir))))


def yearly_rollup(long: DataFrame, kept: DataFrame, group_names: list[str], train_max_year: int) -> DataFrame:
    """Per year: label, sample count and per-group pooled means and first values.

    Pooled means run over all of a year's rows and all of a group's targets;
    "first" is the first target at the year's smallest ``obs_id``. Groups
    without predictions give null columns.
    """
    first = F.col("target_position") == 1
    per = long.where(F.col("Year").isNotNull()).groupBy("Year").pivot("Target_Group", group_names).agg(
        F.avg("predicted").alias("pred_mean"),
        F.min_by("predicted", F.when(first, F.col(ID_COL))).alias("pred_first"),
        F.avg("actual").alias("actual_mean"),
        F.min_by("actual", F.when(first, F.col(ID_COL))).alias("actual_first"),
    )
    counts = kept.where(F.col("Year").isNotNull()).groupBy("Year").agg(F.count(F.lit(1)).alias("Num_Samples"))
    cols = [f"{g}_{s}" for g in group_names for s in ("pred_mean", "pred_first", "actual_mean", "actual_first")]
    return counts.join(per, "Year", "left").select(
        F.col("Year").cast("int").alias("Year"),
        period_label_expr("Year", train_max_year).alias("Data_Source"),
        "Num_Samples", *[F.col(c).cast("double").alias(c) for c in cols])


def _group_names() -> list[str]:
    from gaugeworks.config import target_groups
    return [g for g, _ in target_groups()]


def yearly_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year sample count, label and per-group means and first values of predictions and actuals."""
    run = train(spark, tables_dir)
    return yearly_rollup(_scored(run), run.data, _group_names(), DEFAULT.train_max_year)


def summary_row(perf: DataFrame, n_features: int, n_groups: int, baseline: float) -> DataFrame:
    """One row: mean test R squared over groups, its gain over the baseline, feature and group counts."""
    return perf.agg(F.avg("Test_R2").alias("mean_test_r2")).select(
        "mean_test_r2", F.lit(baseline).alias("baseline"),
        (F.col("mean_test_r2") - F.lit(baseline)).alias("improvement"),
        F.lit(n_features).alias("n_features"), F.lit(n_groups).alias("n_groups"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of mean test R squared against the earlier baseline."""
    run = train(spark, tables_dir)
    perf = group_metrics(_test_pairs(_scored(run)), prefix="Test_")
    return summary_row(perf, len(run.prep.features), len(run.winners), DEFAULT.baseline_r2)


def _saved_or_trained(spark: SparkSession, tables_dir: str, run_id: str, training_dir: str) -> SavedRun:
    """The saved run ``run_id``, trained first if there is none or the tables have changed since."""
    try:
        saved = load_run(spark, training_dir, run_id, DEFAULT.max_parallel_fits)
        if saved.inputs == _inputs(spark, tables_dir, DEFAULT):
            return saved
    except UnknownRunError:
        pass
    water_quality_training_job(spark, tables_dir, run_id=run_id, out_dir=training_dir)
    return load_run(spark, training_dir, run_id, DEFAULT.max_parallel_fits)


def water_quality_scoring_job(spark: SparkSession, tables_dir: str, *, run_id: str = "default", out_dir: str | None = None,
                              training_dir: str | None = None) -> DataFrame:
    """Whole scoring and reporting run with the winners that the training job saved; returns the performance summary.

    Every kept row is scored once: the long predictions are written first and
    every report reads that written table.
    """
    saved = _saved_or_trained(spark, tables_dir, run_id, training_dir or output_dir(spark, "water_quality_training"))
    run = saved_training(spark, tables_dir, saved)
    out_dir = out_dir or output_dir(spark, "water_quality_scoring")
    preds_path = f"{out_dir}/predictions"
    write_run_scoped(_scored(run), preds_path, run_id)
    long = spark.read.parquet(preds_path).where(F.col("run_id") == run_id).drop("run_id")
    perf = group_metrics(_test_pairs(long), prefix="Test_")
    write_run_scoped(perf, f"{out_dir}/performance_summary", run_id)
    importance = _importance_rows(run)
    write_run_scoped(top_k_features(importance, run.cfg.top_k), f"{out_dir}/top_features", run_id)
    pairs = parity_pairs(long)
    write_run_scoped(bounds_of(pairs), f"{out_dir}/parity_bounds", run_id)
    yearly = yearly_rollup(long, run.data, _group_names(), run.cfg.train_max_year)
    write_run_scoped(yearly.orderBy("Year").coalesce(1), f"{out_dir}/time_series_predictions", run_id,
                     fmt="csv", header="true", nullValue="NA")
    write_run_scoped(summary_row(perf, len(run.prep.features), len(run.winners), run.cfg.baseline_r2),
                     f"{out_dir}/run_summary", run_id)
    return spark.read.parquet(f"{out_dir}/performance_summary").where(F.col("run_id") == run_id).drop("run_id")


def parameter_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row of the required normalization parameter table."""
    return parameter_row_op(read_table(spark, tables_dir, "norm_params"))


def all_target_columns() -> list[str]:
    return all_targets()


def optional_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of the regression's inputs under the missing-input policy.

    ``observations`` and ``norm_params`` are required and abort the run when
    they cannot be read; the yearly side tables are optional and are listed as
    not loaded, with a warning, when absent.
    """
    from gaugeworks.sources.tables import source_inventory
    return source_inventory(spark, tables_dir, ["observations", "norm_params"], ["met_annual", "soil_annual"])


def run_scoped_sink(spark: SparkSession, tables_dir: str, *, run_id: str = "default",
                    out_dir: str | None = None) -> DataFrame:
    """Write the stacked observations under ``run_id`` and return the row count of every run kept.

    Rerunning with the same ``run_id`` replaces only that run's partition.
    """
    out_dir = out_dir or output_dir(spark, "water_quality", "observations_by_run")
    write_run_scoped(observations(spark, tables_dir), out_dir, run_id)
    return spark.read.parquet(out_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))


def residuals_by_station(long: DataFrame) -> DataFrame:
    """Per group and station: pairs, mean residual (predicted - actual) and RMSE on complete test rows.

    The aggregate is partial/final, so a station holding many rows is combined
    map-side before the shuffle.
    """
    e = F.col("predicted") - F.col("actual")
    return _test_pairs(long).groupBy("Target_Group", "station").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(e).alias("mean_residual"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def station_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test residuals of each group's winner per observation station, to find stations the models miss.

    Test rows meet their stations before they are scored, so the join moves one row per observation, not one per target.
    """
    run = train(spark, tables_dir)
    stations = read_table(spark, tables_dir, "observations").select(ID_COL, "station")
    tested = run.scoring_rows.where("is_test").join(stations, ID_COL)
    return residuals_by_station(_scored_long(replace(run, score_data=tested), keep=("station",)))
