"""Laws of the trained ensemble on the smallest stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from gaugeworks.plans import water_quality as wj


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return wj.train(spark, small_dir)


def test_winner_has_lowest_validation_error(run):
    by_group = {}
    for r in run.results:
        if r.status == "ok" and r.val_mse is not None:
            by_group.setdefault(r.group, []).append(r)
    assert run.winners
    for g, w in run.winners.items():
        if g in by_group:
            assert w.val_mse == min(r.val_mse for r in by_group[g])
            ties = [r for r in by_group[g] if r.val_mse == w.val_mse]
            assert w.order == min(r.order for r in ties)


def test_candidate_metrics_cover_every_group(spark, small_dir, run):
    cm = wj.candidate_metrics(spark, small_dir).collect()
    assert {(r.Target_Group, r.candidate) for r in cm} == {
        (g.name, c) for g in run.prep.available for c in ("random_forest", "boosted_trees", "ridge")}
    assert all((r.status == "ok") == (r.val_mse is not None) or r.val_mse is None for r in cm)


def test_forest_predictions_stay_in_training_range(spark, small_dir, run):
    preds = wj.random_forest(spark, small_dir)
    train = run.data.where("is_train")
    for gm in run.fitted[:2]:
        t = gm.group.targets[0]
        lo, hi = train.where(F.col(t).isNotNull()).agg(F.min(t), F.max(t)).first()
        p = preds.where(F.col("target") == t).agg(F.min("predicted"), F.max("predicted")).first()
        assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9


def test_boosting_beats_the_mean_on_training_rows(spark, small_dir, run):
    preds = wj.boosted_trees(spark, small_dir).where(F.col("target") == "chla_mean")
    rows = run.data.where("is_train").select("obs_id", "chla_mean")
    j = rows.join(preds, "obs_id")
    mse, var = j.agg(F.avg((F.col("predicted") - F.col("chla_mean")) ** 2), F.var_pop("chla_mean")).first()
    assert mse < var


def test_ridge_winners_score_like_ridge(spark, small_dir, run):
    ridge_groups = [g for g, w in run.winners.items() if w.candidate == "ridge"]
    if not ridge_groups:
        pytest.skip("no group chose ridge on this table")
    a = wj.predict(spark, small_dir).where(F.col("Target_Group").isin(ridge_groups)).select(
        "obs_id", "target", "predicted")
    b = wj.ridge(spark, small_dir).where(F.col("Target_Group").isin(ridge_groups)).select(
        "obs_id", "target", "predicted")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_importances(spark, small_dir, run):
    imp = wj.feature_importance(spark, small_dir).collect()
    sums = {}
    for r in imp:
        assert r.importance >= 0
        sums[r.Target_Group] = sums.get(r.Target_Group, 0.0) + r.importance
    for g, s in sums.items():
        if run.winners[g].candidate != "ridge":
            assert s == pytest.approx(1.0, abs=1e-9)
    top = wj.top_features(spark, small_dir).collect()
    for g in sums:
        ranks = sorted((r.rank, r.importance, r.feature) for r in top if r.Target_Group == g)
        assert [r[0] for r in ranks] == list(range(1, min(10, len(run.prep.features)) + 1))
        assert all(ranks[i][1] >= ranks[i + 1][1] for i in range(len(ranks) - 1))


def test_parity_bounds_are_attained(spark, small_dir):
    pairs = wj.actual_vs_predicted(spark, small_dir)
    bounds = {r.Target_Group: r for r in wj.parity_bounds(spark, small_dir).collect()}
    for g, b in bounds.items():
        vals = [v for r in pairs.where(F.col("Target_Group") == g).collect() for v in (r.actual, r.predicted)]
        assert min(vals) == b.lower and max(vals) == b.upper


def test_summaries(spark, small_dir, run):
    perf = {r.Target_Group: r for r in wj.performance_summary(spark, small_dir).collect()}
    reg = {r.Target_Group: r for r in wj.regression_metrics(spark, small_dir).collect()}
    for g, w in run.winners.items():
        if w.candidate == "ridge" and g in perf:
            assert perf[g].Test_RMSE == pytest.approx(reg[g].RMSE)
    s = wj.run_summary(spark, small_dir).collect()[0]
    r2s = [r.Test_R2 for r in perf.values() if r.Test_R2 is not None]
    assert s.mean_test_r2 == pytest.approx(sum(r2s) / len(r2s))
    assert s.improvement == pytest.approx(s.mean_test_r2 + 4.9856)
    train = {r.Target_Group: r for r in wj.train_target_groups(spark, small_dir).collect()}
    for g, r in train.items():
        assert r.Val_RMSE is None or r.Val_RMSE == pytest.approx(math.sqrt(run.winners[g].val_mse))


def test_yearly_predictions_shape(spark, small_dir, run):
    y = wj.yearly_predictions(spark, small_dir)
    assert y.columns[:3] == ["Year", "Data_Source", "Num_Samples"] and len(y.columns) == 43
    kept = run.data.where(F.col("Year").isNotNull()).groupBy("Year").count().collect()
    got = {r.Year: r.Num_Samples for r in y.collect()}
    assert got == {r.Year: r["count"] for r in kept}


def test_unknown_group_is_an_error(spark, small_dir):
    with pytest.raises(KeyError):
        wj.predict(spark, small_dir, groups=["Nitrate_mean"])


def test_station_residuals_match_a_direct_computation(spark, small_dir, run):
    got = {(r.Target_Group, r.station): r for r in wj.station_residuals(spark, small_dir).collect()}
    pairs = wj._scored(run).where("is_test AND complete").select("obs_id", "Target_Group", "predicted", "actual")
    stations = dict(spark.read.parquet(f"{small_dir}/observations.parquet").select("obs_id", "station").collect())
    sums = {}
    for r in pairs.collect():
        k = (r.Target_Group, stations[r.obs_id])
        n, s, s2 = sums.get(k, (0, 0.0, 0.0))
        e = r.predicted - r.actual
        sums[k] = (n + 1, s + e, s2 + e * e)
    assert set(got) == set(sums)
    for k, (n, s, s2) in sums.items():
        assert got[k].n_pairs == n
        assert got[k].mean_residual == pytest.approx(s / n, abs=1e-9)
        assert got[k].rmse == pytest.approx(math.sqrt(s2 / n), abs=1e-9)
