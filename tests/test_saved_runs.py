"""Scoring with a saved run must not fit anything and must give what the training session gave."""

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import models as mx
from gaugeworks.plans import water_quality as wj


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """A folder with the training run "007", and what that run predicts itself."""
    path = str(tmp_path_factory.mktemp("training"))
    summary = wj.water_quality_training_job(spark, small_dir, run_id="007", out_dir=path).collect()
    assert {r.Target_Group for r in summary} == set(wj.train(spark, small_dir).winners)
    return path, {(r.obs_id, r.target): r.predicted for r in wj.predict(spark, small_dir).collect()}


@pytest.fixture
def no_fitting(monkeypatch):
    """As in a new session: no run in memory, and any fit fails."""
    monkeypatch.setattr(wj, "_RUNS", {})
    monkeypatch.setattr(mx, "fit_groups", lambda *a, **k: pytest.fail("fitted a model"))


def test_a_new_session_scores_alike(spark, small_dir, folder, no_fitting):
    path, expected = folder
    got = wj.score_from_saved_run(spark, small_dir, run_id="007", training_dir=path)
    assert got.columns == ["obs_id", "Year", "Target_Group", "target", "predicted"]
    assert {(r.obs_id, r.target): r.predicted for r in got.collect()} == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_other_observations_change_nothing(spark, small_dir, folder, no_fitting, tmp_path):
    path, expected = folder
    some = spark.read.parquet(f"{small_dir}/observations.parquet").where("obs_id % 7 = 0").drop("Thermal", "NDWI2", "tss_std")
    some.write.parquet(str(tmp_path / "observations.parquet"))
    for name in ("met_annual", "soil_annual"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {(r.obs_id, r.target): r.predicted for r in wj.score_from_saved_run(spark, str(tmp_path), run_id="007", training_dir=path).collect()}
    full = spark.read.parquet(f"{small_dir}/observations.parquet").where("NDWI2 IS NULL OR isnan(NDWI2)")
    same = {r.obs_id for r in full.select("obs_id").collect()}
    assert got and {t for _, t in got} == {t for _, t in expected}
    assert all(p == pytest.approx(expected[k], rel=1e-9, abs=1e-9) for k, p in got.items() if k[0] in same)


def test_scoring_job_uses_the_saved_winners(spark, small_dir, folder, no_fitting, tmp_path):
    got = {r.Target_Group: r for r in wj.water_quality_scoring_job(
        spark, small_dir, run_id="007", out_dir=str(tmp_path), training_dir=folder[0]).collect()}
    long = spark.read.parquet(str(tmp_path / "predictions")).where("is_test AND complete")
    direct = long.groupBy("Target_Group", "target").agg(F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("mse")) \
        .groupBy("Target_Group").agg(F.sqrt(F.avg("mse")).alias("rmse")).collect()
    assert {r.Target_Group: r.rmse for r in direct} == pytest.approx({g: r.Test_RMSE for g, r in got.items()})
