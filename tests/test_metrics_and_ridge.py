"""Regression metrics with their conventions, and ridge against its closed form."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from gaugeworks.config import WaterQualityConfig
from gaugeworks.operators import models as mx
from gaugeworks.plans.water_quality import group_metrics


def _long(spark, cases):
    rows = []
    for group, target, actual, pred in cases:
        rows += [(group, target, float(a), float(p)) for a, p in zip(actual, pred)]
    return spark.createDataFrame(rows, "Target_Group string, target string, actual double, predicted double")


def test_group_metrics(spark):
    long = _long(spark, [
        ("g", "t1", [1, 2, 3], [1, 2, 4]),
        ("g", "t2", [10, 20, 30], [20, 20, 20]),
        ("biased", "b", [1, 2, 3], [11, 12, 13]),
        ("exact", "c", [1, 1], [1, 1]),
        ("missed", "c", [1, 1], [2, 1]),
        ("one", "o", [1], [2]),
    ])
    got = {r.Target_Group: r for r in group_metrics(long).collect()}
    assert (got["g"].Num_Targets, got["g"].RMSE, got["g"].MAE, got["g"].R2) == (
        2, pytest.approx(5.787918, abs=1e-6), pytest.approx(3.5), pytest.approx(0.25))
    assert got["biased"].R2 == pytest.approx(-149.0)
    assert got["exact"].R2 == 1.0 and got["missed"].R2 == 0.0
    assert got["missed"].RMSE == pytest.approx(0.707107, abs=1e-6)
    assert got["one"].R2 is None and got["one"].RMSE == 1.0


def test_r2_value_rules():
    assert mx.r2_value(1 / 3, 2 / 3, 3, 1.0) == pytest.approx(0.5)
    assert mx.r2_value(0.0, 0.0, 2, 0.0) == 1.0
    assert mx.r2_value(0.5, 0.0, 2, 1.0) == 0.0
    assert mx.r2_value(1.0, None, 1, 1.0) is None


def _ridge_predictions(spark, x, y, alpha=1.0):
    p = x.shape[1]
    scale = mx.TargetScale(float(y.mean()), float(y.std()) or 1.0, len(y))
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               ", ".join(f"x{i} double" for i in range(p)) + ", y double")
    df = VectorAssembler(inputCols=[f"x{i}" for i in range(p)], outputCol=mx.FEATURES_COL).transform(df)
    train = df.select(mx.FEATURES_COL, mx.scaled_label("y", scale).alias(mx.label_col("y")))
    cfg = WaterQualityConfig(ridge_alpha=alpha)
    model = mx.make_estimator("ridge", "y", len(y), cfg).fit(train)
    out = model.transform(df).select("prediction").collect()
    return np.array([r[0] * scale.sd + scale.mean for r in out]), model


def test_ridge_fixture_example(spark):
    pred, _ = _ridge_predictions(spark, np.array([[-1.0], [0.0], [1.0]]), np.array([1.0, 2.0, 3.0]))
    assert pred == pytest.approx([4 / 3, 2.0, 8 / 3], abs=1e-9)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 5))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    y = 3 + x @ np.array([1.0, -2.0, 0.5, 0.0, 4.0]) + rng.normal(scale=0.3, size=40)
    z = (y - y.mean()) / y.std()
    # Closed form with an unpenalized intercept on centred features: w = (X'X + I)^-1 X'z.
    w = np.linalg.solve(x.T @ x + np.eye(5), x.T @ (z - z.mean()))
    expect = (z.mean() + x @ w) * y.std() + y.mean()
    pred, model = _ridge_predictions(spark, x, y)
    assert pred == pytest.approx(expect, abs=1e-8)
    assert model.coefficients.toArray() == pytest.approx(w, abs=1e-8)
