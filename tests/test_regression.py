"""Penalized line fits against MLlib and the fit outputs against NumPy."""

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from reelscope.operators import regression as reg
from reelscope.sources.tables import read_table


@pytest.fixture(scope="module")
def points(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "xy_points").cache()


def _mllib(points, series, reg_param):
    rows = reg.fit_rows(points).where(F.col("series") == series)
    data = VectorAssembler(inputCols=["X"], outputCol="features").transform(rows)
    model = LinearRegression(labelCol="Y", regParam=reg_param, elasticNetParam=0.8, maxIter=100,
                             tol=1e-12).fit(data)
    return float(model.coefficients[0]), float(model.intercept)


@pytest.mark.parametrize("series", ["ser01", "ser03", "ser06", "ser07"])
@pytest.mark.parametrize("reg_param", [0.3, 20.0])
def test_closed_form_matches_mllib(points, series, reg_param):
    lines = {r.series: r for r in reg.regularization_sweep(points, regs=(reg_param,)).collect()}
    slope, intercept = _mllib(points, series, reg_param)
    assert lines[series].slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
    assert lines[series].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)


def test_sweep_shrinks_and_degenerate_sets(spark, points):
    sweep = reg.regularization_sweep(points).collect()
    by_series = {}
    for r in sweep:
        by_series.setdefault(r.series, []).append((r.reg_param, abs(r.slope)))
    for values in by_series.values():
        slopes = [s for _, s in sorted(values)]
        assert all(a >= b - 1e-12 for a, b in zip(slopes, slopes[1:]))
    const_x = spark.createDataFrame([("c", 1, 2.0, 1.0), ("c", 2, 2.0, 3.0)], "series string, row_no long, X double, Y double")
    line = reg.fit_lines(const_x).first()
    assert (line.slope, line.intercept, line.n) == (0.0, 2.0, 2)
    huge = reg.regularization_sweep(points, regs=(1e9,)).collect()
    assert all(r.slope == 0.0 for r in huge)


def test_metrics_and_grid_match_numpy(spark, points):
    lines = reg.fit_lines(points)
    scored = reg.residuals(points, lines)
    metrics = {r.series: r for r in reg.fit_metrics(scored).collect()}
    pdf = scored.toPandas()
    for series, g in pdf.groupby("series"):
        e = g["residual"].to_numpy()
        y = g["Y"].to_numpy()
        assert metrics[series].mse == pytest.approx(np.mean(e * e), rel=1e-9)
        assert metrics[series].mae == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
        sst = np.sum((y - y.mean()) ** 2)
        if sst > 0:
            assert metrics[series].r2 == pytest.approx(1 - np.sum(e * e) / sst, rel=1e-9, abs=1e-12)
    grid_in = spark.createDataFrame([("g", 1, 0.0, 1.0), ("g", 2, 100.0, 3.0)], "series string, row_no long, X double, Y double")
    grid = reg.prediction_grid(reg.elastic_net_line(reg.fit_moments(grid_in))).collect()
    xs = [r.x for r in sorted(grid, key=lambda r: r.point)]
    assert len(xs) == 100 and xs[0] == pytest.approx(5.0) and xs[-1] == pytest.approx(95.0)


def test_traces_end_at_the_loss_of_mllib(points):
    traces = {r.series: r for r in reg.fit_traces(points).collect()}
    assert set(traces) == {r.series for r in points.select("series").distinct().collect()}
    assert all(len(t.loss_history) == t.iterations + 1 for t in traces.values())
    for series in ("ser01", "ser04", "ser08"):
        rows = reg.fit_rows(points).where(F.col("series") == series)
        data = VectorAssembler(inputCols=["X"], outputCol="features").transform(rows)
        model = LinearRegression(labelCol="Y", regParam=0.3, elasticNetParam=0.8, tol=1e-12).fit(data)
        history = model.summary.objectiveHistory
        assert traces[series].loss_history == pytest.approx([history[0], history[-1]], rel=1e-6)


def test_traces_of_many_and_of_flat_groups(spark):
    many = spark.range(30_003).selectExpr("concat('s', id % 10001) AS series", "id AS row_no", "double(id) AS X", "id * 2D AS Y")
    assert reg.fit_traces(many).where("iterations = 1").count() == 10_001
    flat = spark.createDataFrame([("x", 2.0, 1.0), ("x", 2.0, 3.0), ("y", 1.0, 5.0), ("y", 2.0, 5.0)], "series string, X double, Y double")
    assert {r.series: (r.iterations, r.loss_history) for r in reg.fit_traces(flat).collect()} == {"x": (0, [0.5]), "y": (0, [0.0])}


def test_points_are_not_shuffled_to_meet_their_line(spark, points):
    scored = reg.residuals(points, reg.fit_lines(points))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quadratic_fit_matches_polyfit(spark, points):
    fits = {r.series: r for r in reg.quadratic_fit(points).collect()}
    pdf = reg.fit_rows(points).toPandas()
    for series, g in pdf.groupby("series"):
        x, y = g["X"].to_numpy(), g["Y"].to_numpy()
        if len(np.unique(x)) < 3:
            assert fits[series].a2 is None
            continue
        a2, a1, a0 = np.polyfit(x, y, 2)
        scale = max(1.0, abs(a0), abs(a1), abs(a2))
        assert fits[series].a0 == pytest.approx(a0, rel=1e-6, abs=1e-8 * scale)
        assert fits[series].a1 == pytest.approx(a1, rel=1e-6, abs=1e-8 * scale)
        assert fits[series].a2 == pytest.approx(a2, rel=1e-6, abs=1e-8 * scale)
        e = y - (a0 + a1 * x + a2 * x * x)
        assert fits[series].r2 == pytest.approx(1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2), rel=1e-6, abs=1e-9)
    exact = spark.createDataFrame([("q", i, float(i), 1.0 + 2.0 * i - 0.5 * i * i) for i in range(6)],
                                  "series string, row_no long, X double, Y double")
    row = reg.quadratic_fit(exact).first()
    assert (row.a0, row.a1, row.a2) == pytest.approx((1.0, 2.0, -0.5), abs=1e-9)


def test_fit_on_several_features(spark):
    rows = spark.range(50).selectExpr("id % 7 AS a", "id % 5 AS b").selectExpr("a", "b", "3D * a - 2 * b + 1 AS Y")
    missing = spark.createDataFrame([(1, None, 9.0), (None, 2, 9.0), (1, 1, None)], "a long, b long, Y double")
    model = reg.fit_features(rows.unionByName(missing), ["a", "b"], reg=0.0)
    assert np.allclose([*model.coefficients, model.intercept], [3, -2, 1])


def test_compare_to_any_known_curve(spark):
    scored = spark.createDataFrame([("a", 2.0), ("b", 3.0), ("c", 1.0)], "series string, X double")
    truth = spark.createDataFrame([("a", 10.0), ("b", 1.0)], "series string, height double")
    found = reg.compare_to_truth(scored, truth, curve=lambda x: F.col("height") * x * x * x)
    assert {tuple(r) for r in found.collect()} == {("a", 2.0, 80.0), ("b", 3.0, 27.0), ("c", 1.0, None)}
